"""Reading raw tables with declared schemas, and publishing warehouse tables."""
