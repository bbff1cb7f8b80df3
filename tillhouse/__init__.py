"""A customer and sales warehouse for an online shop, built on PySpark.

``sources`` reads raw tables and publishes warehouse tables, ``functions`` provides column expressions,
``operators`` and ``models`` transform DataFrames, and ``plans`` and ``streaming`` compose them into
jobs that take a SparkSession and the location of the raw tables.
"""

from tillhouse.rules import Rules
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Rules", "Warehouse", "build_session"]
