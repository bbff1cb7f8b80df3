"""Streaming jobs that incrementally update warehouse tables as files land in the raw tables.

Arbitrarily late data must still be processed, so no job sets a watermark. Each job takes a ``Pace``;
by default it processes all available files, stops and returns its table. The next run with the same
``output`` resumes from the checkpoint. Replaying a batch after a restart is idempotent.
"""

from tillhouse.streaming.runner import Pace

__all__ = ["Pace"]
