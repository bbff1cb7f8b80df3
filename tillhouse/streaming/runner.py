"""Helpers for running streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.scratch import scratch_scope
from tillhouse.sources.feeds import split_into_batches
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    ``files_per_batch`` limits the size of a micro-batch. ``every`` sets a processing-time trigger,
    such as ``"1 minute"``, so the stream polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Run the streaming query for ``table_name``, calling ``process_batch`` with each micro-batch and its id."""
    checkpoint_path = warehouse.progress_folder(table_name)
    if warehouse.table(table_name).last_batch() is not None and not HadoopFileSystem(
        warehouse.spark, checkpoint_path
    ).exists(checkpoint_path):
        # Without the checkpoint, batch ids would reset and new batches would be skipped as replays.
        raise FileNotFoundError(
            f"{table_name} exists but its stream's progress is gone from {checkpoint_path}; use a new output"
        )

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_feed(
    feed_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    merge_batch: Callable[[DataFrame], None],
    num_batches: int,
) -> None:
    """Split the unprocessed messages for ``table_name`` into ``num_batches`` and call ``merge_batch`` on each.

    Files are tracked by name, so they may arrive in any order. Some may be redelivered after a restart,
    so ``merge_batch`` must be idempotent.
    """
    if num_batches < 1:
        raise ValueError(f"A feed needs at least one batch, not {num_batches}")

    def process_batch(messages_df: DataFrame, _: int) -> None:
        for batch_df in split_into_batches(messages_df, num_batches):
            merge_batch(batch_df)

    run_stream(feed_df, warehouse, table_name, process_batch, CATCH_UP)
