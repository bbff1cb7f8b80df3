"""Stream-stream join of items to orders.

Spark's stream-stream outer join requires a watermark, which drops late rows and delays unmatched
rows until the watermark passes them. Instead, this module persists incoming events to a log and
joins each micro-batch to the logged events with the same order ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize
from tillhouse.sources.raw import read_stream
from tillhouse.sources.schemas import ITEMS, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.log import BatchLog
from tillhouse.streaming.runner import CATCH_UP, Pace, run_stream

_ITEM_COLUMNS = ("item_id", "order_id", "user_id", "sale_price", "item_created_at")
_ORDER_COLUMNS = ("order_status", "order_created_at")


def stream_order_item_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    within_hours: int = 72,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Join each item to the rows of its order created at most ``within_hours`` before it.

    Matches are appended to ``matched_items`` once both sides have arrived, in either order. Items
    with no match yet are kept in ``unmatched_items``. Returns the union of both tables. Rows with
    a null ``order_id``, ``user_id`` or ``created_at`` are excluded.
    """
    warehouse = Warehouse(spark, output)
    items_df, orders_df = (
        read_stream(spark, source, name, pace.files_per_batch).filter(
            all_not_null("order_id", "user_id", "created_at")
        )
        for name in (ITEMS, ORDERS)
    )
    # Union the streams so that both sides share a checkpoint and a batch id.
    events_df = union_by_name(
        items_df.select("id", "order_id", "user_id", "sale_price", "created_at").toDF(
            *_ITEM_COLUMNS
        ),
        orders_df.select("order_id", "status", "created_at").toDF(
            "order_id", *_ORDER_COLUMNS
        ),
    )
    matcher = OrderMatcher(warehouse, within_hours)
    run_stream(events_df, warehouse, "matched_items", matcher.store, pace)
    return union_by_name(matcher.matched.read(), matcher.unmatched.read()).select(
        *_ITEM_COLUMNS, *_ORDER_COLUMNS
    )


class OrderMatcher:
    """Maintains the join state: the event log, matched item-order pairs and unmatched items."""

    def __init__(self, warehouse: Warehouse, within_hours: int):
        self.log = BatchLog(warehouse, "matched_items_arrivals", "order_id")
        self.matched = warehouse.table("matched_items")
        self.unmatched = warehouse.keyed_table("unmatched_items", "arrival")
        self.within_hours = within_hours

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Replays are idempotent for all three tables."""
        history_df = materialize(
            self.log.earlier(_with_arrival_id(batch_df, batch_id), batch_id)
        )
        new_df = self.log.add(_with_arrival_id(batch_df, batch_id), batch_id)
        matched_df = materialize(
            union_by_name(
                self._pair(new_df, union_by_name(new_df, history_df)),
                self._pair(history_df, new_df),
            )
        )
        self.matched.append(
            matched_df.select(*_ITEM_COLUMNS, *_ORDER_COLUMNS), batch_id
        )

        unmatched_df = (
            _select_items(new_df)
            .join(matched_df.select("arrival").distinct(), "arrival", "left_anti")
            .drop("batch_id")
        )
        resolved_df = (
            matched_df.filter(col("batch_id") < batch_id).select("arrival").distinct()
        )
        self.unmatched.put(
            union_by_name(unmatched_df, resolved_df),
            batch_id,
            deleted=isnull("order_id"),
        )

    def _pair(self, item_side_df: DataFrame, order_side_df: DataFrame) -> DataFrame:
        orders_df = order_side_df.filter(all_not_null("order_created_at")).select(
            "order_id", *_ORDER_COLUMNS
        )
        joined_df = skew_join(
            _select_items(item_side_df),
            orders_df,
            "order_id",
            "inner",
            right_repeats=True,
        )
        sold_at = col("item_created_at")
        lookback = make_dt_interval(lit(0), lit(self.within_hours))
        return joined_df.filter(
            col("order_created_at").between(sold_at - lookback, sold_at)
        )


def _with_arrival_id(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Add a surrogate key so that exact duplicates are tracked separately while unmatched."""
    return events_df.withColumn(
        "arrival", concat(lit(f"{batch_id}/"), monotonically_increasing_id())
    )


def _select_items(events_df: DataFrame) -> DataFrame:
    return events_df.filter(all_not_null("item_created_at")).select(
        "arrival", "batch_id", *_ITEM_COLUMNS
    )
