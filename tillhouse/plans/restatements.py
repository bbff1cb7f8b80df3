"""Jobs that incrementally refresh stored aggregates, recomputing only the groups affected by the change feeds.

Alongside its aggregate, each job stores a few columns of the extract and the changes merged so far, and
reads only the Parquet pages relevant to a batch. A new extract therefore needs a new ``output``. Each batch
updates the aggregate first and the change tables last, and recomputes totals instead of incrementing them,
so a replayed or interrupted batch is never double-counted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tillhouse.frames import union_by_name
from tillhouse.functions.dates import days_between, truncate_to_month
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero, round_money
from tillhouse.functions.revenue import gross_revenue, net_revenue
from tillhouse.operators.changes import VERSION_COLUMNS, feed_to_changes
from tillhouse.operators.customers import compute_customer_value
from tillhouse.operators.lookup import build_key_filter
from tillhouse.rules import FEED_END_DATE
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.feeds import PatchedExtract
from tillhouse.sources.raw import read_stream, read_table, read_tables
from tillhouse.sources.schemas import ITEM_UPDATES, ITEMS, ORDER_UPDATES, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import consume_feed


def monthly_revenue_restated(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 1
) -> DataFrame:
    """Restate stored monthly revenue after new items, late returns and corrections.

    Each month shows its originally reported item count and revenue, in the ``old_`` columns, and the
    current values. Only the months that a changed item moves into or out of are rewritten.
    """
    warehouse = Warehouse(spark, output)
    feed = read_stream(spark, source, ITEM_UPDATES)
    revenue = MonthlyRevenue(warehouse)
    revenue.start(read_table(spark, source, ITEMS))
    consume_feed(feed, warehouse, "monthly_revenue_restated", revenue.apply, batches)
    return revenue.months.read()


def customer_metrics_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = FEED_END_DATE,
    batches: int = 1,
) -> DataFrame:
    """Refresh stored order counts, recency and net revenue for the customers affected by the feeds.

    Reassigning an order to another user updates both users, and a customer with no remaining orders is
    deleted. Inactivity grows even without changes, so it is computed at ``as_of`` instead of being stored.
    """
    warehouse = Warehouse(spark, output)
    order_feed, item_feed = (
        read_stream(spark, source, name) for name in (ORDER_UPDATES, ITEM_UPDATES)
    )
    metrics = CustomerMetrics(warehouse)
    metrics.start(*read_tables(spark, source, ORDERS, ITEMS))

    def merge_batch(messages: DataFrame) -> None:
        metrics.apply(messages.filter("is_order"), messages.filter(isnull("is_order")))

    combined_feed = union_by_name(
        order_feed.withColumn("is_order", lit(True)), item_feed
    )
    consume_feed(
        combined_feed, warehouse, "customer_metrics_current", merge_batch, batches
    )
    days_inactive = days_between("last_order_at", as_of).alias("days_inactive")
    return metrics.customers.read().select(
        "user_id", "order_count", "last_order_at", days_inactive, "net_revenue"
    )


class MonthlyRevenue:
    """Maintains originally reported and current monthly revenue in a table partitioned by month."""

    CURRENT = ("item_count", "gross", "net")
    FIRST_REPORTED = ("old_item_count", "old_gross", "old_net")

    def __init__(self, warehouse: Warehouse):
        self.months = warehouse.table(
            "monthly_revenue_restated", partition_by=col("month")
        )
        self.items = PatchedExtract(
            warehouse, "monthly_revenue_item", key="id", group="month"
        )

    def start(self, items: DataFrame) -> None:
        """Run the initial load from the extract, skipping tables that already exist."""
        sales = self._sales(items.filter(all_not_null("order_id")))
        self.items.load(sales)
        if not self.months.exists():
            totals = self._totals(sales).select("month", *self.CURRENT, *self.CURRENT)
            self.months.replace(
                totals.toDF("month", *self.FIRST_REPORTED, *self.CURRENT)
            )

    def apply(self, messages: DataFrame) -> None:
        """Overwrite the old and new month partitions of the items in a batch of messages."""
        changes = feed_to_changes(
            messages.filter(all_not_null("id")), deleted=isnull("order_id")
        )
        changes = self._sales(changes, *VERSION_COLUMNS)
        affected_months = self.months.partitions_of(
            union_by_name(self.items.past_versions(changes), changes)
        )
        is_affected = self.months.in_partitions(affected_months)
        current = self._totals(
            self.items.after(changes, lambda df: df.filter(is_affected)).filter(
                is_affected
            )
        )
        restated = (
            union_by_name(
                self.months.read(affected_months).drop(*self.CURRENT), current
            )
            .groupBy("month")
            .agg(
                *[
                    null_to_zero(F.max(name)).alias(name)
                    for name in (*self.FIRST_REPORTED, *self.CURRENT)
                ]
            )
            .filter(col("old_item_count") + col("item_count") > 0)
        )
        self.months.replace(restated, affected_months)
        self.items.merged.merge(changes)

    def _totals(self, sales: DataFrame) -> DataFrame:
        totals = sales.groupBy("month").agg(
            count("*"), round_money(gross_revenue()), round_money(net_revenue())
        )
        return totals.toDF("month", *self.CURRENT)

    @staticmethod
    def _sales(items: DataFrame, *extra_cols: str) -> DataFrame:
        return items.select(
            "id",
            truncate_to_month("created_at").alias("month"),
            "status",
            "sale_price",
            *extra_cols
        )


class CustomerMetrics:
    """Maintains the order count, last order time and net revenue of each customer."""

    ORDER_COLUMNS = ("order_id", "user_id", "status", "created_at")
    ITEM_COLUMNS = ("id", "order_id", "status", "sale_price")

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.customers = warehouse.keyed_table("customer_metrics_current", "user_id")
        self.orders = PatchedExtract(
            warehouse, "customer_metrics_order", key="order_id", group="user_id"
        )
        self.items = PatchedExtract(
            warehouse, "customer_metrics_item", key="id", group="order_id"
        )

    def start(self, orders: DataFrame, items: DataFrame) -> None:
        """Run the initial load of all customers from the extract, skipping tables that already exist."""
        orders, items = orders.select(*self.ORDER_COLUMNS), items.select(
            *self.ITEM_COLUMNS
        )
        run_in_parallel(
            self.spark, lambda: self.orders.load(orders), lambda: self.items.load(items)
        )
        if not self.customers.exists():
            self.customers.load(compute_customer_value(orders, items))

    def apply(self, order_messages: DataFrame, item_messages: DataFrame) -> None:
        """Recompute the customers affected by a batch from each feed, deleting those with no remaining orders."""
        order_changes = feed_to_changes(order_messages).select(
            *self.ORDER_COLUMNS, *VERSION_COLUMNS
        )
        item_changes = feed_to_changes(item_messages.filter(all_not_null("id"))).select(
            *self.ITEM_COLUMNS, *VERSION_COLUMNS
        )
        with scratch_scope(self.spark):
            # Materialize once; otherwise each use of the micro-batch rescans all of its files and columns.
            order_changes, item_changes = materialize(order_changes), materialize(
                item_changes
            )
            affected_users = materialize(self._affected(order_changes, item_changes))
            orders = materialize(
                self.orders.after(
                    order_changes, build_key_filter(affected_users, "user_id")
                )
            )
            items = self.items.after(item_changes, build_key_filter(orders, "order_id"))
            recomputed = affected_users.join(
                compute_customer_value(orders, items), "user_id", "left"
            )
            self.customers.put(
                recomputed,
                (self.customers.last_batch() or 0) + 1,
                deleted=isnull("order_count"),
            )
            run_in_parallel(
                self.spark,
                lambda: self.items.merged.merge(item_changes),
                lambda: self.orders.merged.merge(order_changes),
            )

    def _affected(self, order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
        """Return the old and new user ids of orders that changed or had an item added, removed or updated."""
        changed_rows = union_by_name(
            order_changes, item_changes, self.items.past_versions(item_changes)
        )
        past_orders = self.orders.past_versions(
            materialize(changed_rows.select("order_id"))
        )
        return (
            union_by_name(past_orders, order_changes)
            .filter(all_not_null("user_id"))
            .select("user_id")
            .distinct()
        )
