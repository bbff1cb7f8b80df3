"""Jobs that upsert the change feeds into stored tables instead of running a full reload.

The first run loads the extract. Every run then merges the feed files that have landed since the previous
run, regardless of the ids they contain. Merges are idempotent, so a run can safely be interrupted at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.changes import feed_to_changes, with_feed_applied
from tillhouse.operators.cleaning import find_incomplete_rows, normalise_users
from tillhouse.operators.history import (
    build_location_history,
    compute_revenue_by_residence,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.raw import read_stream, read_table, read_tables
from tillhouse.sources.schemas import (
    ITEM_UPDATES,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    USER_UPDATES,
    USERS,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import consume_feed


def orders_upsert(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the order feed into ``orders_current`` and return that table.

    An order's latest version replaces all of its rows, and late-arriving older versions are
    ignored. Unchanged orders keep their rows, with a null ``updated_at``.
    """
    warehouse = Warehouse(spark, output)
    feed = read_stream(spark, source, ORDER_UPDATES)
    orders = warehouse.keyed_table("orders_current", "order_id")
    if not orders.exists():
        orders.load(_with_null_updated_at(read_table(spark, source, ORDERS)))
    consume_feed(
        feed,
        warehouse,
        "orders_current",
        lambda messages: orders.merge(feed_to_changes(messages)),
        batches,
    )
    return orders.read()


def users_upsert(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new, changed and closed accounts into the normalised ``users_current`` and return it.

    A closed account is deleted, and only a newer version restores it. Messages without
    an id cannot be applied and are written to ``user_updates_quarantine``.
    """
    warehouse = Warehouse(spark, output)
    feed = read_stream(spark, source, USER_UPDATES)
    users = warehouse.keyed_table("users_current", "user_id")
    quarantine = warehouse.keyed_table("user_updates_quarantine", "update_id")
    if not users.exists():
        users.load(
            _with_null_updated_at(
                normalise_users(
                    read_table(spark, source, USERS).filter(all_not_null("id"))
                )
            )
        )

    def merge_batch(messages: DataFrame) -> None:
        quarantine.merge(feed_to_changes(find_incomplete_rows(messages, "id")))
        users.merge(feed_to_changes(normalise_users(messages), deleted=col("deleted")))

    consume_feed(feed, warehouse, "users_current", merge_batch, batches)
    return users.read()


def customer_location_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each account's country and state as SCD Type 2 history, so that a move does not alter past reports.

    The extract opens the first interval, with a null ``valid_from``. A move or an account closure ends an
    interval at its event time, however late the message arrived; other updates do not create a new version.
    """
    with scratch_scope(spark):
        history = build_location_history(
            *read_tables(spark, source, USERS, USER_UPDATES)
        )
        return Warehouse(spark, output).replace("customer_location_history", history)


def revenue_at_sale_location(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue by each customer's country at the time of sale and current country.

    The change feeds are applied to items and accounts first. Rows where the two countries differ show
    the revenue that moves and closed accounts would reattribute in a report by current country.
    """
    items, item_feed, users, user_feed = read_tables(
        spark, source, ITEMS, ITEM_UPDATES, USERS, USER_UPDATES
    )
    with scratch_scope(spark) as materialize_outer:
        sales = with_feed_applied(
            items.select("id", "user_id", "created_at", "status", "sale_price"),
            item_feed,
            "id",
        )
        return materialize_outer(
            compute_revenue_by_residence(
                materialize(sales),
                materialize(build_location_history(users, user_feed)),
            )
        )


def _with_null_updated_at(df: DataFrame) -> DataFrame:
    return df.withColumn("updated_at", lit(None).cast("timestamp_ntz"))
