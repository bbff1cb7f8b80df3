"""Streaming jobs for the silver items table and daily revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.frames import alias_columns, union_by_name
from tillhouse.functions.dates import day_of, year_of
from tillhouse.functions.nulls import any_null, all_not_null
from tillhouse.functions.numbers import sum_where, sum_columns
from tillhouse.functions.revenue import gross_revenue, has_status, net_revenue
from tillhouse.operators.changes import feed_to_changes
from tillhouse.operators.cleaning import (
    REQUIRED_COLUMNS,
    find_incomplete_rows,
    price_items,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.lookup import cluster_by_column, build_key_filter
from tillhouse.operators.rollups import get_user_countries
from tillhouse.rules import RETURNS_AND_CANCELLATIONS
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import read_stream, read_table
from tillhouse.sources.schemas import ITEM_UPDATES, ITEMS, USERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import CATCH_UP, Pace, run_stream


def stream_silver_items(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert the latest version of each item from the item feed into ``items_current``.

    Messages with a null item, order or user id are quarantined. If such a message is an item's
    latest version, the item is deleted from the table, matching the result of a full rebuild.
    """
    warehouse = Warehouse(spark, output)
    required_columns = REQUIRED_COLUMNS[ITEMS]
    items_table = warehouse.keyed_table("items_current", "item_id")
    quarantine_table = warehouse.keyed_table("item_updates_quarantine", "update_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        priced_df = price_items(batch_df.drop("shipped_at", "delivered_at"))
        priced_df = priced_df.select(
            *priced_df.drop("updated_at").columns, "updated_at"
        )
        run_in_parallel(
            spark,
            lambda: items_table.merge(
                feed_to_changes(priced_df, deleted=any_null(*required_columns)).drop(
                    "update_id"
                ),
                batch_id,
            ),
            lambda: quarantine_table.merge(
                feed_to_changes(
                    find_incomplete_rows(batch_df, "id", *required_columns)
                ),
                batch_id,
            ),
        )

    run_stream(
        read_stream(spark, source, ITEM_UPDATES, pace.files_per_batch),
        warehouse,
        "items_current",
        process_batch,
        pace,
    )
    return items_table.read()


def stream_daily_revenue(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally aggregate gross, net and lost revenue by day and country into ``daily_revenue``.

    Each item with an order id and a timestamp is counted once, under its sale date and its user's
    country at the start of the run. Each batch's totals are added to the affected year partitions.
    """
    warehouse = Warehouse(spark, output)
    revenue_table = warehouse.table("daily_revenue", partition_by=year_of("day"))
    measures = {
        "item_count": count("*"),
        "gross_revenue": gross_revenue(),
        "net_revenue": net_revenue(),
        "lost_revenue": sum_where(has_status(*RETURNS_AND_CANCELLATIONS), "sale_price"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if revenue_table.has_batch(batch_id):
            return
        enriched_df = skew_join(
            batch_df,
            materialize(build_key_filter(batch_df, "user_id")(countries_df)),
            "user_id",
        )
        totals_df = enriched_df.groupBy("day", "country").agg(*alias_columns(measures))
        affected_years = None
        if revenue_table.exists():
            totals_df = materialize(totals_df)
            affected_years = revenue_table.partitions_of(totals_df)
            totals_df = (
                union_by_name(totals_df, revenue_table.read(affected_years))
                .groupBy("day", "country")
                .agg(*sum_columns(*measures))
            )
        revenue_table.replace(totals_df, affected_years, batch_id)

    sales_df = read_stream(spark, source, ITEMS, pace.files_per_batch).filter(
        all_not_null("order_id", "created_at")
    )
    sales_df = sales_df.select(
        "user_id", day_of("created_at").alias("day"), "status", "sale_price"
    )
    with scratch_scope(spark):
        countries_df = materialize(
            cluster_by_column(
                get_user_countries(read_table(spark, source, USERS)), "user_id"
            )
        )
        run_stream(sales_df, warehouse, "daily_revenue", process_batch, pace)
    return revenue_table.read()
