"""Nightly jobs that apply the change feeds to the raw extract and publish the gold tables for BI."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.frames import alias_columns, union_by_name
from tillhouse.functions.dates import day_of
from tillhouse.functions.numbers import from_cents, to_cents, null_to_zero
from tillhouse.operators.changes import with_feed_applied
from tillhouse.operators.cleaning import clean_orders
from tillhouse.operators.rollups import shared_totals
from tillhouse.operators.skew import ShopSkew
from tillhouse.plans.gold import GOLD_TABLES, GoldBuilder
from tillhouse.rules import (
    ACTIVE,
    CHURNED,
    DEFAULT_RULES,
    EXTRACT_DATE,
    FEED_END_DATE,
    Rules,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import read_shop, read_tables
from tillhouse.sources.schemas import (
    ITEM_UPDATES,
    ORDER_UPDATES,
    USER_UPDATES,
    ShopTables,
)
from tillhouse.sources.warehouse import Warehouse


def publish_gold(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = "gold",
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
    apply_feeds: bool = True,
) -> DataFrame:
    """Apply the change feeds, rebuild gold for ``as_of`` (default: today), and publish views in ``database``.

    The raw tables are not modified. Each view switches to its new table atomically, so an interrupted
    run never exposes a partial table. Returns control totals computed from those views and writes
    them to ``gold_runs``, overwriting the partition of any earlier run for the same date.
    """
    warehouse, shop, as_of = (
        Warehouse(spark, output),
        read_shop(spark, source),
        as_of or date.today(),
    )
    with scratch_scope(spark):
        if apply_feeds:
            feeds = read_tables(
                spark, source, USER_UPDATES, ORDER_UPDATES, ITEM_UPDATES
            )
            users, orders, items = map(
                with_feed_applied,
                _prune_columns_for_gold(shop),
                feeds,
                ("id", "order_id", "id"),
            )
            # Items are not materialized because they are read only once, to compute the order totals.
            shop = ShopTables(
                *run_in_parallel(
                    spark, partial(materialize, users), partial(materialize, orders)
                ),
                items,
            )
        skew = ShopSkew.find(shop.users, clean_orders(shop.orders))
        with shared_totals(shop.items) as order_totals:
            builder = GoldBuilder(warehouse, shop, rules, database, skew, order_totals)
            run_in_parallel(
                spark,
                partial(builder.store_customers, as_of),
                builder.store_countries,
                builder.store_orders,
            )
    totals = union_by_name(
        *[
            _compute_control_total(spark.table(f"{database}.{name}"), name, as_of)
            for name in GOLD_TABLES
        ]
    )
    runs_table = warehouse.table("gold_runs", partition_by=col("as_of"))
    runs_table.replace(totals, [as_of])
    return runs_table.read([as_of])


def gold_nightly_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    extracted_on: date = EXTRACT_DATE,
    as_of: date = FEED_END_DATE,
) -> DataFrame:
    """Publish gold for the extract date, then for ``as_of`` with the feeds applied, and return both runs' totals.

    This bootstraps a warehouse for later ``publish_gold`` runs and shows the effect of the change feeds.
    If ``database`` is omitted, the tables are published in a new database.
    """
    publish = partial(publish_gold, spark, source, Warehouse(spark, output).location)
    database = database or f"gold_{uuid.uuid4().hex}"
    return union_by_name(
        publish(database, extracted_on, apply_feeds=False), publish(database, as_of)
    )


def _prune_columns_for_gold(shop: ShopTables) -> ShopTables:
    """Drop the columns gold does not use. Spark cannot prune them because changes are applied as whole rows."""
    items = shop.items.select("id", "order_id", "status", "sale_price")
    return ShopTables(
        shop.users.drop("postal_code"), shop.orders.drop("returned_at"), items
    )


def _compute_control_total(table: DataFrame, name: str, as_of: date) -> DataFrame:
    totals = {
        "row_count": count("*"),
        "net_revenue": from_cents(null_to_zero(F.sum(to_cents("receita_liquida")))),
    }
    if "segmento_recencia" in table.columns:
        for column, segment in {"active_rows": ACTIVE, "churned_rows": CHURNED}.items():
            totals[column] = count_if(col("segmento_recencia") == segment)
    return table.select(
        day_of(as_of).alias("as_of"),
        lit(name).alias("table_name"),
        *alias_columns(totals),
    )
