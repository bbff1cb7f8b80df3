"""Full refresh: audit the raw tables, then rebuild the silver and gold layers."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.frames import union_by_name
from tillhouse.functions.numbers import from_cents, to_cents
from tillhouse.operators.cleaning import clean_orders, clean_shop, apply_country_aliases
from tillhouse.operators.customers import build_customer_dimension
from tillhouse.operators.rollups import shared_totals
from tillhouse.operators.sales import compute_performance_by_country
from tillhouse.operators.skew import ShopSkew
from tillhouse.plans.audit import store_audit
from tillhouse.plans.silver import store_item_base
from tillhouse.rules import DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import read_shop, read_table
from tillhouse.sources.schemas import COUNTRY_ALIASES, ORDERS, ShopTables
from tillhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

CLEAN_TABLES = ("users_clean", "orders_clean_sla", "order_items_clean")
LAYERS = {
    "silver": (*CLEAN_TABLES, "silver_orders_full"),
    "gold": ("dim_customers_gold", "fct_sales_performance"),
}


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
    merge_countries: bool = False,
) -> DataFrame:
    """Rebuild the warehouse and return the row count and net revenue of each silver and gold table.

    Audit results are written first and never fail the run. Gold is staged in parallel with silver and
    published only after validating that the joined base table contains every item. Each table is
    replaced atomically, so an interrupted run can safely be retried.

    If ``database`` is set, the tables are also exposed as views in that catalog database. If
    ``merge_countries`` is set, the codes and long names in ``country_aliases`` map to their canonical country.
    """
    warehouse, raw = Warehouse(spark, output), read_shop(spark, source)
    with shared_totals(raw.items) as totals:
        failure_counts = _log_failed_checks(store_audit(warehouse, raw, rules, totals))
        if merge_countries:
            mapped_users = apply_country_aliases(
                raw.users, read_table(spark, source, COUNTRY_ALIASES)
            )
            raw = raw._replace(users=mapped_users.drop("mapped"))
        skew = ShopSkew.find(raw.users, clean_orders(raw.orders))

        def store_silver() -> None:
            silver = warehouse.replace_all(
                dict(zip(CLEAN_TABLES, clean_shop(raw, rules), strict=True))
            )
            store_item_base(
                warehouse,
                ShopTables(*silver),
                lambda: failure_counts[ORDERS, "orphan_user"],
                skew,
            )

        # Build gold from raw because it needs data silver drops: users without an id, items without a user, unrounded prices.
        dim_table, fact_table = map(warehouse.table, LAYERS["gold"])
        _, *staged_versions = run_in_parallel(
            spark,
            store_silver,
            lambda: dim_table.stage(
                build_customer_dimension(*raw, as_of, rules, skew, totals)
            ),
            lambda: fact_table.stage(
                compute_performance_by_country(*raw, rules, skew, totals)
            ),
        )
    for version in staged_versions:
        version.publish()

    table_layers = [(name, layer) for layer, names in LAYERS.items() for name in names]
    if database:
        for name, _ in table_layers:
            warehouse.expose(name, database)
    return union_by_name(
        *[
            _compute_control_total(warehouse.read(name), name, layer)
            for name, layer in table_layers
        ]
    )


def _log_failed_checks(report: DataFrame) -> dict[tuple[str, str], int]:
    """Log the failed audit checks and return the failing row counts keyed by table and check."""
    failure_counts = {}
    for table, check, total_count, failure_count, passed in report.collect():
        failure_counts[table, check] = failure_count
        if not passed:
            _log.info(
                "Audit: %d of %d rows of %s fail %s",
                failure_count,
                total_count,
                table,
                check,
            )
    return failure_counts


def _compute_control_total(df: DataFrame, name: str, layer: str) -> DataFrame:
    revenue = (
        col("receita_liquida")
        if "receita_liquida" in df.columns
        else lit(None).cast("double")
    )
    return df.select(
        lit(name).alias("table_name"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        from_cents(F.sum(to_cents(revenue))).alias("net_revenue"),
    )
