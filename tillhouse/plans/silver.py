"""Silver jobs: clean each raw table, join them at item grain and reconcile row counts.

Cleaning drops only rows with a missing key. Duplicates are kept, so that totals can be traced to the source.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.frames import create_single_row_df
from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators import audit, cleaning, item_base
from tillhouse.operators.skew import UNKNOWN_SKEW, ShopSkew
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import read_shop, read_table, read_tables
from tillhouse.sources.schemas import COUNTRY_ALIASES, ITEMS, ORDERS, USERS, ShopTables
from tillhouse.sources.warehouse import ValidationError, Warehouse

_log = logging.getLogger(__name__)


def users_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the silver users table, with normalised text, filled age, sign-up cohort and age band.

    Rows without an id are dropped. Emails are lower-cased, countries and states upper-cased, and all are
    trimmed. A missing age is filled with 0, which keeps it visible where mean imputation would hide it.
    """
    return Warehouse(spark, output).replace(
        "users_clean", cleaning.clean_users(read_table(spark, source, USERS))
    )


def orders_clean(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed orders that have a user id, keeping their raw column names."""
    return cleaning.clean_orders(read_table(spark, source, ORDERS))


def orders_clean_sla(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the silver orders table, with days to ship and deliver and the late flag.

    Orders without a user are dropped. Days are calendar days, and an order is not flagged late until it
    has shipped; ``shipping_backlog_daily`` counts unshipped orders.
    """
    orders = cleaning.clean_orders_with_sla(read_table(spark, source, ORDERS), rules)
    return Warehouse(spark, output).replace("orders_clean_sla", orders)


def order_items_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the silver items table, with prices rounded to cents, the returned flag and net revenue.

    Items without an order or a user are dropped. Net revenue is 0 for returned items; cancelled ones keep their price.
    """
    return Warehouse(spark, output).replace(
        "order_items_clean", cleaning.clean_items(read_table(spark, source, ITEMS))
    )


def silver_orders_full(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the analytical base table: every clean item left-joined to its order and its customer.

    Customers are joined on the item's user id. An item with no matching order or customer is kept,
    with nulls for that side; duplicate order or customer rows produce one row per match.
    ``silver_orders_full_checks`` records how many rows this fan-out added.
    """
    raw = read_shop(spark, source)
    orphan_count_df = audit.orders_without_user(raw.orders, raw.users)
    return store_item_base(
        Warehouse(spark, output),
        cleaning.clean_shop(raw, rules),
        lambda: orphan_count_df.first()[0],
    )


def store_item_base(
    warehouse: Warehouse,
    silver: ShopTables,
    count_orphans: Callable[[], int],
    skew: ShopSkew = UNKNOWN_SKEW,
) -> DataFrame:
    """Join the silver tables and publish the result, partitioned by order month, unless items were lost.

    The validation counts are written to ``silver_orders_full_checks`` whether or not the check passes.
    """
    table = warehouse.table(
        "silver_orders_full", partition_by=truncate_to_month("order_created_at")
    )
    staged, orphan_count = run_in_parallel(
        warehouse.spark,
        lambda: table.stage(item_base.join_item_base(silver, skew)),
        count_orphans,
    )
    coverage = item_base.compute_item_coverage(silver.items, staged.read()).first()
    checks = {"orders_without_user": orphan_count, **coverage.asDict()}
    _log.info("Checked the joined base: %s", checks)
    warehouse.replace(
        "silver_orders_full_checks", create_single_row_df(warehouse.spark, **checks)
    )
    if coverage.lost_items:
        raise ValidationError(
            f"The joined base lost {coverage.lost_items} of {coverage.clean_items} items"
        )
    return staged.publish().read()


def join_validation(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute control totals for the analytical base table: rows, orders, users, revenue and shipping times.

    Totals are derived from the raw tables without building the base table, so they independently
    validate a stored one. Late shipments and mean days are computed over base table rows, not orders.
    """
    return item_base.compute_control_totals(
        cleaning.clean_shop(read_shop(spark, source), rules)
    )


def silver_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the complete raw rows that cleaning drops, and list them with the rejection reason.

    For each raw table, the silver and quarantined row counts sum to the source row count.
    """
    rejected = Warehouse(spark, output).replace(
        "silver_quarantine", cleaning.find_rejected_rows(read_shop(spark, source))
    )
    detail_cols = ["order_id", "user_id", "email", "sale_price", "created_at"]
    return rejected.select(
        "table_name", "reason", col("id").alias("item_id"), *detail_cols
    )


def users_deduplicated(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write users deduplicated by id, so that joins on it no longer inflate revenue.

    The row with the latest sign-up is kept, and values from different rows are never mixed.
    ``source_rows`` is the id's original row count and ``conflicting`` flags whether those rows differed.
    """
    users = cleaning.deduplicate_users(read_table(spark, source, USERS))
    return Warehouse(spark, output).replace("users_deduplicated", users, unique="id")


def cleaning_validation(spark: SparkSession, source: str) -> DataFrame:
    """Count user rows with a missing age, a country in the wrong case, or no age band."""
    return cleaning.summarise_cleaning_impact(read_table(spark, source, USERS))


def null_date_preview(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Preview how cleaning handles missing ages and sign-up times, using the users with the lowest ids."""
    return cleaning.preview_cleaned_users(read_table(spark, source, USERS), limit)


def country_alias_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count users per canonical country, merging codes and long forms, and list unmapped spellings.

    Rows that are not ``mapped`` are the spellings to add to the ``country_aliases`` table.
    """
    return cleaning.count_users_by_canonical_country(
        *read_tables(spark, source, USERS, COUNTRY_ALIASES)
    )
