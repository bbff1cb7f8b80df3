"""Bronze jobs: data quality checks on the raw tables, run before any metrics are computed.

Rows are checked as stored: duplicates are counted, and blank strings are not treated as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillhouse.functions.numbers import percent
from tillhouse.functions.revenue import has_status
from tillhouse.operators import audit, profiling
from tillhouse.operators.profiling import (
    count_by_key,
    get_top_counts,
    find_duplicate_keys,
)
from tillhouse.operators.rollups import EMPTY_TOTALS, SharedTotals
from tillhouse.rules import (
    CANCELLED,
    COMPLETE,
    DEFAULT_RULES,
    PROCESSING,
    RETURNED,
    SHIPPED,
    Rules,
)
from tillhouse.sources.raw import read_shop, read_table, read_tables
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS, ShopTables
from tillhouse.sources.warehouse import Warehouse

DEFAULT_ROW_LIMIT = 20


def bronze_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check grain, keys, completeness, ranges, spelling variants and orphan records, and write the results.

    Returns ``audit_report``: one row per table and check, with the failing row count. The other
    ``audit_*`` tables hold the details: all duplicate or orphan keys, duplicate emails and country
    variants, plus the most frequent duplicates of each type.
    """
    return store_audit(Warehouse(spark, output), read_shop(spark, source), rules)


def store_audit(
    warehouse: Warehouse,
    raw: ShopTables,
    rules: Rules,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Write the invalid keys, then the report and top duplicates derived from them, and return the report."""
    invalid_user_ids, invalid_order_ids, email_duplicates, _ = warehouse.replace_all(
        {
            "audit_broken_user_ids": audit.find_invalid_user_ids(raw),
            "audit_broken_order_ids": audit.find_invalid_order_ids(raw, totals),
            "audit_shared_emails": audit.find_duplicate_emails(raw.users),
            "audit_country_spellings": audit.count_country_variants(raw.users),
        }
    )

    def get_top_duplicates(keys: DataFrame, table: str) -> DataFrame:
        return get_top_counts(
            keys.filter(col(table) > 1).select("key", col(table).alias("rows")),
            DEFAULT_ROW_LIMIT,
        )

    report, *_ = warehouse.replace_all(
        {
            "audit_report": audit.audit_report(
                raw, invalid_user_ids, invalid_order_ids, email_duplicates, rules
            ),
            "audit_most_repeated_user_ids": get_top_duplicates(invalid_user_ids, USERS),
            "audit_most_repeated_order_ids": get_top_duplicates(
                invalid_order_ids, ORDERS
            ),
            "audit_most_repeated_emails": get_top_counts(
                email_duplicates, DEFAULT_ROW_LIMIT
            ),
        }
    )
    return report


def grain_orders(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return the most frequent order ids in the orders table. All counts are 1 if the id is unique."""
    return get_top_counts(
        count_by_key(read_table(spark, source, ORDERS), "order_id", "frequencia"), limit
    )


def grain_order_items(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return the order ids with the most item rows, showing that items have a finer grain than orders.

    Items with a null order id are counted as one group.
    """
    return get_top_counts(
        count_by_key(read_table(spark, source, ITEMS), "order_id", "frequencia"), limit
    )


def duplication_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct orders in the item and order tables, and sum revenue, which is only recorded on items."""
    return audit.compare_revenue_sources(*read_tables(spark, source, ITEMS, ORDERS))


def pk_integrity_users(spark: SparkSession, source: str) -> DataFrame:
    """Measure the primary key integrity of the user id. Rows with a null id count as duplicates."""
    integrity = profiling.check_key_integrity(read_table(spark, source, USERS), "id")
    return integrity.toDF(
        "total_linhas", "ids_unicos", "linhas_duplicadas", "pct_integridade"
    )


def pk_duplicates_users(
    spark: SparkSession, source: str, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the most duplicated user ids, including null. The result is empty if there are no duplicates."""
    return get_top_counts(
        find_duplicate_keys(read_table(spark, source, USERS), "id", "ocorrencias"),
        limit,
    )


def duplicate_emails(
    spark: SparkSession, source: str, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the most duplicated emails (trimmed, case-insensitive) to detect duplicate sign-ups."""
    return get_top_counts(
        audit.find_duplicate_emails(read_table(spark, source, USERS)), limit
    )


def null_profile_users(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in the user columns that reports depend on, and compute email completeness."""
    conditions = profiling.null_conditions(audit.CRITICAL_USER_COLUMNS, "nulos_")
    counts = profiling.count_conditions(
        read_table(spark, source, USERS), "total_usuarios", conditions
    )
    email_count = col("total_usuarios") - col("nulos_email")
    return counts.withColumn(
        "pct_completude_email", percent(email_count, "total_usuarios", 1)
    )


def country_distribution(
    spark: SparkSession, source: str, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the most common raw country values with their percentage of all users."""
    users = read_table(spark, source, USERS)
    return profiling.compute_value_distribution(
        users, "country", "total_usuarios", "pct_do_total", limit
    )


def country_before_after(
    spark: SparkSession, source: str, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the most common raw country values alongside their normalised form."""
    return get_top_counts(
        audit.count_country_variants(read_table(spark, source, USERS)), limit
    )


def age_range(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the minimum, maximum and mean of all ages, valid or not, and the out-of-range count."""
    profile = profiling.profile_value_range(
        read_table(spark, source, USERS), "age", rules.min_age, rules.max_age
    )
    return profile.toDF(
        "idade_minima", "idade_maxima", "idade_media", "idades_invalidas"
    )


def orders_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count orders by status, and orders with a null user or date, which customer metrics cannot use."""
    null_check_columns = {
        "usuario": "user_id",
        "data": "created_at",
        "envio": "shipped_at",
        "entrega": "delivered_at",
    }
    statuses = {
        "completos": COMPLETE,
        "cancelados": CANCELLED,
        "devolvidos": RETURNED,
        "em_processamento": PROCESSING,
        "enviados": SHIPPED,
    }
    conditions = {
        f"pedidos_sem_{label}": isnull(column)
        for label, column in null_check_columns.items()
    }
    conditions |= {label: has_status(status) for label, status in statuses.items()}
    return profiling.count_conditions(
        read_table(spark, source, ORDERS), "total_pedidos", conditions
    )


def orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count orders with a null or unmatched user id, which an inner join would drop."""
    return audit.orders_without_user(*read_tables(spark, source, ORDERS, USERS))


def item_status_audit(spark: SparkSession, source: str) -> DataFrame:
    """List all item status variants and the amount by which the misspelled ones overstate net revenue.

    Reports match statuses exactly, so an item marked ``returned`` or ``CANCELLED`` still counts
    as sold. ``meant_status`` is the trimmed, case-insensitive match, or null for an unknown status.
    """
    return audit.audit_status_variants(read_table(spark, source, ITEMS))


def price_outliers(spark: SparkSession, source: str, factor: float = 5.0) -> DataFrame:
    """Find items with likely price errors. Cleaning keeps them, so all revenue figures include them.

    A price is flagged if it is zero or negative, or at least ``factor`` times above or below the
    product's most frequent price.
    """
    return audit.find_price_outliers(read_table(spark, source, ITEMS), factor)


def order_item_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that are inconsistent between the order and item tables or have out-of-order timestamps.

    An order is flagged if its order row is missing or duplicated, it has no items, its declared item
    count differs from the actual count, or it has more than one user across both tables.
    """
    return audit.find_order_discrepancies(*read_tables(spark, source, ORDERS, ITEMS))


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly raw, silver and net revenue by dropped rows, duplicates, returns and cancellations.

    ``silver_gross`` is ``raw_gross`` minus the revenue ``dropped`` in cleaning, plus the revenue
    ``duplicated`` by join fan-out on duplicate order and user keys. Subtracting returns gives
    ``silver_net``, and also subtracting cancellations gives ``strict_net``.
    """
    return audit.build_revenue_bridge(*read_tables(spark, source, ITEMS, ORDERS, USERS))
