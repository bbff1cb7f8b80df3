"""Data quality checks and cross-table reconciliation reports for the raw shop tables."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.nulls import any_null, all_not_null
from tillhouse.functions.numbers import (
    from_cents,
    to_cents,
    null_to_zero,
    round_money,
    sum_where,
)
from tillhouse.functions.revenue import gross_revenue, has_status
from tillhouse.functions.text import normalise_lower, normalise_upper
from tillhouse.operators.cleaning import REQUIRED_COLUMNS, clean_orders
from tillhouse.operators.joins import skew_join
from tillhouse.operators.profiling import (
    find_invalid_keys,
    count_conditions,
    count_by_key,
    null_conditions,
    count_orphan_records,
    sum_orphan_rows,
    find_duplicate_keys,
    surplus_rows,
)
from tillhouse.operators.rollups import EMPTY_TOTALS, SharedTotals
from tillhouse.rules import (
    CANCELLED,
    DEFAULT_RULES,
    RETURNED,
    RETURNS_AND_CANCELLATIONS,
    STATUSES,
    Rules,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS, ShopTables

CRITICAL_USER_COLUMNS = ("id", "email", "age", "country", "gender", "created_at")
CRITICAL_ORDER_COLUMNS = ("user_id", "created_at", "shipped_at", "delivered_at")
CRITICAL_ITEM_COLUMNS = ("order_id", "user_id", "sale_price")


def find_invalid_user_ids(shop: ShopTables) -> DataFrame:
    """Return null, duplicate or orphaned user ids with their row counts in each table."""
    return find_invalid_keys(
        {
            USERS: (shop.users, "id"),
            ORDERS: (shop.orders, "user_id"),
            ITEMS: (shop.items, "user_id"),
        }
    )


def find_invalid_order_ids(
    shop: ShopTables, totals: SharedTotals = EMPTY_TOTALS
) -> DataFrame:
    """Return null, duplicate or orphaned order ids with their row counts in each table."""
    tables = {
        ORDERS: (shop.orders, "order_id"),
        ITEMS: (totals.counts(shop.items), "order_id"),
    }
    return find_invalid_keys(tables, weights={ITEMS: col("items")})


def find_duplicate_emails(users: DataFrame) -> DataFrame:
    """Return normalised emails that occur in more than one row, treating null as a value."""
    return find_duplicate_keys(
        users, normalise_lower("email").alias("email_normalizado"), "cadastros"
    )


def count_country_variants(users: DataFrame) -> DataFrame:
    """Return each raw country value with its normalised form and row count."""
    counts = count_by_key(users, col("country").alias("pais_original"), "ocorrencias")
    return counts.select(
        "pais_original",
        normalise_upper("pais_original").alias("pais_padronizado"),
        "ocorrencias",
    )


def audit_report(
    shop: ShopTables,
    invalid_user_ids: DataFrame,
    invalid_order_ids: DataFrame,
    duplicate_emails: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per table and check, with total and failing row counts.

    Row-level checks take one scan of each table. Uniqueness and referential integrity checks reuse
    the results of ``find_invalid_user_ids``, ``find_invalid_order_ids`` and ``find_duplicate_emails``.
    """
    user_checks = _run_table_checks(
        USERS,
        shop.users,
        {
            **null_conditions(CRITICAL_USER_COLUMNS, "null_"),
            "invalid_age": ~col("age").between(rules.min_age, rules.max_age),
            "unclean_country": col("country") != normalise_upper("country"),
        },
        repeated_id=invalid_user_ids.agg(surplus_rows(USERS)),
        repeated_email=duplicate_emails.agg(
            sum_where(isnotnull("email_normalizado"), col("cadastros") - 1)
        ),
    )
    order_checks = _run_table_checks(
        ORDERS,
        shop.orders,
        {
            **null_conditions(CRITICAL_ORDER_COLUMNS, "null_"),
            "unknown_status": ~has_status(*STATUSES),
        },
        repeated_order_id=invalid_order_ids.agg(surplus_rows(ORDERS)),
        orphan_user=invalid_user_ids.agg(sum_orphan_rows(ORDERS, USERS)),
    )
    item_checks = _run_table_checks(
        ITEMS,
        shop.items,
        null_conditions(CRITICAL_ITEM_COLUMNS, "null_"),
        orphan_order=invalid_order_ids.agg(sum_orphan_rows(ITEMS, ORDERS)),
        orphan_user=invalid_user_ids.agg(sum_orphan_rows(ITEMS, USERS)),
    )
    return union_by_name(user_checks, order_checks, item_checks).withColumn(
        "passed", col("failing_rows") == 0
    )


def _run_table_checks(
    table_name: str,
    df: DataFrame,
    row_checks: Mapping[str, Column],
    **failure_counts: DataFrame,
) -> DataFrame:
    """Return one row per check of a table; ``failure_counts`` are precomputed single-value DataFrames."""
    counts = count_conditions(df, "total_rows", row_checks)
    counts = counts.withColumns(
        {check: count.scalar() for check, count in failure_counts.items()}
    )
    results = counts.unpivot("total_rows", None, "check_name", "failing_rows")
    return results.select(
        lit(table_name).alias("table_name"), "check_name", "total_rows", "failing_rows"
    )


def orders_without_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return a single-row count of order rows whose user is null or unknown."""
    return count_orphan_records(orders, "user_id", users, "id", "pedidos_sem_usuario")


def compare_revenue_sources(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare distinct order counts in the item and order tables, and report total item revenue."""

    def summarise_source(
        df: DataFrame, label: str, *extra_metrics: Column
    ) -> DataFrame:
        return df.select(
            lit(label).alias("fonte"),
            count_distinct("order_id").alias("pedidos_unicos"),
            *extra_metrics,
        )

    revenue = round_money(F.sum("sale_price")).alias("receita_total")
    return union_by_name(
        summarise_source(items, "order_items (correto)", revenue),
        summarise_source(orders, "orders (incorreto para receita)"),
    )


def audit_status_variants(items: DataFrame) -> DataFrame:
    """Map each raw item status to its canonical value and report the net revenue overstated by mismatches."""
    canonical_status = coalesce(
        *[
            when(normalise_lower("status") == status.lower(), status)
            for status in STATUSES
        ]
    )
    is_missed_deduction = canonical_status.isin(*RETURNS_AND_CANCELLATIONS) & (
        canonical_status != col("status")
    )
    return items.groupBy("status").agg(
        canonical_status.alias("meant_status"),
        F.count("*").alias("item_count"),
        round_money(gross_revenue()).alias("gross_revenue"),
        round_money(when(is_missed_deduction, gross_revenue()).otherwise(0)).alias(
            "overstated_net"
        ),
    )


def find_price_outliers(items: DataFrame, factor: float) -> DataFrame:
    """Return items priced at zero or less, or at least ``factor`` times above or below the product's modal price.

    The modal price is the most frequent positive price; ties resolve to the lowest.
    """
    if factor <= 1:
        raise ValueError(f"factor must be above 1, not {factor}")
    cents = col("cents")
    modal_cents = col("usual")
    priced_items = items.filter(all_not_null("sale_price")).withColumnRenamed(
        "id", "item_id"
    )
    priced_items = priced_items.select(
        "item_id", "order_id", "product_id", to_cents("sale_price").alias("cents")
    )
    modal_prices = materialize(
        priced_items.filter(cents > 0)
        .groupBy("product_id", "cents")
        .count()
        .groupBy("product_id")
        .agg(max_by(cents, struct("count", -cents)).alias("usual"))
    )
    reason = (
        when(cents <= 0, "not_positive")
        .when(cents >= modal_cents * factor, "too_high")
        .when(cents * factor <= modal_cents, "too_low")
    )
    output_columns = [
        from_cents(cents).alias("sale_price"),
        from_cents(modal_cents).alias("usual_price"),
        reason.alias("reason"),
    ]
    checked_items = skew_join(priced_items, modal_prices, "product_id").select(
        "item_id", "order_id", "product_id", *output_columns
    )
    return checked_items.filter(all_not_null("reason"))


def find_order_discrepancies(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that are missing or duplicated, lack items, or have inconsistent item counts, users or timestamps."""
    time_columns = ["created_at", "shipped_at", "delivered_at", "returned_at"]
    out_of_order = [
        col(later) < col(earlier)
        for index, later in enumerate(time_columns)
        for earlier in time_columns[:index]
    ]
    order_rows = orders.select(
        "order_id",
        "user_id",
        "num_of_item",
        lit(True).alias("is_order"),
        reduce(or_, out_of_order).alias("disordered"),
    )
    order_stats = (
        union_by_name(
            order_rows,
            items.select("order_id", "user_id", lit(False).alias("is_order")),
        )
        .filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            count_if("is_order").alias("order_rows"),
            count_if(~col("is_order")).alias("item_rows"),
            F.max("num_of_item").alias("stated_items"),
            coalesce(F.min("user_id") != F.max("user_id"), lit(False)).alias(
                "user_differs"
            ),
            (count_if("disordered") > 0).alias("times_disordered"),
        )
    )
    actual_count = col("item_rows")
    expected_count = col("stated_items")
    flags = ["count_differs", "user_differs", "times_disordered"]
    return (
        order_stats.withColumn(
            "count_differs",
            (actual_count > 0)
            & expected_count.isNotNull()
            & (expected_count != actual_count),
        )
        .filter((col("order_rows") != 1) | (actual_count == 0) | greatest(*flags))
        .select("order_id", "order_rows", "item_rows", "stated_items", *flags)
    )


def build_revenue_bridge(
    items: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """Reconcile raw gross revenue to the net revenue of the joined base table, by month.

    Join fan-out repeats an item once per combination of matching order and user rows. Only duplicate
    keys cause fan-out, so only their counts are joined and the base table is never built.
    """
    duplicate_orders, duplicate_users = run_in_parallel(
        items.sparkSession,
        partial(
            materialize,
            find_duplicate_keys(clean_orders(orders), "order_id", "order_copies"),
        ),
        partial(
            materialize,
            find_duplicate_keys(users, col("id").alias("user_id"), "user_copies"),
        ),
    )
    priced_items = items.select(
        "order_id",
        "user_id",
        "status",
        truncate_to_month("created_at").alias("month"),
        to_cents("sale_price").alias("cents"),
    )
    joined = skew_join(
        skew_join(priced_items, duplicate_orders, "order_id"),
        duplicate_users,
        "user_id",
        left_keys=priced_items,
    )

    is_dropped = any_null(*REQUIRED_COLUMNS[ITEMS])
    base_cents = when(
        ~is_dropped, col("cents") * col("order_copies") * col("user_copies")
    )
    raw = null_to_zero(F.sum("cents"))
    dropped = sum_where(is_dropped, "cents")
    gross = null_to_zero(F.sum(base_cents))
    returned = sum_where(has_status(RETURNED), base_cents)
    cancelled = sum_where(has_status(CANCELLED), base_cents)
    bridge_amounts = {
        "raw_gross": raw,
        "dropped": dropped,
        "duplicated": gross - raw + dropped,
        "silver_gross": gross,
        "returned": returned,
        "cancelled": cancelled,
        "silver_net": gross - returned,
        "strict_net": gross - returned - cancelled,
    }
    return (
        joined.fillna(1, ["order_copies", "user_copies"])
        .groupBy("month")
        .agg(*[from_cents(cents).alias(name) for name, cents in bridge_amounts.items()])
    )
