"""Cohort analysis of customers grouped by sign-up or first-order date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    first,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.functions.dates import (
    day_of,
    days_between,
    is_before,
    truncate_to_month,
    months_between,
    year_of,
)
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import percent, ratio
from tillhouse.functions.revenue import net_revenue
from tillhouse.operators.activity import filter_dated_orders
from tillhouse.operators.rollups import aggregate_by_account


def _get_signup_dates(users: DataFrame) -> DataFrame:
    """Return each account's earliest sign-up date as ``signed_up``, excluding accounts without one."""
    return aggregate_by_account(
        users.filter(all_not_null("created_at")),
        day_of(F.min("created_at")).alias("signed_up"),
    )


def compute_revenue_by_signup_year(users: DataFrame, items: DataFrame) -> DataFrame:
    """Compute buyers, net revenue and cumulative revenue per cohort member by sign-up year and sales year."""
    user_cohorts = _get_signup_dates(users).select(
        "user_id", year_of("signed_up").alias("safra_cadastro")
    )
    cohort_sizes = user_cohorts.groupBy("safra_cadastro").agg(
        count("*").alias("cohort_size")
    )
    yearly_revenue = (
        items.filter(all_not_null("user_id", "created_at"))
        .groupBy("user_id", year_of("created_at").alias("sales_year"))
        .agg(net_revenue().alias("net_revenue"))
        .join(user_cohorts, "user_id")
        .groupBy("safra_cadastro", "sales_year")
        .agg(count("*").alias("buyers"), F.sum("net_revenue").alias("net_revenue"))
    )
    cumulative_revenue = F.sum("net_revenue").over(
        Window.partitionBy("safra_cadastro").orderBy("sales_year")
    )
    return yearly_revenue.join(cohort_sizes, "safra_cadastro").select(
        "safra_cadastro",
        "sales_year",
        "cohort_size",
        "buyers",
        "net_revenue",
        ratio(cumulative_revenue, "cohort_size").alias("cumulative_per_member"),
    )


def build_retention_matrix(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-order cohort, including months with no active customers."""
    monthly_counts = (
        filter_dated_orders(orders)
        .select("user_id", truncate_to_month("created_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("customers"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())
    gap_end_month = coalesce(
        add_months(lead("month").over(cohort_window), -1), last_month
    )
    month_ranges = monthly_counts.select(
        "cohort_month",
        "customers",
        first("customers").over(cohort_window).alias("cohort_size"),
        months_between("cohort_month", "month").alias("since"),
        months_between("cohort_month", gap_end_month).alias("until"),
    )
    active_customers = when(
        col("months_since") == col("since"), col("customers")
    ).otherwise(0)
    return month_ranges.withColumn(
        "months_since", explode(sequence("since", "until"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        percent(active_customers, "cohort_size").alias("retention_pct"),
    )


def compute_conversion_by_signup_month(
    users: DataFrame, orders: DataFrame, as_of: date, horizons: Sequence[int]
) -> DataFrame:
    """Compute conversion rates by sign-up month and horizon, for accounts whose horizon ended before ``as_of``."""
    first_orders = (
        filter_dated_orders(orders)
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_order"))
    )
    converted_count = count_if(
        days_between("signed_up", "first_order") <= col("horizon")
    )
    return (
        _get_signup_dates(users)
        .join(first_orders, "user_id", "left")
        .withColumn("horizon", explode(lit(list(horizons))))
        .filter(is_before(date_add("signed_up", "horizon"), as_of))
        .groupBy(
            truncate_to_month("signed_up").alias("signup_month"),
            col("horizon").cast("long").alias("horizon_days"),
        )
        .agg(
            count("*").alias("eligible"),
            converted_count.alias("converted"),
            percent(converted_count, count("*")).alias("conversion_pct"),
        )
    )
