"""Customer retention, churn and cohort reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import month_range
from tillhouse.operators import activity, cohorts
from tillhouse.rules import DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.sources.raw import read_table, read_tables
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS
from tillhouse.sources.warehouse import Warehouse


def monthly_customer_churn(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count new, reactivated and churned customers per month.

    A customer stays in the base from an order until a churn period passes without another. Each month's
    closing base equals its opening base plus new and reactivated customers, minus churned ones.
    """
    return activity.compute_monthly_churn(
        read_table(spark, source, ORDERS), as_of, rules
    )


def rolling_active_customers(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count active, at-risk and churned customers for every day of the shop's history.

    The three counts sum to all customers who have ordered to date. The calendar ends the day before ``as_of``.
    """
    return activity.compute_daily_customer_counts(
        read_table(spark, source, ORDERS), as_of, rules
    )


def recency_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    since: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Snapshot each customer's recency segment on the first of every month and count segment transitions.

    The table is partitioned by snapshot date. With ``since``, only the partitions from its month through
    ``as_of`` are overwritten and all others are left unchanged.
    """
    table = Warehouse(spark, output).table(
        "recency_snapshots", partition_by=col("as_of")
    )
    months_to_rebuild = None if since is None else month_range(since, as_of)
    snapshots = activity.build_recency_snapshots(
        read_table(spark, source, ORDERS), as_of, since, rules
    )
    return activity.count_segment_transitions(
        table.replace(snapshots, months_to_rebuild).read()
    )


def recency_projection(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    months_ahead: int = 12,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Project the monthly size of each recency segment from last year's transition rates.

    Month 0 is the base on the first of ``as_of``'s month. No new customers are added, so the total is constant.
    """
    return activity.project_segments(
        read_table(spark, source, ORDERS), as_of, months_ahead=months_ahead, rules=rules
    )


def repurchase_intervals(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Number each customer's orders chronologically, with the gap since the previous one and a reactivation flag.

    A duplicate order counts once, at its earliest timestamp. ``won_back`` flags a gap longer than the churn period.
    """
    return activity.compute_order_intervals(read_table(spark, source, ORDERS), rules)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each monthly first-order cohort that orders in each later month.

    Every cohort runs through the shop's last month, with zeros where none of its customers ordered.
    """
    return cohorts.build_retention_matrix(read_table(spark, source, ORDERS))


def signup_cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly revenue and cumulative revenue per member for each sign-up year cohort.

    Members with no purchases are included, so cohorts can be compared by revenue per sign-up.
    """
    return cohorts.compute_revenue_by_signup_year(
        *read_tables(spark, source, USERS, ITEMS)
    )


def first_purchase_conversion(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    horizons: tuple[int, ...] = (7, 30, 90, 365),
) -> DataFrame:
    """Compute the share of each sign-up month's accounts that order within each horizon, in days.

    An account counts towards a horizon only once it has fully elapsed, so recent cohorts are not understated.
    """
    return cohorts.compute_conversion_by_signup_month(
        *read_tables(spark, source, USERS, ORDERS), as_of, horizons
    )
