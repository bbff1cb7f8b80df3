"""Customer acquisition, churn and reactivation over time.

Orders are aggregated to one row per customer and day or month before any per-customer window, so
window partition size is bounded by the date range regardless of an account's order count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from tillhouse.functions.dates import (
    day_of,
    days_between,
    is_before,
    truncate_to_month,
    months_between,
    shift_months,
)
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import percent, ratio, sum_where
from tillhouse.functions.segments import recency_segment
from tillhouse.operators.ordering import Scan, per_key
from tillhouse.operators.timeline import count_daily_events, running_balance
from tillhouse.rules import DEFAULT_RULES, RECENCY_SEGMENTS, Rules


def filter_dated_orders(orders: DataFrame, before: date | None = None) -> DataFrame:
    """Return orders with a non-null user and timestamp, optionally only those created before a date."""
    dated_orders = orders.filter(all_not_null("user_id", "created_at"))
    return (
        dated_orders
        if before is None
        else dated_orders.filter(is_before("created_at", before))
    )


def _get_order_days(orders: DataFrame, end_date: date) -> DataFrame:
    """Return one row per customer and order ``day``, with the ``previous`` and ``next`` order dates."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    return (
        filter_dated_orders(orders, end_date)
        .select("user_id", day_of("created_at").alias("day"))
        .distinct()
        .withColumns(
            {
                "previous": lag("day").over(user_window),
                "next": lead("day").over(user_window),
            }
        )
    )


def _inactivity_events(prefix: str, grace_days: int) -> dict[str, Column]:
    """Return reactivation and lapse date expressions for inactivity longer than ``grace_days``."""
    day, lapse_days = col("day"), grace_days + 1
    return {
        f"{prefix}_back": when(days_between("previous", day) > lapse_days, day),
        f"{prefix}_lost": when(
            isnull("next") | (days_between(day, "next") > lapse_days),
            date_add(day, lapse_days),
        ),
    }


def _first_order_date() -> Column:
    return when(isnull("previous"), col("day"))


def compute_daily_customer_counts(
    orders: DataFrame, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count ordering, active, at-risk and churned customers for each day before ``end_date``."""
    events = {
        "ordering": col("day"),
        "first": _first_order_date(),
        **_inactivity_events("active", rules.active_days),
        **_inactivity_events("live", rules.churn_days),
    }
    active, retained = (
        running_balance(["first", f"{prefix}_back"], [f"{prefix}_lost"])
        for prefix in ("active", "live")
    )
    return count_daily_events(
        _get_order_days(orders, end_date), events, end_date
    ).select(
        "day",
        "ordering",
        active.alias("active"),
        (retained - active).alias("at_risk"),
        (running_balance(["first"]) - retained).alias("churned"),
    )


def compute_monthly_churn(
    orders: DataFrame, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new, reactivated and churned customers per month, with opening and closing totals and the churn rate."""
    events = {
        "first": _first_order_date(),
        **_inactivity_events("live", rules.churn_days),
    }
    event_by_metric = {
        "first_time": "first",
        "won_back": "live_back",
        "lost": "live_lost",
    }
    return (
        count_daily_events(_get_order_days(orders, end_date), events, end_date)
        .groupBy(truncate_to_month("day").alias("month"))
        .agg(*[F.sum(event).alias(metric) for metric, event in event_by_metric.items()])
        .withColumn(
            "live_at_end",
            running_balance(["first_time", "won_back"], ["lost"], by="month"),
        )
        .withColumn(
            "live_at_start",
            col("live_at_end") - col("first_time") - col("won_back") + col("lost"),
        )
        .select(
            "month",
            "live_at_start",
            *event_by_metric,
            "live_at_end",
            percent("lost", "live_at_start").alias("churn_pct"),
        )
    )


def build_recency_snapshots(
    orders: DataFrame,
    end: date,
    start: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's recency segment on the first day of every month from ``start`` through ``end``.

    Each snapshot uses only earlier orders and includes the previous month's segment. A month's
    last order determines all snapshots up to the customer's next month with an order.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    snapshot_ranges = (
        filter_dated_orders(orders, shift_months(end, 0))
        .groupBy("user_id", truncate_to_month("created_at").alias("month"))
        .agg(day_of(F.max("created_at")).alias("last_order"))
        .withColumns(
            {
                "order_before": lag("last_order").over(user_window),
                "next": lead("month").over(user_window),
            }
        )
        .withColumns(
            {
                "since": (
                    lit(1)
                    if start is None
                    else greatest(lit(1), months_between("month", start))
                ),
                "until": months_between(
                    "month", coalesce("next", truncate_to_month(end))
                ),
            }
        )
        .filter(col("since") <= col("until"))
    )
    month_offset = col("step").cast("int")
    previous_last_order = when(month_offset == 1, col("order_before")).otherwise(
        col("last_order")
    )
    return (
        snapshot_ranges.withColumn("step", explode(sequence("since", "until")))
        .withColumn("as_of", add_months("month", month_offset))
        .withColumn("days_inactive", days_between("last_order", "as_of"))
        .withColumn(
            "days_before", days_between(previous_last_order, add_months("as_of", -1))
        )
        .select(
            "as_of",
            "user_id",
            "days_inactive",
            recency_segment(col("days_before"), rules).alias("previous_segment"),
            recency_segment(col("days_inactive"), rules).alias("segment"),
        )
    )


def count_segment_transitions(customer_snapshots: DataFrame) -> DataFrame:
    """Count customers by snapshot date, previous segment and current segment."""
    return customer_snapshots.groupBy("as_of", "previous_segment", "segment").agg(
        count("*").alias("customers")
    )


def project_segments(
    orders: DataFrame,
    as_of: date,
    lookback_months: int = 12,
    months_ahead: int = 12,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Project recency segment sizes from ``as_of`` using a Markov chain of recent monthly transition rates."""
    transitions = count_segment_transitions(
        build_recency_snapshots(
            orders, as_of, shift_months(as_of, 1 - lookback_months), rules
        )
    )

    def count_customers(condition: Column) -> Column:
        return sum_where(condition, "customers").cast("double")

    def transition_rate(source: str, target: str) -> Column:
        is_from_source = col("previous_segment") == source
        transition_count = count_customers(is_from_source & (col("segment") == target))
        return coalesce(
            ratio(transition_count, count_customers(is_from_source)),
            lit(float(source == target)),
        )

    is_current_month = col("as_of") == truncate_to_month(as_of)
    initial_sizes = [
        count_customers(is_current_month & (col("segment") == segment))
        for segment in RECENCY_SEGMENTS
    ]
    inflow_rates = [
        array(*[transition_rate(source, target) for source in RECENCY_SEGMENTS])
        for target in RECENCY_SEGMENTS
    ]
    markov_chain = transitions.agg(
        array(*initial_sizes).alias("start"), array(*inflow_rates).alias("inflow")
    )

    def apply_transition(sizes: Column, _: Column) -> Column:
        return transform(
            "inflow",
            lambda rates: sum(
                rates[i] * sizes[i] for i in range(len(RECENCY_SEGMENTS))
            ),
        )

    steps = array_repeat(lit(1), col("months_ahead"))
    return (
        markov_chain.withColumn(
            "months_ahead", explode(sequence(lit(0), lit(months_ahead)))
        )
        .select(
            "months_ahead",
            posexplode(aggregate(steps, "start", apply_transition)).alias(
                "index", "expected_customers"
            ),
        )
        .select(
            col("months_ahead").cast("long"),
            lit(list(RECENCY_SEGMENTS))[col("index")].alias("segment"),
            "expected_customers",
        )
    )


def compute_order_intervals(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Number each customer's orders and compute the days since the previous order, handling skewed user ids."""

    def compute_intervals(df: DataFrame, scan: Scan) -> DataFrame:
        unique_orders = df.groupBy("user_id", "order_id").agg(
            F.min("created_at").alias("created_at")
        )
        gap_days = days_between("previous_created_at", "created_at")
        return scan(
            unique_orders,
            ["user_id"],
            ["created_at", "order_id"],
            neighbours=["created_at"],
        ).select(
            *unique_orders.columns,
            col("position").alias("order_number"),
            col("previous_created_at").alias("previous_order_at"),
            gap_days.alias("days_since_previous"),
            coalesce(gap_days > rules.churn_days, lit(False)).alias("won_back"),
        )

    return per_key(filter_dated_orders(orders), "user_id", compute_intervals)
