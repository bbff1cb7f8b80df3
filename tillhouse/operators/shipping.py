"""Shipping performance metrics that count each order once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.dates import day_of, days_between, is_before, truncate_to_month
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import percent, sum_where
from tillhouse.functions.revenue import has_status
from tillhouse.functions.segments import is_late
from tillhouse.operators.rollups import deduplicate_orders, with_country
from tillhouse.operators.timeline import count_daily_events, running_balance
from tillhouse.rules import CANCELLED, DEFAULT_RULES, PROCESSING, Rules


def compute_lead_time_percentiles(
    orders: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the late shipment rate and exact p50 and p90 days to ship and deliver, by country and month.

    The percentiles are derived from a histogram of whole days, which stays small for any country.
    """
    lead_times = (
        deduplicate_orders(orders)
        .filter(all_not_null("created_at", "shipped_at"))
        .select(
            "user_id",
            truncate_to_month("created_at").alias("month"),
            days_between("created_at", "shipped_at").alias("ship"),
            days_between("created_at", "delivered_at").alias("delivery"),
        )
    )
    step_window = Window.partitionBy("country", "month", "step")
    histogram = (
        with_country(lead_times, users, left_keys=orders)
        .unpivot(["country", "month"], ["ship", "delivery"], "step", "days")
        .filter(all_not_null("days"))
        .groupBy("country", "month", "step", "days")
        .agg(count("*").alias("orders"))
        .repartition("country", "month")
        .withColumns(
            {
                "through": F.sum("orders").over(step_window.orderBy("days")),
                "all": F.sum("orders").over(step_window),
            }
        )
    )

    def compute_percentile(step: str, percentile: int) -> Column:
        meets_threshold = (col("step") == step) & (
            col("through") * 100 >= col("all") * percentile
        )
        return F.min(when(meets_threshold, col("days"))).alias(f"{step}_p{percentile}")

    is_ship_step = col("step") == "ship"
    shipped_count = sum_where(is_ship_step, "orders")
    late_count = sum_where(is_ship_step & is_late(col("days"), rules), "orders")
    return histogram.groupBy("country", "month").agg(
        shipped_count.alias("shipped_orders"),
        percent(late_count, shipped_count).alias("late_pct"),
        *[
            compute_percentile(step, percentile)
            for step in ("ship", "delivery")
            for percentile in (50, 90)
        ],
    )


def compute_daily_backlog(
    orders: DataFrame, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count created, shipped, pending and overdue orders per day before ``end_date``, excluding cancellations."""
    order_intervals = (
        orders.groupBy("order_id")
        .agg(
            day_of(F.min("created_at")).alias("opened"),
            day_of(F.min("shipped_at")).alias("closed"),
            F.max(has_status(CANCELLED)).alias("cancelled"),
        )
        .filter(~col("cancelled") & is_before("opened", end_date))
    )
    ship_date = when(isnotnull("closed"), greatest("opened", "closed"))
    overdue_from = date_add("opened", rules.late_after_days + 1)
    events = {
        "created": col("opened"),
        "shipped": ship_date,
        "fell_due": when(ship_date.isNull() | (ship_date > overdue_from), overdue_from),
        "caught_up": when(ship_date > overdue_from, ship_date),
    }
    return count_daily_events(order_intervals, events, end_date).select(
        "day",
        "created",
        "shipped",
        running_balance(["created"], ["shipped"]).alias("backlog"),
        running_balance(["fell_due"], ["caught_up"]).alias("overdue"),
    )


def is_awaiting_shipment() -> Column:
    """Return whether an order is still being processed and has not shipped."""
    return isnull("shipped_at") & (col("status") == PROCESSING)


def evaluate_shipping_sla(
    current_orders: DataFrame, as_of_date: date | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each order's days to ship, or days pending at ``as_of_date``, and its SLA ``breach`` type, if any."""
    wait_end_date = coalesce(
        day_of("shipped_at"), when(is_awaiting_shipment(), lit(as_of_date).cast("date"))
    )
    days_waited = days_between("created_at", wait_end_date)
    breach_type = when(isnull("shipped_at"), "overdue").otherwise("shipped_late")
    return current_orders.select(
        "order_id",
        "user_id",
        "created_at",
        "shipped_at",
        days_waited.alias("days_waited"),
        when(is_late(days_waited, rules), breach_type).alias("breach"),
    )
