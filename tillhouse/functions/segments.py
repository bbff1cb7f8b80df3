"""Segment labels and flags derived from business rule thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillhouse.rules import (
    AGE_BAND_FLOORS,
    DEFAULT_RULES,
    NO_PURCHASE,
    RECENCY_SEGMENTS,
    Rules,
)


def assign_band(
    value: Column, lower_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bucket ``value`` by ascending, inclusive lower bounds, defaulting to the first label."""
    default_label, *band_labels = labels
    bands = zip(reversed(lower_bounds), reversed(band_labels), strict=True)
    return coalesce(
        *[when(value >= bound, label) for bound, label in bands], lit(default_label)
    )


def age_band(age: Column, labels: Sequence[str]) -> Column:
    """Return the age band. Minors and null ages get the first label."""
    return assign_band(age, AGE_BAND_FLOORS, labels)


def recency_segment(days_inactive: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Segment customers as active, at risk or churned by days since their last order."""
    lower_bounds = (rules.active_days + 1, rules.churn_days + 1)
    return when(
        days_inactive.isNotNull(),
        assign_band(days_inactive, lower_bounds, RECENCY_SEGMENTS),
    ).otherwise(NO_PURCHASE)


def frequency_segment(order_count: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Segment customers by order count, from one-off to very frequent buyers."""
    segment = assign_band(order_count, rules.frequency_floors, rules.frequency_labels)
    return when(order_count > 0, segment).otherwise(NO_PURCHASE)


def value_segment(net_revenue: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Segment customers by net revenue, from low value to premium. Zero counts as no purchase."""
    return when(
        net_revenue != 0,
        assign_band(net_revenue, rules.value_floors, rules.value_labels),
    ).otherwise(NO_PURCHASE)


def is_late(days_to_ship: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the order shipped late, or false if it has not shipped yet."""
    return coalesce(days_to_ship > rules.late_after_days, lit(False))
