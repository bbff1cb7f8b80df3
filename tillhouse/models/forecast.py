"""Monthly revenue forecasts per country, using a linear trend with multiplicative seasonality.

Most countries have too few sales to estimate seasonality, so the factors are estimated globally.
For the same reason, each country's trend is shrunk towards the global trend.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.dates import truncate_to_month, months_between
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero, ratio, sum_where, sum_columns

# Weight of a country's own growth rate when blended with the global rate.
OWN_GROWTH_WEIGHT = 0.5
# Lower bound on seasonal factors, as a fraction of an average month's revenue.
MIN_SEASONAL_FACTOR = 0.1


def forecast_revenue(
    monthly_revenue: DataFrame, cutoff: date, horizon_months: int, trend_months: int
) -> DataFrame:
    """Forecast ``horizon_months`` starting at the ``cutoff`` month, with actual and prior-year revenue.

    ``monthly_revenue`` holds ``gross_revenue`` by ``country`` and ``month``. It is scanned several times,
    so it should be materialized. Seasonality is estimated from all months before the cutoff, and the
    trend from the last ``trend_months`` of them.
    """
    if trend_months < 1:
        raise ValueError(f"A trend needs at least one month, not {trend_months}")
    monthly_revenue = monthly_revenue.withColumn(
        "step", months_between(cutoff, "month").cast("int")
    )
    history = monthly_revenue.filter(col("step") < 0)
    factors, history_months = _estimate_seasonal_factors(history)
    window_size = min(history_months, trend_months)
    seasonal_factor = lit(factors)[F.month("month") - 1]

    # Fit least squares over every month in the window; months without sales contribute zero to both sums.
    offset = col("step") + (window_size + 1) / 2
    in_window = col("step") >= -window_size
    deseasonalised = col("gross_revenue") / seasonal_factor
    trends = history.groupBy("country").agg(
        (sum_where(in_window, deseasonalised) / window_size).alias("level"),
        null_to_zero(
            ratio(
                sum_where(in_window, deseasonalised * offset),
                lit(window_size * (window_size**2 - 1) / 12),
            )
        ).alias("slope"),
    )
    global_growth = trends.agg(
        null_to_zero(ratio(F.sum("slope"), F.sum("level")))
    ).scalar()
    slope = OWN_GROWTH_WEIGHT * col("slope") + (
        1 - OWN_GROWTH_WEIGHT
    ) * global_growth * col("level")
    forecasts = (
        trends.withColumn("step", explode(sequence(lit(0), lit(horizon_months - 1))))
        .withColumn("month", add_months(truncate_to_month(cutoff), "step"))
        .select(
            "country",
            "month",
            greatest((col("level") + slope * offset) * seasonal_factor, lit(0)).alias(
                "forecast"
            ),
        )
    )
    actual = _select_revenue_as(monthly_revenue, "actual", col("month"))
    last_year = _select_revenue_as(
        monthly_revenue, "last_year", add_months("month", 12)
    )
    return (
        union_by_name(forecasts, actual, last_year)
        .groupBy("country", "month")
        .agg(*sum_columns("actual", "last_year", "forecast"))
        .filter(all_not_null("forecast"))
        .fillna(0, ["actual", "last_year"])
    )


def _select_revenue_as(
    monthly_revenue: DataFrame, alias: str, month: Column
) -> DataFrame:
    return monthly_revenue.select(
        "country", month.alias("month"), col("gross_revenue").alias(alias)
    )


def _estimate_seasonal_factors(history: DataFrame) -> tuple[list[float], int]:
    """Return each calendar month's revenue relative to a centred 12-month average, and the history length."""
    window = Window.orderBy("step")
    first_step = F.min("step").over(window)
    moving_average = (
        sum(
            F.sum("revenue").over(window.rangeBetween(-radius, radius))
            for radius in (5, 6)
        )
        / 24
    )
    has_full_window = col("step").between(first_step + 6, -7)
    monthly_stats = (
        history.groupBy("month", "step")
        .agg(F.sum("gross_revenue").alias("revenue"))
        .withColumn(
            "usual", when(has_full_window & (moving_average > 0), moving_average)
        )
        .groupBy(F.month("month"))
        .agg(
            ratio(sum_where(isnotnull("usual"), "revenue"), F.sum("usual")),
            F.max(-col("step")),
        )
        .collect()
    )
    factors = {
        month: max(factor, MIN_SEASONAL_FACTOR)
        for month, factor, _ in monthly_stats
        if factor is not None
    }
    history_months = max((months_ago for _, _, months_ago in monthly_stats), default=1)
    return [factors.get(month, 1.0) for month in range(1, 13)], history_months


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and the prior-year baseline, at country and shop level."""
    error = col("estimate") - col("actual")
    estimates = [col("forecast").alias("model"), col("last_year").alias("baseline")]
    return (
        forecasts.unpivot(["month", "actual"], estimates, "scorer", "estimate")
        .groupBy("scorer", "month")
        .agg(
            F.sum("actual").alias("actual"),
            F.sum(F.abs(error)).alias("countries"),
            F.abs(F.sum(error)).alias("shop"),
        )
        .groupBy("scorer")
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("countries").alias("absolute_error_by_country"),
            F.sum("shop").alias("absolute_error_of_shop"),
        )
    )
