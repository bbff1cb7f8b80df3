"""Churn and customer value models based on purchase recency and frequency.

A history is a snapshot of one customer's features at a cutoff date, labelled with the subsequent
outcome. Models train on earlier cutoffs whose outcome windows have closed, to avoid label leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    regr_slope,
    sqrt,
    when,
)

from tillhouse.functions.dates import day_of, days_between, months_between, shift_months
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero, sum_where
from tillhouse.functions.revenue import net_revenue
from tillhouse.models.logistic import Logistic
from tillhouse.models.stored import SerializableModel

_QUARTER, _YEAR = 90, 365


def _aggregate_daily_purchases(df: DataFrame, *aggregations: Column) -> DataFrame:
    valid_rows = df.filter(all_not_null("user_id", "created_at"))
    return valid_rows.groupBy("user_id", day_of("created_at").alias("day")).agg(
        count("*"), *aggregations
    )


def _build_histories(
    daily_purchases: DataFrame, cutoffs: Sequence[date], *outcomes: Column
) -> DataFrame:
    """Build one row per cutoff and customer with a prior purchase. Only ``outcomes`` may use future data."""
    days_before_cutoff = days_between("day", "cutoff")
    return (
        daily_purchases.withColumn("cutoff", explode(array(*map(day_of, cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "days_inactive"
            ),
            F.max(days_before_cutoff).alias("days_known"),
            count_if(days_before_cutoff > 0).alias("visits"),
            count_if(days_before_cutoff.between(1, _QUARTER)).alias("quarter_visits"),
            count_if(days_before_cutoff.between(1, _YEAR)).alias("year_visits"),
            *outcomes,
        )
        .filter(col("visits") > 0)
    )


def _feature_columns() -> dict[str, Column]:
    days_inactive = col("days_inactive")
    avg_purchase_interval = (col("days_known") - days_inactive + _QUARTER) / col(
        "visits"
    )
    count_columns = (
        "days_inactive",
        "days_known",
        "visits",
        "quarter_visits",
        "year_visits",
    )
    return {
        **{f"log_{name}": log1p(name) for name in count_columns},
        "root_quarters_inactive": sqrt(days_inactive / _QUARTER),
        "log_visits_missed": log1p(days_inactive / avg_purchase_interval),
    }


def build_churn_histories(
    orders: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build order histories, labelled ``churned`` if the customer placed no order within the horizon."""
    in_horizon = days_between("cutoff", "day").between(0, horizon_days - 1)
    return _build_histories(
        _aggregate_daily_purchases(orders),
        cutoffs,
        (count_if(in_horizon) == 0).alias("churned"),
    )


def build_spend_histories(
    items: DataFrame, cutoffs: Sequence[date], horizon_months: int
) -> DataFrame:
    """Build purchase histories with net revenue for the ``horizon_months`` on either side of each cutoff."""
    if any(cutoff.day != 1 for cutoff in cutoffs):
        raise ValueError(
            "Spending is compared by whole months, so each cutoff must be the first of one"
        )
    month_offset = months_between("cutoff", "day")
    return _build_histories(
        _aggregate_daily_purchases(items, net_revenue().alias("net")),
        cutoffs,
        sum_where(month_offset.between(-horizon_months, -1), "net").alias(
            "previous_net"
        ),
        sum_where(month_offset.between(0, horizon_months - 1), "net").alias(
            "actual_net"
        ),
    )


@dataclass(frozen=True)
class ChurnModel(SerializableModel):
    """Predicts the probability that a customer places no order within the ``build_churn_histories`` horizon."""

    stays_away: Logistic

    @staticmethod
    def training_cutoffs(cutoff: date, horizon_days: int) -> list[date]:
        """Return the start of the last full horizon before ``cutoff`` and of the same season a year earlier."""
        return [
            cutoff - timedelta(days)
            for days in sorted({horizon_days, max(horizon_days, _YEAR)})
        ]

    @classmethod
    def fit(cls, histories: DataFrame, bin_width: float = 0.0) -> Self:
        """Fit the model on histories whose horizon has elapsed."""
        return cls(
            Logistic.fit(histories, _feature_columns(), col("churned"), bin_width)
        )

    def score(self, histories: DataFrame) -> DataFrame:
        """Return each customer's ``churn_probability`` and the churn label observed so far."""
        probability = self.stays_away.probability(_feature_columns()).alias(
            "churn_probability"
        )
        return histories.select("user_id", "days_inactive", "churned", probability)


@dataclass(frozen=True)
class ValueModel(SerializableModel):
    """Two-part model of expected net revenue: the probability of spending times the conditional amount.

    The amount is linear in the previous period's revenue, so it generalises to accounts of any size.
    """

    spends: Logistic
    base_amount: float
    carry_over: float

    @staticmethod
    def training_cutoffs(cutoff: date, horizon_months: int) -> list[date]:
        """Return the date a year before ``cutoff`` to match seasonality, or a full horizon before if longer."""
        return [shift_months(cutoff, -max(horizon_months, 12))]

    @classmethod
    def fit(cls, histories: DataFrame, bin_width: float = 0.0) -> Self:
        """Fit the model on ``build_spend_histories`` rows whose horizon has elapsed."""
        previous_net = greatest("previous_net", lit(0))
        slope = greatest(regr_slope("actual_net", previous_net), lit(0))
        # A positive intercept keeps customers with no recent spend ranked by purchase probability.
        intercept = greatest(
            avg("actual_net") - slope * avg(previous_net), F.min("actual_net")
        )
        coefficients = (
            histories.filter(col("actual_net") > 0)
            .agg(null_to_zero(intercept), slope)
            .first()
        )
        return cls(
            Logistic.fit(
                histories, _feature_columns(), col("actual_net") > 0, bin_width
            ),
            *coefficients,
        )

    def score(self, histories: DataFrame) -> DataFrame:
        """Return each customer's ``predicted_net`` and their net revenue before and since the cutoff."""
        amount = self.base_amount + self.carry_over * greatest("previous_net", lit(0))
        predicted_net = (self.spends.probability(_feature_columns()) * amount).alias(
            "predicted_net"
        )
        return histories.select("user_id", "previous_net", "actual_net", predicted_net)
