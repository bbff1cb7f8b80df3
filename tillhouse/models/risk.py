"""Predict, at the time of sale, the probability of an item return or a late shipment.

Both models use target encoding: the historical outcome rate for the same product, user or country.
A logistic regression combines those encodings with other features available at the time of sale.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log,
    log1p,
    month,
    weekday,
)

from tillhouse.functions.dates import days_between
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero, ratio
from tillhouse.functions.revenue import has_status
from tillhouse.functions.segments import is_late
from tillhouse.models.logistic import Logistic, log_odds
from tillhouse.models.stored import SerializableModel
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rollups import deduplicate_orders, with_country
from tillhouse.rules import COMPLETE, DEFAULT_RULES, RETURNED, Rules
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse

# Pseudo-count for target encoding; smooths keys with few observations towards the overall rate.
PRIOR_CASES = 15

_PEAK_MONTHS = (11, 12)


@dataclass(frozen=True)
class RiskSpec:
    """The label column, the keys to target-encode and the additional features of a risk model."""

    outcome: str
    keys: tuple[str, ...]
    features: Callable[[], dict[str, Column]]


def build_item_return_examples(items: DataFrame) -> DataFrame:
    """Return dated, completed or returned items with their sale-time attributes and a ``returned`` label."""
    settled_items = items.filter(all_not_null("id", "created_at")).filter(
        col("status").isin(COMPLETE, RETURNED)
    )
    input_columns = ["user_id", "product_id", "sale_price", "created_at"]
    return settled_items.select(
        col("id").alias("item_id"),
        *input_columns,
        has_status(RETURNED).alias("returned"),
    )


def build_late_shipment_examples(
    orders: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return shipped orders with their order-time attributes and a ``late`` label."""
    shipped_orders = deduplicate_orders(orders).filter(
        all_not_null("created_at", "shipped_at")
    )
    label = is_late(days_between("created_at", "shipped_at"), rules).alias("late")
    examples = shipped_orders.select(
        "order_id", "user_id", "created_at", "num_of_item", label
    )
    return with_country(examples, users, left_keys=orders).drop("user_id")


def _item_features() -> dict[str, Column]:
    has_positive_price = coalesce(col("sale_price") > 0, lit(False))
    return {
        "priced": has_positive_price.cast("int"),
        "log_price": log1p(greatest("sale_price", lit(0))),
    }


def _order_features() -> dict[str, Column]:
    return {
        **{
            f"weekday_{day}": (weekday("created_at") == day).cast("int")
            for day in range(1, 7)
        },
        "time_of_day": hour("created_at") / 24,
        "peak_season": month("created_at").isin(*_PEAK_MONTHS).cast("int"),
        "log_items": log(greatest("num_of_item", lit(1))),
    }


ITEM_RETURN = RiskSpec("returned", ("product_id", "user_id"), _item_features)
LATE_SHIPMENT = RiskSpec("late", ("country",), _order_features)


@dataclass(frozen=True)
class RiskWeights(SerializableModel):
    """The overall outcome rate and the fitted logistic regression coefficients."""

    overall_share: float
    logistic: Logistic


@dataclass(frozen=True)
class RiskModel:
    """A fitted model for a ``RiskSpec``. ``records`` maps each key to its ``cases`` and ``events`` counts per value."""

    risk: RiskSpec
    records: Mapping[str, DataFrame]
    weights: RiskWeights

    @classmethod
    def fit_and_save(
        cls,
        examples: DataFrame,
        spec: RiskSpec,
        warehouse: Warehouse,
        name: str,
        pooling_step: float = 0.0,
    ) -> Self:
        """Fit on labelled examples and save the model. Target statistics are large, so they are written directly to tables."""
        count_exprs = count("*").alias("cases"), count_if(spec.outcome).alias("events")
        tables = {
            f"{name}_{key}": examples.filter(all_not_null(key))
            .groupBy(key)
            .agg(*count_exprs)
            for key in spec.keys
        }
        saved, totals = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace_all(tables),
            examples.agg(*count_exprs).first,
        )
        target_stats = dict(zip(spec.keys, saved, strict=True))
        base_rate = (totals.events + 1) / (totals.cases + 2)

        features = _build_features(
            spec, base_rate, own_outcome=col(spec.outcome).cast("int")
        )
        logistic = Logistic.fit(
            _join_target_stats(examples, target_stats),
            features,
            col(spec.outcome),
            pooling_step,
        )
        weights = RiskWeights(base_rate, logistic)
        weights.save(warehouse, name)
        return cls(spec, target_stats, weights)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str, spec: RiskSpec) -> Self:
        """Load a saved model from the warehouse."""
        return cls(
            spec,
            {key: warehouse.read(f"{name}_{key}") for key in spec.keys},
            RiskWeights.load(warehouse, name),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` and a ``baseline``, the unsmoothed outcome rate for the first key."""
        base_rate = self.weights.overall_share
        key = self.risk.keys[0]
        return _join_target_stats(df, self.records).select(
            *df.columns,
            self.weights.logistic.probability(
                _build_features(self.risk, base_rate)
            ).alias("probability"),
            coalesce(ratio(f"{key}_events", f"{key}_cases"), lit(base_rate)).alias(
                "baseline"
            ),
        )


def _join_target_stats(
    df: DataFrame, target_stats: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``<key>_cases`` and ``<key>_events`` to each row; both are null for unseen key values."""
    joined = df
    for key, stats in target_stats.items():
        joined = skew_join(
            joined, stats.toDF(key, f"{key}_cases", f"{key}_events"), key, left_keys=df
        )
    return joined


def _build_features(
    spec: RiskSpec, base_rate: float, own_outcome: Column | None = None
) -> dict[str, Column]:
    """Return the spec's features plus the smoothed target encoding of each key, as log-odds.

    Target statistics include each training row's own label. During training, pass that label as
    ``own_outcome`` to use leave-one-out encoding and avoid target leakage.
    """
    own_case, own_event = (0, 0) if own_outcome is None else (1, own_outcome)
    features = spec.features()
    for key in spec.keys:
        events = null_to_zero(col(f"{key}_events") - own_event)
        cases = null_to_zero(col(f"{key}_cases") - own_case)
        features[f"{key}_record"] = log_odds(
            (events + PRIOR_CASES * base_rate) / (cases + PRIOR_CASES)
        )
    return features
