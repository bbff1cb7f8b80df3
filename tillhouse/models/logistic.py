"""Logistic regression on named feature columns."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, rint

from tillhouse.functions.numbers import null_to_zero
from tillhouse.models.stored import SerializableModel
from tillhouse.scratch import materialize

_log = logging.getLogger(__name__)


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


@dataclass(frozen=True)
class Logistic(SerializableModel):
    """A fitted logistic regression model with an intercept and one weight per feature."""

    intercept: float
    features: list[str]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        bin_width: float = 0.0,
    ) -> Self:
        """Fit on all examples. Fall back to an intercept-only model if a class is absent or no feature varies.

        Features must be non-null. Examples with identical features are aggregated into one weighted row,
        which does not affect the fit. A non-zero ``bin_width`` also merges examples in the same feature bins,
        so the number of rows scanned per solver iteration levels off as the dataset grows.
        """
        columns = [
            value.cast("double").alias(name)
            for name, value in {**features, "label": label}.items()
        ]
        bin_keys = [
            rint(col(name) / bin_width) if bin_width else col(name) for name in features
        ]
        weighted_examples = materialize(
            examples.select(*columns)
            .groupBy(
                *[key.alias(f"cell_{index}") for index, key in enumerate(bin_keys)]
            )
            .agg(
                count("*").alias("weight"),
                *[avg(name).alias(name) for name in (*features, "label")],
            )
            .select("weight", "label", *features)
        )
        total, positives, *has_variance = weighted_examples.agg(
            null_to_zero(F.sum("weight")),
            null_to_zero(F.sum(rint(col("weight") * col("label")))),
            *[F.max(name) - F.min(name) > 1e-6 for name in features],
        ).first()
        selected_features = [
            name
            for name, is_informative in zip(features, has_variance, strict=True)
            if is_informative
        ]
        if not selected_features or positives in (0, total):
            _log.warning(
                "%d examples, %d of them positive, teach nothing but the overall share",
                total,
                positives,
            )
            return cls(
                math.log((positives + 1) / (total - positives + 1)),
                list(features),
                [0.0] * len(features),
            )
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=1 / total, tol=0.01
        )
        model = estimator.fit(
            VectorAssembler(
                inputCols=selected_features, outputCol="features"
            ).transform(weighted_examples)
        )
        return cls(
            model.intercept, selected_features, model.coefficients.toArray().tolist()
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of the positive class for each row."""
        terms = (
            features[name] * weight
            for name, weight in zip(self.features, self.weights, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
