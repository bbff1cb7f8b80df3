"""Evaluation metrics for comparing a model with a baseline on holdout data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillhouse.functions.numbers import log_bin, ratio, sum_columns

# Scores within a relative difference of about 1 / SCORE_BIN_RESOLUTION are treated as ties.
SCORE_BIN_RESOLUTION = 2048


def evaluate_scores(
    df: DataFrame, label_column: str, **score_columns: str
) -> DataFrame:
    """Return one row per named score column with its ROC AUC, mean score and mean absolute error.

    A row is positive if ``label_column`` is true or greater than zero. AUC is the fraction of
    positive-negative pairs in which the positive row scores higher, with ties counting as half.
    It is computed from a histogram of the scores to avoid sorting the input.
    """
    columns = {"actual": label_column, **score_columns}
    histogram = (
        df.select(
            *[
                col(column).cast("double").alias(name)
                for name, column in columns.items()
            ]
        )
        .unpivot("actual", list(score_columns), "scorer", "score")
        .groupBy("scorer", log_bin("score", SCORE_BIN_RESOLUTION).alias("bin"))
        .agg(
            count_if(col("actual") > 0).alias("positives"),
            count_if(col("actual") <= 0).alias("negatives"),
            F.sum(F.abs(col("score") - col("actual"))).alias("error"),
            *sum_columns("score", "actual"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("scorer").orderBy("bin"))
        - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    pair_count = positives.cast("double") * negatives
    return (
        histogram.withColumn("pairs_won", col("positives") * negatives_below)
        .groupBy("scorer")
        .agg(
            row_count.alias("rows"),
            ratio(F.sum("pairs_won"), pair_count).alias("area_under_roc"),
            ratio(F.sum("score"), row_count).alias("mean_score"),
            ratio(F.sum("actual"), row_count).alias("mean_actual"),
            ratio(F.sum("error"), row_count).alias("mean_absolute_error"),
        )
    )
