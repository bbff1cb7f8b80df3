"""Exact quantiles of very large groups without a full sort.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module uses two
passes instead: the first builds a fine-grained histogram, and the second searches only the few bins
that contain a target rank.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from tillhouse.functions.numbers import log_bin

BIN_RESOLUTION = 256


def get_values_at_ranks(
    df: DataFrame,
    group_col: str,
    value_col: str,
    ranks: Mapping[str, Column],
    bin_expr: Column | None = None,
) -> DataFrame:
    """Return one row per group with the value at each named rank (1-based, ascending).

    ``value_col`` must not contain nulls. Each rank is an expression over ``group_size``. An
    out-of-range rank yields null, and a group is omitted if all its ranks are out of range.
    ``bin_expr`` must be non-decreasing in ``value_col`` and defaults to logarithmic bins.
    ``group_col`` must have bounded cardinality, such as months or segments. ``df`` is read twice,
    so it should be materialized.
    """

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("below") + 1, col("below") + col("count"))

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    binned = df.select(
        group_col,
        value_col,
        (log_bin(value_col, BIN_RESOLUTION) if bin_expr is None else bin_expr).alias(
            "bin"
        ),
    )
    # There is at most one target bin per group and rank, which bounds the broadcast size.
    target_bins = (
        binned.groupBy(group_col, "bin")
        .count()
        .withColumns(
            {
                "below": count_preceding_rows("bin", group_col),
                "group_size": F.sum("count").over(Window.partitionBy(group_col)),
            }
        )
        .filter(reduce(or_, map(contains_rank, ranks.values())))
        .select(
            col(group_col).alias("wanted_group"),
            col("bin").alias("wanted_bin"),
            "below",
            "group_size",
        )
    )
    join_condition = col(group_col).eqNullSafe(col("wanted_group")) & (
        col("bin") == col("wanted_bin")
    )
    return (
        binned.join(broadcast(target_bins), join_condition)
        .groupBy(group_col, "bin", "below", "group_size", value_col)
        .count()
        .repartition(group_col)
        .withColumn(
            "below", col("below") + count_preceding_rows(value_col, group_col, "bin")
        )
        .groupBy(group_col)
        .agg(
            *[
                F.min(when(contains_rank(rank), col(value_col))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )


def compute_exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even-sized groups."""
    middle_ranks = {
        "lower": expr("(group_size + 1) div 2"),
        "upper": expr("group_size div 2 + 1"),
    }
    middle_values = get_values_at_ranks(df, group_col, value_col, middle_ranks)
    return middle_values.select(
        group_col, ((col("lower") + col("upper")) / 2).alias("median")
    )
