"""Row numbers, running totals and lag/lead values for groups that may be too large for one task.

A window sorts each group in a single task. ``sliced_scan`` computes the same results across tasks for
a few very large groups, and ``per_key`` routes only a table's hot keys through it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.frames import alias_columns
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.scratch import materialize

Scan = Callable[..., DataFrame]

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def per_key(
    rows: DataFrame,
    key: str,
    step: Callable[[DataFrame, Scan], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``step`` to hot and non-hot keys separately and union the results.

    ``step`` receives the rows for a subset of keys and the scan function to use, and must process each
    value of ``key`` independently. Non-hot keys are shuffled once, regardless of how many aggregations
    and scans it runs; hot keys are pre-aggregated and range-partitioned.
    """
    hot = find_hot_keys(rows, [key]) if hot is None else hot
    non_hot_result = step(rows.filter(~hot.is_hot()).repartition(key), windowed_scan)
    return (
        non_hot_result.unionByName(step(rows.filter(hot.is_hot()), sliced_scan))
        if hot
        else non_hot_result
    )


def flag_one_row_per_key(
    rows: DataFrame, key: str, flag_col: str, hot: HotKeys
) -> DataFrame:
    """Add ``flag_col``, true for exactly one row per key, so that downstream sums can count distinct keys.

    Without hot keys the output stays partitioned by the key, so a join on it needs no further shuffle.
    """
    sort_cols = [*rows.drop(key).columns, "_source"]

    def flag_first_row(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(df, [key], sort_cols).select(
            *rows.columns, (col("position") == 1).alias(flag_col)
        )

    return per_key(
        rows.withColumn("_source", spark_partition_id()), key, flag_first_row, hot
    )


def windowed_scan(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute row numbers, running totals and lag/lead values over each ordered group.

    Adds ``position`` (1-based) and ``group_size``; ``running_<name>`` and ``total_<name>`` for each
    column in ``sums``, which must not contain nulls; and ``previous_<name>`` and ``next_<name>`` for each
    column in ``neighbours``. ``order_by`` must be unique within a group.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    window_cols = {
        "position": row_number().over(window).cast("long"),
        "group_size": count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
    }
    for name in sums:
        window_cols[f"running_{name}"] = F.sum(name).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        window_cols[f"total_{name}"] = F.sum(name).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        )
    for name in neighbours:
        window_cols[f"previous_{name}"] = lag(name).over(window)
        window_cols[f"next_{name}"] = lead(name).over(window)
    return rows.withColumns(window_cols)


def sliced_scan(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute the same columns as ``windowed_scan`` for a bounded number of arbitrarily large groups.

    Rows are range-partitioned into slices and the window functions run on each slice independently.
    The results are then adjusted with offsets, totals and boundary values from the group's other slices.
    """
    sort_cols = [*group_by, *order_by]
    # Range boundaries are resampled on every evaluation, so materialize the slices to keep them stable.
    sliced = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    ).withColumn("_part", struct("_slice", *group_by))

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_results = windowed_scan(
        sliced.repartitionById(num_partitions, "_slice"),
        ["_slice", *group_by],
        ["_row"],
        sums=sums,
        neighbours=neighbours,
    )
    window_cols = {
        "position": col("position") + col("_before_rows"),
        "group_size": col("_total_rows"),
    }
    for name in sums:
        window_cols[f"running_{name}"] = col(f"running_{name}") + col(f"_before_{name}")
        window_cols[f"total_{name}"] = col(f"_total_{name}")
    for name in neighbours:
        for neighbour, boundary in (
            (f"previous_{name}", "_first_row"),
            (f"next_{name}", "_last_row"),
        ):
            window_cols[neighbour] = when(
                col("_row") == col(boundary), col(f"_{neighbour}")
            ).otherwise(col(neighbour))
    offsets = broadcast(_compute_slice_offsets(sliced, group_by, sums, neighbours))
    return slice_results.join(offsets, "_part", "left").select(
        *rows.columns, *alias_columns(window_cols)
    )


def _compute_slice_offsets(
    sliced: DataFrame,
    group_by: Sequence[str],
    sums: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Compute offsets, group totals and adjacent boundary values for each (slice, group) pair.

    The result has fewer rows than the number of slices plus the number of groups.
    """
    slice_stats = sliced.groupBy("_slice", *group_by).agg(
        F.min("_row").alias("_first_row"),
        F.max("_row").alias("_last_row"),
        count("*").alias("_sum_rows"),
        *[F.sum(name).alias(f"_sum_{name}") for name in sums],
        *[min_by(name, "_row").alias(f"_first_{name}") for name in neighbours],
        *[max_by(name, "_row").alias(f"_last_{name}") for name in neighbours],
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    offset_cols = {"_part": struct("_slice", *group_by)}
    for name in ("rows", *sums):
        offset_cols[f"_before_{name}"] = null_to_zero(
            F.sum(f"_sum_{name}").over(window.rowsBetween(*_PRECEDING_FRAME))
        )
        offset_cols[f"_total_{name}"] = F.sum(f"_sum_{name}").over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        )
    for name in neighbours:
        offset_cols[f"_previous_{name}"] = lag(f"_last_{name}").over(window)
        offset_cols[f"_next_{name}"] = lead(f"_first_{name}").over(window)
    return slice_stats.select("_first_row", "_last_row", *alias_columns(offset_cols))
