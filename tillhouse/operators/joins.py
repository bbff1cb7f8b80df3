"""Skew-aware equi-joins for data where one key, or null, accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most joins
here have a side that was just aggregated by the join key, so their hot keys are salted instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import FractionalType

from tillhouse.frames import fits_broadcast
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.skew import HotKeys, find_hot_keys

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    right_repeats: bool = False,
    left_keys: DataFrame | None = None,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, salting hot keys to spread them across tasks.

    If one side is small, Spark is left to broadcast it. Otherwise the rows of each hot key are split
    into salt buckets and the matching rows are replicated to every bucket; all other keys join as usual.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Set ``right_repeats`` when
    ``right`` may also be skewed. ``left_keys`` is a DataFrame with the same keys as ``left``, used for
    hot key detection when ``left`` is expensive to compute. Passing ``hot_left`` or ``hot_right`` skips
    detection for that side; any key of ``left`` that is in ``hot_right`` must have a match in ``right``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in _JOIN_TYPES:
        raise ValueError(f"The join type must be one of {_JOIN_TYPES}, not {how!r}")
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"Join keys {keys} must have the same types on both sides")
    right = right.filter(all_not_null(*keys))
    if how in ("left_semi", "left_anti"):
        right, right_repeats = right.select(*keys).distinct(), False
    left_keys = left if left_keys is None else left_keys
    if fits_broadcast(right) or (not right_repeats and fits_broadcast(left_keys)):
        return left.join(right, keys, how)

    if hot_left is None:
        hot_left = find_hot_keys(
            (
                left_keys
                if how in ("left", "left_anti")
                else left_keys.filter(all_not_null(*keys))
            ),
            keys,
        )
    if hot_right is None and right_repeats:
        hot_right = find_hot_keys(right, keys)
    salt_cols = []
    if hot_left:
        left = left.withColumn("_left_slice", _assign_salt(left, hot_left))
        right = right.withColumn("_left_slice", _explode_salts(hot_left))
        salt_cols.append("_left_slice")
    if not hot_right:
        return left.join(right, keys + salt_cols, how).drop(*salt_cols)

    right = right.withColumns(
        {"_right_slice": _assign_salt(right, hot_right), "_matched": lit(True)}
    )
    left = left.withColumn("_right_slice", _explode_salts(hot_right))
    salt_cols.append("_right_slice")
    # Right-side hot keys always have a match, so drop replicas that only hit an empty salt bucket.
    joined = left.join(right, keys + salt_cols, how).filter(
        col("_matched") | ~hot_right.is_hot()
    )
    return joined.drop(*salt_cols, "_matched")


def _assign_salt(df: DataFrame, hot_keys: HotKeys) -> Column:
    """Assign each row of a hot key to one salt bucket.

    The salt is a hash of the row's values and input partition, which also spreads exact duplicates. It
    depends on neither row order nor floating-point sums, so a retried task assigns the same salts as
    the failed attempt.
    """
    stable_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, FractionalType)
    ]
    return when(
        hot_keys.is_hot(),
        pmod(F.hash(spark_partition_id(), *stable_cols), hot_keys.slice_count()),
    ).otherwise(0)


def _explode_salts(hot_keys: HotKeys) -> Column:
    """Replicate each row that matches a hot key to all of that key's salt buckets."""
    return explode(
        when(hot_keys.is_hot(), sequence(lit(0), hot_keys.slice_count() - 1)).otherwise(
            array(lit(0))
        )
    )
