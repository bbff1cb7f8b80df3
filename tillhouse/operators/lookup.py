"""Key lookups that use Parquet data skipping to avoid a full scan.

Parquet stores min/max statistics for every file and page. If rows are written sorted by a key,
a filter on literal ranges of that key is pushed down and reads only the relevant pages.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright, spark_partition_id

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import skew_join

# The lookup keys are covered by at most about 2**RANGE_BITS ranges.
RANGE_BITS = 8


def cluster_by_column(df: DataFrame, column: str) -> DataFrame:
    """Sort ``df`` by ``column``, breaking ties by input partition so that a hot value can be split."""
    return df.orderBy(column, spark_partition_id())


def build_key_filter(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows whose integer ``column`` value is in ``keys``."""
    range_predicate = _build_range_predicate(keys.filter(all_not_null(column)), column)
    return lambda df: skew_join(
        df.filter(range_predicate), keys, column, "left_semi"
    ).select(*df.columns)


def _build_range_predicate(keys: DataFrame, column: str) -> Column:
    bounds = F.min(column).alias("low"), F.max(column).alias("high")
    low, high = keys.agg(*bounds).first()
    if low is None:
        return lit(False)
    bucket = shiftright(column, max((high - low).bit_length() - RANGE_BITS, 0))
    ranges = sorted(
        (row.low, row.high) for row in keys.groupBy(bucket).agg(*bounds).collect()
    )
    if 2 * sum(end - start + 1 for start, end in ranges) > high - low:
        ranges = [(low, high)]
    return expr(
        " OR ".join(
            f"(`{column}` >= {start}L AND `{column}` <= {end}L)"
            for start, end in ranges
        )
    )
