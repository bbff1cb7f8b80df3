"""Data profiling for any table: grain, key integrity, completeness, value ranges and orphan records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.numbers import null_to_zero, percent, sum_where


def count_by_key(df: DataFrame, key: Column | str, count_name: str) -> DataFrame:
    """Count the rows for each value of ``key``, including null."""
    return df.groupBy(key).agg(count("*").alias(count_name))


def find_duplicate_keys(df: DataFrame, key: Column | str, count_name: str) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return count_by_key(df, key, count_name).filter(col(count_name) > 1)


def get_top_counts(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by the last column, breaking ties by the first (ascending, nulls last)."""
    return counts.orderBy(
        desc(counts.columns[-1]), asc_nulls_last(counts.columns[0])
    ).limit(limit)


def compute_value_distribution(
    df: DataFrame, column: str, count_name: str, pct_name: str, limit: int
) -> DataFrame:
    """Return the most frequent values of a column, each with its percentage of all rows."""
    total = df.agg(count("*")).scalar()
    return get_top_counts(count_by_key(df, column, count_name), limit).withColumn(
        pct_name, percent(count_name, total, 2)
    )


def check_key_integrity(df: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness metrics for a candidate primary key. Null keys count as surplus rows."""
    total = count("*")
    distinct = count_distinct(key)
    return df.agg(
        total.alias("total_rows"),
        distinct.alias("distinct_keys"),
        (total - distinct).alias("surplus_rows"),
        percent(distinct, total, 2).alias("distinct_pct"),
    )


def count_conditions(
    df: DataFrame, total_name: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the total row count and the count matching each named condition, in a single scan."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.agg(count("*").alias(total_name), *counts)


def null_conditions(columns: Sequence[str], prefix: str) -> dict[str, Column]:
    """Build a null check named ``<prefix><column>`` for each column."""
    return {f"{prefix}{column}": isnull(column) for column in columns}


def profile_value_range(
    df: DataFrame, column: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Return one row with a column's ``minimum``, ``maximum``, ``mean`` and count ``outside`` the bounds."""
    value = col(column)
    return df.agg(
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        avg(value).alias("mean"),
        count_if(~value.between(lower_bound, upper_bound)).alias("outside"),
    )


def find_invalid_keys(
    tables: Mapping[str, tuple[DataFrame, str]],
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each shared ``key`` value that is null, duplicated in the first table or missing from it.

    ``tables`` maps the name of each output row-count column to a DataFrame and its key column.
    A single pre-aggregated shuffle covers all duplicate and orphan checks without a join. For a
    table that is already aggregated, ``weights`` gives the number of source rows that each of its
    rows represents.
    """
    weights = dict.fromkeys(tables, lit(1)) | dict(weights or {})
    keys = union_by_name(
        *[
            df.select(
                col(key).alias("key"),
                lit(index).alias("table"),
                weights[name].alias("rows"),
            )
            for index, (name, (df, key)) in enumerate(tables.items())
        ]
    )
    counts = [
        sum_where(col("table") == index, "rows").alias(name)
        for index, name in enumerate(tables)
    ]
    return (
        keys.groupBy("key")
        .agg(*counts)
        .filter(isnull("key") | (col(next(iter(tables))) != 1))
    )


def sum_orphan_rows(child: str, parent: str) -> Column:
    """Count ``child`` rows whose key is null or missing from ``parent``, over ``find_invalid_keys`` output."""
    return sum_where(isnull("key") | (col(parent) == 0), child)


def surplus_rows(parent: str) -> Column:
    """Count ``parent`` rows in excess of its distinct non-null keys, over ``find_invalid_keys`` output."""
    return null_to_zero(F.sum(parent)) - count_if(isnotnull("key") & (col(parent) > 0))


def count_orphan_records(
    child_df: DataFrame,
    child_key: str,
    parent_df: DataFrame,
    parent_key: str,
    count_name: str,
) -> DataFrame:
    """Return one row with the number of child records that have no matching parent."""
    invalid_keys = find_invalid_keys(
        {"parents": (parent_df, parent_key), "children": (child_df, child_key)}
    )
    return invalid_keys.agg(sum_orphan_rows("children", "parents").alias(count_name))
