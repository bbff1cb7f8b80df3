"""Approximate aggregates from mergeable sketches, for checks that run too often to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillhouse.frames import alias_columns, create_single_row_df
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero, round_money
from tillhouse.functions.revenue import has_status
from tillhouse.operators.activity import filter_dated_orders
from tillhouse.rules import RETURNS_AND_CANCELLATIONS

# 2^14 HyperLogLog buckets: a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Per-partition sketches are first merged in this many groups, to avoid merging them all in one task.
MERGE_GROUPS = 64


def _hash_column(column: str) -> Column:
    """Hash non-null values so the sketch accepts any type and counts empty strings, which it would otherwise skip."""
    return when(isnotnull(column), xxhash64(column)).alias(column)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return null_to_zero(hll_sketch_estimate(hll_union_agg(sketch_col)))


def _aggregate_by_merge_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(*aggregates)
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column in a single scan."""
    summaries = {
        column: struct(
            count(column).alias("filled"),
            hll_sketch_agg(column, DISTINCT_PRECISION).alias("sketch"),
        )
        for column in df.columns
    }
    return (
        _aggregate_by_merge_group(
            df.select(*map(_hash_column, df.columns)),
            count("*").alias("_rows"),
            *alias_columns(summaries),
        )
        # Add a placeholder row so the columns of an empty table still appear in the profile.
        .unionByName(
            create_single_row_df(df.sparkSession, _rows=0), allowMissingColumns=True
        )
        .unpivot("_rows", df.columns, "column_name", "summary")
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("_rows").alias("total_rows"),
            (F.sum("_rows") - null_to_zero(F.sum("summary.filled"))).alias("null_rows"),
            _estimate_distinct_count("summary.sketch").alias("approx_distinct"),
        )
    )


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each month's order row count and a HyperLogLog sketch (a few kilobytes) of its customers."""
    return (
        filter_dated_orders(orders)
        .groupBy(truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("user_id", DISTINCT_PRECISION).alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, quarter, year and overall by merging monthly sketches."""
    period_starts = {
        grain: trunc("month", grain) for grain in ("month", "quarter", "year")
    }
    periods = sketches.withColumns({"all": lit(None).cast("date"), **period_starts})
    return (
        periods.unpivot(
            ["order_rows", "customers"],
            [*period_starts, "all"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            _estimate_distinct_count("customers").alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(
    items: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of net order value by month."""
    order_values = (
        items.filter(all_not_null("order_id", "sale_price", "created_at"))
        .filter(~has_status(*RETURNS_AND_CANCELLATIONS))
        .groupBy("order_id")
        .agg(
            truncate_to_month(F.min("created_at")).alias("month"),
            round_money(F.sum("sale_price")).alias("value"),
        )
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return order_values.groupBy("month").agg(
        count("*").alias("order_count"),
        *[
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Return every value with a relative frequency of at least ``support``, and none below half of that.

    A single scan builds a frequent-items sketch per column, sized to keep the frequency error below
    a tenth of ``support``. Values estimated at three quarters of ``support`` or more are reported.
    """
    max_items_tracked = math.ceil(40 / support)
    top_k = math.ceil(2 / support)
    partial_sketches = _aggregate_by_merge_group(
        df,
        count("*").alias("_rows"),
        *[
            call_function(
                "approx_top_k_accumulate", col(name), lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ],
    )
    # Spark cannot combine zero sketches; grouping by a constant yields no groups for an empty table.
    merged_sketches = partial_sketches.groupBy(lit(True)).agg(
        F.sum("_rows").alias("total_rows"),
        *[
            call_function(
                "approx_top_k_combine", col(name), lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ],
    )
    top_k_estimates = [
        call_function("approx_top_k_estimate", col(name), lit(top_k)).alias(name)
        for name in columns
    ]
    return (
        merged_sketches.unpivot("total_rows", top_k_estimates, "column_name", "leaders")
        .select(
            "column_name",
            inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= 0.75 * support * col("total_rows"))
        )
    )
