"""Low-cost approximate reports for routine monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import union_by_name
from tillhouse.operators import sketches
from tillhouse.sources.raw import read_table
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS
from tillhouse.sources.warehouse import Warehouse


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every raw column.

    Each table is scanned once, and the estimates are typically within one percent.
    """
    return union_by_name(
        *[
            sketches.profile_columns(read_table(spark, source, name), name)
            for name in (USERS, ORDERS, ITEMS)
        ]
    )


def approx_active_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches of buyers, and estimate distinct buyers per period from the sketches.

    A customer is counted once per month, quarter and year, and once in the total. BI can merge any
    other set of months from ``monthly_customer_sketches`` with ``hll_union_agg``.
    """
    sketch_df = sketches.build_monthly_customer_sketches(
        read_table(spark, source, ORDERS)
    )
    return sketches.estimate_customers_by_period(
        Warehouse(spark, output).replace("monthly_customer_sketches", sketch_df)
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of net order value, for validating the value thresholds.

    Each estimate is an actual order value, with a rank error of at most about 0.05%.
    """
    return sketches.estimate_order_value_quantiles(
        read_table(spark, source, ITEMS), percentiles
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: user, order and product ids that each account for a large fraction of item rows.

    Every key with at least ``share`` of the rows is reported, and none with less than half of that.
    """
    return sketches.find_heavy_hitters(
        read_table(spark, source, ITEMS), ["user_id", "order_id", "product_id"], share
    )
