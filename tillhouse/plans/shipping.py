"""Shipping and delivery lead time reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sales, shipping
from tillhouse.rules import DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.sources.raw import read_shop, read_table, read_tables
from tillhouse.sources.schemas import ORDERS, USERS


def sla_by_country(
    spark: SparkSession, source: str, limit: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute shipping times, late rate and revenue for the highest-volume countries, weighted by item.

    Covers the same lines as ``fct_sales_performance``, with prices rounded to cents as in silver.
    """
    return sales.compute_shipping_sla_by_country(
        *read_shop(spark, source), limit, rules
    )


def delivery_percentiles(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute percentiles of days to ship and deliver per country and month, counting each order once.

    Percentiles are exact: the fewest days within which that share of orders was shipped or delivered.
    """
    return shipping.compute_lead_time_percentiles(
        *read_tables(spark, source, ORDERS, USERS), rules
    )


def shipping_backlog_daily(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count unshipped and overdue orders per day; the late flag misses these until they ship.

    Cancelled orders are excluded, and an order with a ship date before its order date leaves the
    backlog on the day it was placed. The calendar ends the day before ``as_of``.
    """
    return shipping.compute_daily_backlog(
        read_table(spark, source, ORDERS), as_of, rules
    )
