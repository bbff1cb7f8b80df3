"""Revenue, growth and returns reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, growth, sales
from tillhouse.scratch import scratch_scope
from tillhouse.sources.raw import read_shop, read_table, read_tables
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS


def sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the lines underlying the sales facts: shipped orders joined to their country and items.

    An order without items has one line with a null price. Duplicate order or user rows produce duplicate lines.
    """
    return sales.join_shipped_lines(*read_shop(spark, source))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute gross, net and lost revenue, orders, and active and new customers per month.

    An item is attributed to the month it was sold (a null month if undated) and to the user on its
    order. A customer counts as new for the orders in their first month. Net revenue excludes returns and
    cancellations.
    """
    return growth.compute_monthly_revenue(*read_tables(spark, source, ITEMS, ORDERS))


def monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue with month-over-month and year-over-year growth and a three-month moving average.

    Gross revenue is lagged by 1 and 12 rows of ``monthly_revenue``, so a month
    without sales shifts the comparison. ``monthly_growth_by_country`` fills these gaps.
    """
    return growth.with_growth(monthly_revenue(spark, source))


def monthly_growth_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute growth per country on a gap-filled calendar, so that empty months do not shift comparisons.

    Each country runs from its first sale to the shop's last month. Unknown buyers are grouped under a null country.
    """
    return growth.compute_growth_by_country(*read_tables(spark, source, ITEMS, USERS))


def order_ticket_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and median order value and the mean item price per month.

    The gold tables' ``ticket_medio`` is a price per item, whereas this is revenue per order. An
    order is attributed to the month of its first item, and the median is exact.
    """
    return sales.compute_monthly_order_value(read_table(spark, source, ITEMS))


def demographic_sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate buyers and revenue by country, age band and gender, with all subtotals.

    ``subtotal_level`` is a bitmask of the rolled-up dimensions (country 4, age band 2, gender 1), which
    distinguishes a subtotal's null from an unknown value.
    """
    return sales.build_demographic_cube(*read_tables(spark, source, ITEMS, USERS))


def returns_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Rank countries by returned items, with the returned and cancelled value.

    Every item counts exactly once, for the country of its own user; unknown buyers are grouped under a null country.
    """
    return sales.compute_returns_by_country(*read_tables(spark, source, ITEMS, USERS))


def product_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales, return rate and days from delivery to return per product, to trace losses from returns."""
    return sales.compute_returns_by_product(read_table(spark, source, ITEMS))


def products_bought_together(
    spark: SparkSession, source: str, min_baskets: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Mine association rules between products in the same order, with support, confidence and lift.

    An itemset is frequent if it appears in at least ``min_baskets`` orders and in at least one in ``one_in``
    of all orders with a product. Items of any status count, and no minimum confidence is applied.
    """
    with scratch_scope(spark) as materialize_outer:
        return materialize_outer(
            baskets.mine_association_rules(
                read_table(spark, source, ITEMS), min_baskets, one_in
            )
        )
