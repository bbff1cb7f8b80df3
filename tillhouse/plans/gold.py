"""Gold jobs: the tables that BI reads. Each is replaced atomically, so an interrupted run leaves it unchanged.

If ``database`` is set, each table is also exposed as a view of the same name in that catalog
database. The view reflects later rebuilds of the table by any job.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.customers import build_customer_dimension
from tillhouse.operators.rollups import EMPTY_TOTALS, SharedTotals
from tillhouse.operators.sales import build_order_facts, compute_performance_by_country
from tillhouse.operators.skew import UNKNOWN_SKEW, ShopSkew
from tillhouse.rules import DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.sources.raw import read_shop
from tillhouse.sources.schemas import ShopTables
from tillhouse.sources.warehouse import Warehouse

GOLD_TABLES = ("dim_customers_gold", "fct_sales_performance", "fct_sales_orders")


def dim_customers_gold(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write the customer dimension, with purchase metrics and RFM segments for every account.

    There is one row per raw user row, so activation campaigns can find non-purchasers, who have zero
    metrics and the segment ``Sem compra``. Items are attributed to the user on their order, and net
    revenue excludes returns and cancellations. Recency and tenure are relative to ``as_of``.
    """
    return GoldBuilder(
        Warehouse(spark, output), read_shop(spark, source), rules, database
    ).store_customers(as_of)


def fct_sales_performance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write order counts, revenue, return losses and shipping performance per country.

    Aggregates the ``sales_lines`` that have a country, so it covers only shipped orders, and means and
    the late rate are weighted by item count. Net revenue excludes returns but includes cancellations.
    """
    return GoldBuilder(
        Warehouse(spark, output), read_shop(spark, source), rules, database
    ).store_countries()


def fct_sales_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write one row per shipped order with its revenue and shipping measures.

    Orders and users are deduplicated first to avoid double-counting items. The table is
    partitioned by order month, and published only if ``order_id`` passes a uniqueness check.
    """
    return GoldBuilder(
        Warehouse(spark, output), read_shop(spark, source), rules, database
    ).store_orders()


@dataclass(frozen=True)
class GoldBuilder:
    """Builds the gold tables from one snapshot of the shop tables, reusing ``skew`` and ``totals`` if given."""

    warehouse: Warehouse
    shop: ShopTables
    rules: Rules = DEFAULT_RULES
    database: str | None = None
    skew: ShopSkew = UNKNOWN_SKEW
    totals: SharedTotals = EMPTY_TOTALS

    def store_customers(self, as_of: date) -> DataFrame:
        """Replace ``dim_customers_gold``."""
        customers = build_customer_dimension(
            *self.shop, as_of, self.rules, self.skew, self.totals
        )
        return self._store("dim_customers_gold", customers)

    def store_countries(self) -> DataFrame:
        """Replace ``fct_sales_performance``."""
        country_metrics = compute_performance_by_country(
            *self.shop, self.rules, self.skew, self.totals
        )
        return self._store("fct_sales_performance", country_metrics)

    def store_orders(self) -> DataFrame:
        """Replace ``fct_sales_orders``."""
        facts = build_order_facts(*self.shop, self.rules, self.skew, self.totals)
        return self._store(
            "fct_sales_orders",
            facts,
            unique="order_id",
            partition_by=truncate_to_month("order_created_at"),
        )

    def _store(self, name: str, df: DataFrame, **options: Column | str) -> DataFrame:
        stored_df = self.warehouse.replace(name, df, **options)
        if self.database:
            self.warehouse.expose(name, self.database)
        return stored_df
