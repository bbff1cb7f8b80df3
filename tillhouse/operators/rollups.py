"""Per-user and per-order rollups. Joining these instead of raw rows avoids fan-out from duplicate keys."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.frames import alias_columns
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import round_money
from tillhouse.functions.revenue import net_item_price, written_off_price, net_revenue
from tillhouse.functions.text import normalise_upper
from tillhouse.operators.joins import skew_join
from tillhouse.operators.skew import HotKeys
from tillhouse.rules import RETURNS, RETURNS_AND_CANCELLATIONS
from tillhouse.scratch import kept_on_disk


def get_account_ids(users: DataFrame) -> DataFrame:
    """Return the distinct non-null ids as ``user_id``."""
    return (
        users.filter(all_not_null("id")).select(col("id").alias("user_id")).distinct()
    )


def aggregate_by_account(users: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate users by non-null id, aliased as ``user_id``."""
    return (
        users.filter(all_not_null("id"))
        .groupBy(col("id").alias("user_id"))
        .agg(*measures)
    )


def get_user_countries(users: DataFrame) -> DataFrame:
    """Return each account's normalised country, taking the minimum when its rows conflict."""
    return aggregate_by_account(
        users, F.min(normalise_upper("country")).alias("country")
    )


def with_country(
    df: DataFrame,
    users: DataFrame,
    left_keys: DataFrame | None = None,
    hot_left: HotKeys | None = None,
) -> DataFrame:
    """Add ``country`` by ``user_id`` (null for unknown users) without dropping or duplicating rows."""
    return skew_join(
        df, get_user_countries(users), "user_id", left_keys=left_keys, hot_left=hot_left
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order id, with its minimum user id, minimum item count and earliest timestamps."""
    columns = ("user_id", "created_at", "shipped_at", "delivered_at", "num_of_item")
    return orders.groupBy("order_id").agg(
        *[F.min(column).alias(column) for column in columns]
    )


def item_totals(
    items: DataFrame,
    lost_statuses: Sequence[str],
    *also_by: Column | str,
    orderless: bool = False,
    **more: Column
) -> DataFrame:
    """Compute per-order ``items`` and ``priced`` counts and ``gross``, ``net`` and ``lost`` amounts.

    ``also_by`` adds grouping keys and ``more`` adds named aggregates. If ``orderless`` is set, items
    without an order are included under a null ``order_id``.
    """
    price = col("sale_price")
    return (
        (items if orderless else items.filter(all_not_null("order_id")))
        .groupBy("order_id", *also_by)
        .agg(
            count("*").alias("items"),
            count(price).alias("priced"),
            F.sum(price).alias("gross"),
            F.sum(net_item_price(price, lost_statuses)).alias("net"),
            F.sum(written_off_price(price, lost_statuses)).alias("lost"),
            *alias_columns(more),
        )
    )


@dataclass(frozen=True)
class SharedTotals:
    """Precomputed ``item_totals``, keyed by written-off statuses, for reuse across tables."""

    known: Mapping[tuple[str, ...], DataFrame]

    def of(self, items: DataFrame, lost_statuses: tuple[str, ...]) -> DataFrame:
        """Return the precomputed totals if available, otherwise aggregate ``items``."""
        if lost_statuses in self.known:
            return self.known[lost_statuses].filter(all_not_null("order_id"))
        return item_totals(items, lost_statuses)

    def counts(self, items: DataFrame) -> DataFrame:
        """Return rows whose ``items`` column sums to the item count of each ``order_id``, including null."""
        item_counts = self.known.get(RETURNS, items.withColumn("items", lit(1)))
        return item_counts.select("order_id", "items")


EMPTY_TOTALS = SharedTotals({})


@contextmanager
def shared_totals(items: DataFrame) -> Iterator[SharedTotals]:
    """Aggregate items once under both net revenue definitions, for tables written inside the ``with`` block."""
    price = col("sale_price")
    order_totals = item_totals(
        items,
        RETURNS,
        orderless=True,
        strict_net=F.sum(net_item_price(price, RETURNS_AND_CANCELLATIONS)),
        strict_lost=F.sum(written_off_price(price, RETURNS_AND_CANCELLATIONS)),
    )
    with kept_on_disk(order_totals.sortWithinPartitions("order_id")) as persisted:
        strict_totals = persisted.drop("net", "lost").withColumnsRenamed(
            {"strict_net": "net", "strict_lost": "lost"}
        )
        yield SharedTotals(
            {
                RETURNS: persisted.drop("strict_net", "strict_lost"),
                RETURNS_AND_CANCELLATIONS: strict_totals,
            }
        )


def compute_net_revenue_by_user(items: DataFrame) -> DataFrame:
    """Compute ``net_revenue`` per user, rounded to cents, using the ``user_id`` on the items themselves."""
    return (
        items.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(round_money(net_revenue()).alias("net_revenue"))
    )
