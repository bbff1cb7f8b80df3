"""Column expressions for gross, net and written-off revenue based on item status."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.numbers import null_to_zero
from tillhouse.rules import RETURNS_AND_CANCELLATIONS


def has_status(*statuses: str) -> Column:
    """Check whether ``status`` exactly matches any of ``statuses``. A null status evaluates to false."""
    return coalesce(col("status").isin(*statuses), lit(False))


def net_item_price(price: Column, write_off_statuses: Sequence[str]) -> Column:
    """Return zero for written-off items, otherwise ``price`` (which may be null)."""
    return when(has_status(*write_off_statuses), 0).otherwise(price)


def written_off_price(price: Column, write_off_statuses: Sequence[str]) -> Column:
    """Return ``price`` (which may be null) for written-off items, otherwise zero."""
    return when(has_status(*write_off_statuses), price).otherwise(0)


def gross_revenue() -> Column:
    """Sum all sale prices, returning zero if there are none."""
    return null_to_zero(F.sum("sale_price"))


def net_revenue() -> Column:
    """Sum sale prices excluding returns and cancellations, returning zero if none remain."""
    return null_to_zero(
        F.sum(net_item_price(col("sale_price"), RETURNS_AND_CANCELLATIONS))
    )
