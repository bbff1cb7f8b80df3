"""Rounding and ratio expressions. Ties round away from zero, and division by zero returns null.

Spark's ``round`` and decimal casts convert every double to a string and back, which would dominate
the runtime of several jobs. This module rounds with one multiplication and ``rint`` instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    rint,
    signum,
    try_divide,
    when,
)

# Scale up by two ULPs (units in the last place) of a double so ties round away from zero, even
# when the floating-point representation is slightly low, as with 1.005.
_ROUNDING_CORRECTION = 1 + 2**-51
# Logarithmic bins stop narrowing for absolute values below this threshold.
_FINEST_SCALE = 0.001


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def _to_scaled_units(value: Column | str, places: int) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return rint(as_column(value) * (10**places * _ROUNDING_CORRECTION)) + 0.0


def round_to_places(value: Column | str, places: int) -> Column:
    """Round ``value`` to the given number of decimal places."""
    return _to_scaled_units(value, places) / 10**places


def round_money(amount: Column | str) -> Column:
    """Round a monetary amount to the nearest cent."""
    return round_to_places(amount, 2)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents so sums are exact regardless of aggregation order."""
    return _to_scaled_units(amount, 2)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a monetary amount, rounding to the nearest cent."""
    return _to_scaled_units(cents, 0) / 100


def ratio(
    numerator: Column | str, denominator: Column | str, places: int | None = None
) -> Column:
    """Divide ``numerator`` by ``denominator``, rounding if ``places`` is given."""
    quotient = try_divide(numerator, denominator)
    return quotient if places is None else round_to_places(quotient, places)


def percent(
    value: Column | str, total: Column | str, places: int | None = None
) -> Column:
    """Return ``value`` as a percentage of ``total``."""
    return ratio(as_column(value) * 100.0, total, places)


def percent_change(
    value: Column, baseline: Column, places: int | None = None
) -> Column:
    """Return the percentage change from ``baseline`` to ``value``."""
    return percent(value - baseline, baseline, places)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning zero if none match."""
    return null_to_zero(F.sum(when(condition, as_column(value))))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name, to combine partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def log_bin(value: Column | str, resolution: int) -> Column:
    """Return the index of a logarithmic bin with a relative width of about ``1 / resolution``.

    The index is monotonically non-decreasing in ``value``.
    """
    log_magnitude = log(F.abs(value) + _FINEST_SCALE) - log(lit(_FINEST_SCALE))
    return (signum(value) * log_magnitude * resolution).cast("int")
