"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    explode,
    hour,
    lit,
    make_dt_interval,
    sequence,
    transform,
    trunc,
)

DateLike = Column | str | date


def day_of(moment: DateLike) -> Column:
    """Convert a column, column name or Python date to a date column."""
    if isinstance(moment, date):
        return lit(moment.isoformat()).cast("date")
    return (col(moment) if isinstance(moment, str) else moment).cast("date")


def truncate_to_month(moment: DateLike) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(day_of(moment), "month")


def year_of(moment: DateLike) -> Column:
    """Extract the calendar year."""
    return F.year(day_of(moment)).cast("long")


def truncate_to_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_of(moment).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(moment))


def days_between(start: DateLike, end: DateLike) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return datediff(day_of(end), day_of(start)).cast("long")


def months_between(start: DateLike, end: DateLike) -> Column:
    """Count calendar months from ``start`` to ``end``: 31 January to 1 February is one month."""
    return (
        (year_of(end) - year_of(start)) * 12
        + F.month(day_of(end))
        - F.month(day_of(start))
    )


def is_before(moment: DateLike, cutoff: DateLike) -> Column:
    """Check whether ``moment`` is before ``cutoff``, comparing dates only."""
    return day_of(moment) < day_of(cutoff)


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive. Requires ``start <= end``."""
    return explode(
        transform(sequence(lit(0), datediff(end, start)), lambda n: date_add(start, n))
    )


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from ``start`` to ``end``, inclusive. Requires ``start <= end``."""
    offsets = sequence(lit(0), months_between(start, end).cast("int"))
    return explode(transform(offsets, lambda n: add_months(start, n)))


def shift_months(start: date, months: int) -> date:
    """Shift ``start`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from ``start`` to ``end``, including both boundary months."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_months(start, offset) for offset in range(num_months)]
