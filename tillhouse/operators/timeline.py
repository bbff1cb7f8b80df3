"""Daily counts and running balances from dated events, without exploding each entity into one row per day."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    lead,
    posexplode,
    when,
)

from tillhouse.functions.dates import day_of, explode_days, is_before
from tillhouse.functions.numbers import null_to_zero


def count_daily_events(
    df: DataFrame, events: Mapping[str, Column], end: date
) -> DataFrame:
    """Count events by type for each day from the first event to ``end`` (exclusive).

    ``events`` maps each event name to a date column, which is null for rows without that event.
    """
    exploded_events = posexplode(array(*events.values())).alias("kind", "day")
    daily_counts = (
        df.select(exploded_events)
        .filter(is_before("day", end))
        .groupBy("day")
        .agg(
            *[
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(events)
            ]
        )
    )
    gap_end = date_sub(
        coalesce(lead("day").over(Window.orderBy("day")), day_of(end)), 1
    )
    return (
        daily_counts.withColumn("until", gap_end)
        .withColumn("filled", explode_days(col("day"), col("until")))
        .select(
            col("filled").alias("day"),
            *[
                null_to_zero(when(col("filled") == col("day"), col(name))).alias(name)
                for name in events
            ],
        )
    )


def running_balance(
    inflow_columns: Sequence[str], outflow_columns: Sequence[str] = (), by: str = "day"
) -> Column:
    """Return the cumulative sum of inflows minus outflows over a table with one row per day or month."""
    net_change = sum(map(col, inflow_columns)) - sum(map(col, outflow_columns))
    return F.sum(net_change).over(
        Window.orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
