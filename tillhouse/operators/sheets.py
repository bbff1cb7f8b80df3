"""Reconciliation of customer spreadsheet rows against current account records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from tillhouse.functions.text import normalise_lower, normalise_upper
from tillhouse.operators.changes import (
    feed_to_changes,
    get_latest_changes,
    with_feed_applied,
)
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

COMPARISON_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "country",
    "state",
    "city",
    "postal_code",
)
OUTCOMES = AGREES, DIFFERS, CLOSED, UNKNOWN = ("agrees", "differs", "closed", "unknown")


def reconcile_sheets(
    sheet_rows: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each sheet row's ``outcome`` and ``differing_columns`` against its account's best-matching row.

    Both sides are deduplicated before comparison. ``sheet_rows`` is read several times, so it should
    be materialized.
    """
    normalised = sheet_rows.select(
        "line_id", "file_name", "id", _normalise_comparison_columns().alias("typed")
    )
    accounts = materialize(
        with_feed_applied(users, updates, "id")
        .select("id", _normalise_comparison_columns().alias("held"))
        .distinct()
    )
    diff_columns = array_compact(
        array(
            *[
                when(col("typed")[name] != col("held")[name], name)
                for name in COMPARISON_COLUMNS
            ]
        )
    )
    best_matches = (
        skew_join(
            normalised.select("id", "typed").distinct(),
            accounts,
            "id",
            "inner",
            right_repeats=True,
            left_keys=normalised,
        )
        .groupBy("id", "typed")
        .agg(
            F.min(
                struct(size(diff_columns), array_join(diff_columns, ",").alias("names"))
            ).names.alias("names")
        )
    )
    deleted_accounts = (
        get_latest_changes(feed_to_changes(updates), "id")
        .filter("deleted")
        .select("id", "deleted")
    )
    diff_names = col("names")
    outcome = (
        when(diff_names == "", AGREES)
        .when(diff_names != "", DIFFERS)
        .when(col("deleted"), CLOSED)
        .otherwise(UNKNOWN)
    )
    return skew_join(
        skew_join(normalised, best_matches, ["id", "typed"]),
        deleted_accounts,
        "id",
        left_keys=normalised,
    ).select(
        "line_id",
        "file_name",
        col("id").alias("user_id"),
        outcome.alias("outcome"),
        diff_names.alias("differing_columns"),
    )


def _normalise_comparison_columns() -> Column:
    """Return a struct of the normalised comparison columns, with nulls replaced by empty strings."""
    normalised = {
        name: normalise_lower(name) if name == "email" else normalise_upper(name)
        for name in COMPARISON_COLUMNS
    }
    return struct(
        *[coalesce(expr, lit("")).alias(name) for name, expr in normalised.items()]
    )
