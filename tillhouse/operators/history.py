"""Customer location history as SCD Type 2 validity intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from tillhouse.frames import alias_columns, union_by_name
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import sum_columns
from tillhouse.functions.revenue import gross_revenue, net_revenue
from tillhouse.operators.cleaning import normalise_users
from tillhouse.operators.ordering import Scan, per_key


def build_location_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per validity interval of an account's country and state, applying updates in event-time order."""
    records = normalise_users(
        union_by_name(users.withColumn("deleted", lit(False)), updates).filter(
            all_not_null("id")
        )
    )
    columns = [
        "user_id",
        col("updated_at").alias("valid_from"),
        "update_id",
        "deleted",
        "country",
        "state",
    ]
    return per_key(records.select(*columns), "user_id", _build_validity_intervals)


def compute_revenue_by_residence(items: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate timestamped items by month, the user's country at the time of sale and their current country.

    Each user's sales and interval boundaries from ``build_location_history`` are scanned in time order.
    An odd running count of boundaries means an interval is open, and the count gives its version, which
    avoids a range join of sales to intervals. ``intervals`` is read several times and should be materialized.
    """
    sales = items.select(
        "user_id", col("created_at").alias("at"), "status", "sale_price"
    ).filter(all_not_null("at"))
    starts = intervals.select("user_id", col("valid_from").alias("at"))
    ends = intervals.filter(all_not_null("valid_to")).select(
        "user_id", col("valid_to").alias("at")
    )
    events = union_by_name(
        sales.withColumn("edges", lit(0)),
        union_by_name(starts, ends).withColumn("edges", lit(1)),
    )
    measures = {
        "item_count": count("*"),
        "gross_revenue": gross_revenue(),
        "net_revenue": net_revenue(),
    }

    def aggregate_by_interval(df: DataFrame, scan: Scan) -> DataFrame:
        boundary_count = col("running_edges")
        version = when(
            boundary_count % 2 == 1, shiftright(boundary_count + 1, 1)
        ).alias("version")
        scanned_sales = scan(
            df, ["user_id"], ["at", desc("edges"), "sale_price"], sums=["edges"]
        ).filter("edges = 0")
        return scanned_sales.groupBy(
            "user_id", version, truncate_to_month("at").alias("month")
        ).agg(*alias_columns(measures))

    country_history = intervals.select(
        "user_id", "version", col("country").alias("country_at_sale")
    )
    current_countries = intervals.filter("is_current").select(
        "user_id", col("country").alias("country_now")
    )
    interval_totals = per_key(events, "user_id", aggregate_by_interval)
    enriched = interval_totals.join(current_countries, "user_id", "left").join(
        country_history, ["user_id", "version"], "left"
    )
    return enriched.groupBy("month", "country_at_sale", "country_now").agg(
        *sum_columns(*measures)
    )


def _build_validity_intervals(sightings: DataFrame, scan: Scan) -> DataFrame:
    # Deletes have a null location. Timestamp ties resolve to the highest update_id or, for the undated
    # extract, to the location that sorts first.
    location = when(~col("deleted"), struct("country", "state"))
    tiebreaker = struct(
        bitwise_not("update_id"), isnull("country"), "country", isnull("state"), "state"
    )
    deduplicated = sightings.groupBy("user_id", "valid_from").agg(
        min_by(location, tiebreaker).alias("place")
    )
    location_changes = (
        scan(deduplicated, ["user_id"], ["valid_from"], neighbours=["place"])
        .filter(~col("place").eqNullSafe(col("previous_place")))
        .select(
            "user_id",
            "valid_from",
            "place",
            isnotnull("place").cast("long").alias("stays"),
        )
    )
    return (
        scan(
            location_changes,
            ["user_id"],
            ["valid_from"],
            sums=["stays"],
            neighbours=["valid_from"],
        )
        .filter(isnotnull("place"))
        .select(
            "user_id",
            col("running_stays").alias("version"),
            "place.*",
            "valid_from",
            col("next_valid_from").alias("valid_to"),
            isnull("next_valid_from").alias("is_current"),
        )
    )
