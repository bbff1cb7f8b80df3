"""Audiences and control groups for marketing campaigns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    floor,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.functions.dates import days_between
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.segments import recency_segment
from tillhouse.functions.text import match_key
from tillhouse.operators.customers import compute_order_activity
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import get_values_at_ranks
from tillhouse.operators.rollups import get_account_ids
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import materialize

# Hashes are uniformly distributed, so bucketing on this many leading bits gives balanced buckets.
_HASH_BUCKET_BITS = 14


def find_non_purchasers(users: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per email address with no orders on any of its accounts."""
    accounts = users.select(
        col("id").alias("user_id"), match_key("email").alias("email"), "created_at"
    )
    buyers = orders.select("user_id").distinct().withColumn("bought", lit(True))
    return (
        skew_join(
            accounts.filter(all_not_null("user_id", "email")),
            buyers,
            "user_id",
            left_keys=accounts,
        )
        .groupBy("email")
        .agg(
            F.min("user_id").alias("user_id"),
            count_distinct("user_id").alias("accounts"),
            F.min("created_at").alias("first_signup_at"),
            F.max("bought").alias("bought"),
        )
        .filter(isnull("bought"))
        .drop("bought")
        .withColumn("days_since_signup", days_between("first_signup_at", as_of))
    )


def flag_stratified_sample(
    df: DataFrame, key: str, stratum: str, fraction: float, seed: int, flag_column: str
) -> DataFrame:
    """Flag a reproducible random ``fraction`` of each stratum, to within one row. Assumes few strata.

    Rows with the lowest seeded hashes of their unique ``key`` are selected. Sample sizes use
    stochastic rounding, so rows in small strata have the same selection probability as any other.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {fraction}")
    hashed = materialize(df).withColumn("_lot", xxhash64(lit(seed), key))
    rounding_offset = pmod(xxhash64(lit(seed), stratum), lit(1024)) / 1024
    sample_size = floor(col("group_size") * fraction + rounding_offset)
    cutoffs = get_values_at_ranks(
        hashed,
        stratum,
        "_lot",
        {"last": sample_size},
        shiftright("_lot", 64 - _HASH_BUCKET_BITS),
    )
    broadcast_cutoffs = broadcast(cutoffs.toDF("_stratum", "_last_lot"))
    return hashed.join(
        broadcast_cutoffs, col(stratum).eqNullSafe(col("_stratum")), "left"
    ).select(
        *df.columns,
        coalesce(col("_lot") <= col("_last_lot"), lit(False)).alias(flag_column),
    )


def assign_control_group(
    users: DataFrame,
    orders: DataFrame,
    as_of: date,
    fraction: float,
    seed: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every account with its recency segment and a campaign holdout flag."""
    accounts = get_account_ids(users).join(
        compute_order_activity(orders, as_of), "user_id", "left"
    )
    segmented = accounts.select(
        "user_id",
        recency_segment(col("dias_inativo"), rules).alias("segmento_recencia"),
    )
    return flag_stratified_sample(
        segmented, "user_id", "segmento_recencia", fraction, seed, "holdout"
    )
