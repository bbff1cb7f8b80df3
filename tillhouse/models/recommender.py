"""Co-purchase product recommendations ("customers who bought this also bought").

The buyers of each best seller form an audience, whose preferences are its purchase distribution
over the catalogue. Every customer, whether or not they bought a best seller, is assigned to the
audience that maximises the likelihood of their purchases, and is recommended its top products that
they have not yet bought. This avoids self-joining purchases or cross-joining them with the catalogue.

``purchases`` always holds distinct (``user_id``, ``product_id``) pairs. It is scanned several
times and should be materialized.
"""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_last,
    bit_get,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.dates import is_before
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero, percent
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import Scan, per_key, sliced_scan
from tillhouse.scratch import materialize

# The audience of all customers, which ranks products by overall popularity.
GLOBAL_AUDIENCE = 0
# Smoothing pseudo-counts per audience: a total distributed by global popularity, and a flat count per product.
SHOP_PRIOR, FLAT_PRIOR = 300.0, 0.3

# Quantize fractions to multiples of this step before summing, so row order cannot affect tie-breaking.
_QUANTIZATION_STEP = 2.0**-16


def get_first_purchases(items: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's distinct products, flagged as ``known`` if first purchased before ``cutoff``."""
    valid_items = items.filter(all_not_null("user_id", "product_id", "created_at"))
    return valid_items.groupBy("user_id", "product_id").agg(
        is_before(F.min("created_at"), cutoff).alias("known")
    )


@dataclass(frozen=True)
class Recommender:
    """A fitted recommender with audience assignments (``members``) and a product ``ranking`` per audience.

    A customer with n purchases has ``length`` unpurchased products within the top ``length`` + n, so
    each ranking is truncated to the depth needed by the audience member with the most purchases.
    """

    members: DataFrame
    ranking: DataFrame
    length: int

    @classmethod
    def fit(
        cls, purchases: DataFrame, length: int, audiences: int, max_influence: int
    ) -> Self:
        """Estimate preferences for the given number of ``audiences`` and assign each customer to one.

        Each account's total purchase weight is capped at ``max_influence`` so shared accounts cannot dominate.
        """
        if min(audiences, max_influence) < 1:
            raise ValueError(
                "There must be at least one audience, and an account must weigh at least one purchase"
            )
        preferences = _compute_audience_preferences(purchases, audiences, max_influence)
        members = materialize(_assign_audiences(purchases, preferences, audiences))
        max_purchases = dict(members.groupBy("audience").agg(F.max("owned")).collect())
        max_purchases[GLOBAL_AUDIENCE] = max(max_purchases.values(), default=0)
        rank_limits = lit(
            [
                length + max_purchases.get(audience, 0)
                for audience in range(audiences + 1)
            ]
        )
        scores = preferences.select(
            "product_id", posexplode("shares").alias("audience", "score")
        )
        ranking = (
            sliced_scan(scores, ["audience"], [desc("score"), "product_id"])
            .select(*scores.columns, col("position").alias("place"))
            .filter(col("place") <= rank_limits[col("audience")])
        )
        return cls(members.drop("owned"), materialize(ranking), length)

    def recommend(self, purchases: DataFrame) -> DataFrame:
        """Return each member's recommendations. ``score`` is the product's share of their audience's purchases."""
        ranks = per_key(purchases, "user_id", self._unowned_places)
        return skew_join(ranks, self.ranking, ["audience", "place"], "inner").select(
            "user_id",
            (col("index") + 1).cast("long").alias("list_rank"),
            "product_id",
            "score",
        )

    def baseline(self, customers: DataFrame) -> Self:
        """Return a baseline that recommends the most popular products that ``customers`` have not yet bought."""
        return replace(
            self,
            members=customers.select("user_id")
            .distinct()
            .withColumn("audience", lit(GLOBAL_AUDIENCE)),
        )

    def _unowned_places(self, purchases: DataFrame, scan: Scan) -> DataFrame:
        """Return the ranks of the top unpurchased products: the k-th is k plus the number of purchases above it."""
        member_purchases = skew_join(purchases, self.members, "user_id", "inner")
        member_purchases = skew_join(
            member_purchases, self.ranking.drop("score"), ["audience", "product_id"]
        )
        unpurchased_above = col("place") - col("position")
        ranks = [k + count_if(unpurchased_above < k) for k in range(1, self.length + 1)]
        return (
            scan(member_purchases, ["user_id"], [asc_nulls_last("place"), "product_id"])
            .groupBy("user_id", "audience")
            .agg(array(*ranks).alias("places"))
            .select("user_id", "audience", posexplode("places").alias("index", "place"))
        )


def compute_hit_rates(
    holdout_purchases: DataFrame, **recommendations_by_scorer: DataFrame
) -> DataFrame:
    """Compute each scorer's hit rate: the percentage of holdout customers who bought a recommended product."""
    customer_count = holdout_purchases.agg(count_distinct("user_id")).scalar()
    hit_counts = [
        holdout_purchases.join(recommendations, ["user_id", "product_id"])
        .agg(count_distinct("user_id").alias("hits"))
        .select(lit(scorer).alias("scorer"), "hits")
        for scorer, recommendations in recommendations_by_scorer.items()
    ]
    return (
        union_by_name(*hit_counts)
        .withColumn("tested", customer_count)
        .withColumn("hit_pct", percent("hits", "tested"))
    )


def _compute_audience_preferences(
    purchases: DataFrame, audiences: int, max_influence: int
) -> DataFrame:
    """Compute each product's smoothed purchase ``shares``, globally and per audience."""
    counts = materialize(
        _aggregate_purchases_by_audience(purchases, audiences, max_influence)
    )
    audience_stats = (
        counts.select(explode("bought"))
        .groupBy("key")
        .agg(F.sum("value"), count("*"))
        .collect()
    )
    totals = {audience: weight for audience, weight, _ in audience_stats}
    catalogue_size = max(
        (product_count for _, _, product_count in audience_stats), default=0
    )

    prior = (
        col("bought")[GLOBAL_AUDIENCE] * (SHOP_PRIOR / totals.get(GLOBAL_AUDIENCE, 1))
        + FLAT_PRIOR
    )
    smoothed_totals = [
        totals.get(audience, 0) + SHOP_PRIOR + FLAT_PRIOR * catalogue_size
        for audience in range(audiences + 1)
    ]
    shares = transform(
        lit(smoothed_totals),
        lambda total, index: (null_to_zero(col("bought")[index]) + prior) / total,
    )
    return counts.select("product_id", shares.alias("shares"))


def _aggregate_purchases_by_audience(
    purchases: DataFrame, audiences: int, max_influence: int
) -> DataFrame:
    """Return each product with a ``bought`` map of audience ID (1-based; 0 is global) to weighted purchase count."""
    product_counts = (
        purchases.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    product_id = col("product_id")
    best_sellers = [row.product_id for row in product_counts.take(audiences)]
    audience = when(
        product_id.isin(best_sellers),
        array_position(lit(best_sellers).cast("array<long>"), product_id),
    )
    # Encode audience membership as a bitset of 64-bit words to keep the aggregation buffer a fixed size.
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (col("audience") % 64).cast("int")
    )
    bitset = [
        bit_or(when(shiftright("audience", 6) == word_index, bitmask))
        for word_index in range(audiences // 64 + 1)
    ]

    def is_member(audience_id: Column) -> Column:
        return (audience_id == GLOBAL_AUDIENCE) | (
            bit_get(array(*bitset)[shiftright(audience_id, 6)], audience_id % 64) == 1
        )

    customers = (
        purchases.withColumn("audience", audience)
        .groupBy("user_id")
        .agg(
            (
                ceil(least(lit(1.0), max_influence / count("*")) / _QUANTIZATION_STEP)
                * _QUANTIZATION_STEP
            ).alias("influence"),
            F.filter(sequence(lit(0), lit(audiences)), is_member).alias("audiences"),
        )
    )
    return (
        skew_join(purchases, customers, "user_id", "inner")
        .withColumn("audience", explode("audiences"))
        .groupBy("product_id", "audience")
        .agg(
            F.sum(
                when(col("audience") == GLOBAL_AUDIENCE, 1).otherwise(col("influence"))
            ).alias("weight")
        )
        .groupBy("product_id")
        .agg(
            map_from_entries(collect_list(struct("audience", "weight"))).alias("bought")
        )
    )


def _assign_audiences(
    purchases: DataFrame, preferences: DataFrame, audiences: int
) -> DataFrame:
    """Return each customer's product count (``owned``) and maximum-likelihood ``audience``."""
    log_shares = transform(
        "shares", lambda share: (log(share) / _QUANTIZATION_STEP).cast("int")
    ).alias("logs")
    log_likelihoods = array(
        *[F.sum(col("logs")[audience]) for audience in range(1, audiences + 1)]
    )

    def select_best_audience(df: DataFrame, _: Scan) -> DataFrame:
        return (
            skew_join(
                df,
                preferences.select("product_id", log_shares),
                "product_id",
                "inner",
                left_keys=purchases,
            )
            .groupBy("user_id")
            .agg(count("*").alias("owned"), log_likelihoods.alias("fits"))
            .select(
                "user_id",
                "owned",
                array_position("fits", array_max("fits")).cast("int").alias("audience"),
            )
        )

    # Co-locate each non-skewed customer's rows first to avoid shuffling their per-audience partial sums.
    return per_key(purchases, "user_id", select_best_audience)
