"""Unsupervised probabilistic record linkage for finding accounts that belong to the same person.

Candidate pairs share an email, or a location and a similar name. A Fellegi-Sunter model weights
agreement on the remaining fields: u-probabilities (non-matches) are estimated from random pairs,
and m-probabilities (matches) by expectation-maximisation. Household members sharing an email
therefore score low, while a misspelled name with the same age scores high.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    isnull,
    lag,
    least,
    levenshtein,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.text import match_key
from tillhouse.models.stored import SerializableModel
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import Scan, per_key
from tillhouse.operators.similarity import MAX_EDITS, find_similar_texts
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import materialize

PAIR_KEY = ("user_id_a", "user_id_b")
COMPARISON_FIELDS = ("email", "name", "age", "gender", "address")
COMPARISON_LEVELS = SAME, CLOSE, DIFFERENT = ("same", "close", "different")

# Accounts that match on one of these keys form a block of candidates,
# as do accounts with two similar names that share an email or postal code.
BLOCKING_KEYS = (("email",), ("name", "city"), ("name", "postal_code"))

# Maps each blocking reason to the fields that remain independent evidence of a match.
COMPARISON_FIELDS_BY_REASON = {
    "same_email": ("name", "age", "gender", "address"),
    "same_name_and_postal_code": ("age", "gender"),
    "close_name_and_postal_code": ("age", "gender"),
    "same_name_and_city": ("age", "gender"),
}

# Prior pseudo-counts for each comparison level among true matches.
_PRIOR_COUNTS = (8.0, 1.0, 1.0)
_ITERATIONS = 50
_BUCKETS_PER_TASK = 16


def build_account_profiles(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each account's distinct normalised profiles. Blank strings and invalid ages become null."""
    profile = struct(
        when(
            col("age").between(max(rules.min_age, 1), rules.max_age), col("age")
        ).alias("age"),
        *[
            match_key(column).alias(column)
            for column in ("gender", "postal_code", "city", "email")
        ],
        concat(match_key("first_name"), lit(" "), match_key("last_name")).alias("name"),
    )
    return (
        users.filter(all_not_null("id"))
        .select(col("id").alias("user_id"), profile.alias("profile"))
        .distinct()
    )


def generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate pairs with a comparison level for each field and the blocking ``reason``.

    Blocks can be very large (e.g. a shared front desk email), so sorted-neighbourhood pairing replaces a full
    self-join. Sorting by name, age, gender and address makes similar accounts adjacent regardless of ID,
    and each is paired with its predecessor. In a fuzzy-match block, the two names sort as equal. This chains
    accounts with the same name, age and gender; ``_pair_distinct_profiles`` links the chains even if not adjacent.
    """
    shared_blocks, shared_profiles = _find_multi_account_blocks(profiles)
    exact_members = skew_join(
        _explode_blocking_keys(shared_profiles), shared_blocks, "circle", "left_semi"
    )

    # Email is itself a blocking key, so fuzzy matching within an email only needs profiles from shared blocks.
    blocked_names = union_by_name(
        _block_names_by_field(shared_profiles, "email"),
        _block_names_by_field(profiles, "postal_code"),
    )
    similar_names = materialize(
        find_similar_texts(
            materialize(blocked_names.select("block", "text").distinct())
        )
    )
    similar_names = similar_names.withColumn(
        "circle", xxhash64("block", "text", "other")
    )
    name_variants = similar_names.select(
        "circle", "block", explode(array("text", "other")).alias("text")
    )
    fuzzy_members = skew_join(
        blocked_names, name_variants, ["block", "text"], "inner"
    ).select("circle", "account")

    def add_neighbours(members: DataFrame, scan: Scan) -> DataFrame:
        return scan(members, ["circle"], ["name", "account"], neighbours=["account"])

    members = materialize(union_by_name(exact_members, fuzzy_members))
    adjacent_pairs = per_key(members, "circle", add_neighbours).select(
        "account", col("previous_account").alias("other")
    )
    left, right = col("account"), col("other")
    pair_ids = [
        fn(left.user_id, right.user_id).alias(name)
        for fn, name in zip((least, greatest), PAIR_KEY, strict=True)
    ]
    return (
        union_by_name(adjacent_pairs, _pair_distinct_profiles(members))
        .filter(left.user_id != right.user_id)
        .select(*pair_ids, left.profile.alias("a"), right.profile.alias("b"))
        .select(*PAIR_KEY, *_comparison_levels())
        .distinct()
        .withColumn("reason", _match_reason())
    )


def select_best_match_per_pair(scored_pairs: DataFrame) -> DataFrame:
    """Deduplicate account pairs, keeping the row with the highest match probability."""
    best_match = F.max(
        struct("match_probability", *scored_pairs.drop("match_probability").columns)
    )
    return (
        scored_pairs.groupBy(*PAIR_KEY)
        .agg(best_match.alias("best"))
        .select("best.*")
        .select(*scored_pairs.columns)
    )


def assign_match_groups(pairs: DataFrame) -> DataFrame:
    """Assign each matching pair a ``group_id``: the smallest account ID in its connected component.

    A pair matches if its probability exceeds 0.5, or if its email, name and age are all identical.
    """
    is_exact_match = (
        (col("email") == SAME) & (col("name") == SAME) & (col("age") == SAME)
    )
    is_match = (col("match_probability") > 0.5) | is_exact_match
    components = connected_components(
        pairs.filter(is_match).select(*PAIR_KEY)
    ).withColumnRenamed("node", PAIR_KEY[0])
    group_id = when(is_match, col("component")).alias("group_id")
    return skew_join(pairs, components, PAIR_KEY[0]).select(*pairs.columns, group_id)


def sample_random_pairs(profiles: DataFrame) -> DataFrame:
    """Return comparison levels for random pairs, pairing each profile with its predecessor in a hash bucket."""
    num_buckets = (
        int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _BUCKETS_PER_TASK
    )
    row_hash = xxhash64("user_id", "profile")
    previous_profile = lag("profile").over(
        Window.partitionBy(pmod(row_hash, lit(num_buckets))).orderBy(row_hash)
    )
    return profiles.select(
        col("profile").alias("a"), previous_profile.alias("b")
    ).select(*_comparison_levels())


def _explode_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return each ``account`` and its ``name`` once per non-null blocking key, hashed as ``circle``."""
    accounts = profiles.select(
        struct("profile", "user_id").alias("account"), "profile.*"
    )
    block_ids = [
        when(all_not_null(*key), xxhash64(lit(index), *key))
        for index, key in enumerate(BLOCKING_KEYS)
    ]
    return accounts.select(
        explode(array(*block_ids)).alias("circle"), "name", "account"
    ).filter(all_not_null("circle"))


def _find_multi_account_blocks(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the blocks that contain multiple accounts, and the profiles of those accounts.

    Most accounts appear only in singleton blocks. They are filtered out using IDs, which are cheap to shuffle.
    """
    memberships = _explode_blocking_keys(profiles).select("circle", "account.user_id")
    blocks = memberships.groupBy("circle").agg(
        (F.min("user_id") < F.max("user_id")).alias("shared")
    )
    shared_blocks = materialize(blocks.filter("shared").select("circle"))
    user_ids = materialize(
        skew_join(memberships, shared_blocks, "circle", "left_semi").select("user_id")
    )
    return shared_blocks, materialize(
        skew_join(profiles, user_ids, "user_id", "left_semi")
    )


def _block_names_by_field(profiles: DataFrame, field: str) -> DataFrame:
    """Return each ``account`` with its name as ``text`` and a ``block`` key derived from ``field``."""
    block = concat(lit(f"{field}:"), f"profile.{field}").alias("block")
    account = struct("profile", "user_id").alias("account")
    return profiles.select(block, col("profile.name").alias("text"), account).filter(
        all_not_null("block", "text")
    )


def _pair_distinct_profiles(members: DataFrame) -> DataFrame:
    """Pair one account per distinct (name, age, gender) in a block, where ``name`` sort keys match or one is null.

    Any of the three fields may be null. A name has few such combinations, however many accounts share it.
    """
    profile_key = struct(
        *[f"account.profile.{field}" for field in ("name", "age", "gender")]
    ).alias("kind")
    representatives = materialize(
        members.groupBy("circle", "name", profile_key)
        .agg(F.min("account").alias("account"))
        .drop("kind")
    )
    others = representatives.withColumnRenamed("account", "other")
    same_name_pairs = representatives.join(others, ["circle", "name"]).filter(
        col("account") < col("other")
    )
    null_name_pairs = skew_join(
        representatives, others.filter(isnull("name")).drop("name"), "circle", "inner"
    )
    return union_by_name(same_name_pairs, null_name_pairs).select("account", "other")


def _comparison_levels() -> list[Column]:
    """Return each field's comparison level for profiles ``a`` and ``b``, or null if either value is missing."""
    a, b = col("a"), col("b")

    def compare_field(column: str, is_close: Column | None = None) -> Column:
        is_equal = a[column] == b[column]
        return (
            when(is_equal, SAME)
            .when(is_equal if is_close is None else is_close, CLOSE)
            .when(~is_equal, DIFFERENT)
        )

    levels = (
        compare_field("email"),
        compare_field("name", levenshtein(a["name"], b["name"], MAX_EDITS) > 0),
        compare_field("age", F.abs(a["age"] - b["age"]) == 1),
        compare_field("gender"),
        compare_field("postal_code", a["city"] == b["city"]),
    )
    return [
        level.alias(field)
        for field, level in zip(COMPARISON_FIELDS, levels, strict=True)
    ]


def _match_reason() -> Column:
    same_email, same_name, same_address = (
        col(field) == SAME for field in ("email", "name", "address")
    )
    conditions = (same_email, same_name & same_address, same_address, lit(True))
    return coalesce(
        *[
            when(condition, reason)
            for reason, condition in zip(
                COMPARISON_FIELDS_BY_REASON, conditions, strict=True
            )
        ]
    )


@dataclass(frozen=True)
class LinkageModel(SerializableModel):
    """Fellegi-Sunter model: prior log-odds per blocking reason, plus a match weight per field and level."""

    starts: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(cls, candidates: DataFrame, random_pairs: DataFrame) -> Self:
        """Fit by expectation-maximisation on pair counts per comparison pattern (at most 4 ** 5 patterns)."""
        patterns = sorted(
            candidates.groupBy("reason", *COMPARISON_FIELDS)
            .agg(F.count("*").alias("pairs"))
            .collect(),
            key=str,
        )
        random_patterns = (
            random_pairs.groupBy(*COMPARISON_FIELDS)
            .agg(F.count("*").alias("pairs"))
            .collect()
        )
        u_probabilities = [
            _estimate_level_probabilities(
                [(row[field], row.pairs) for row in random_patterns],
                _PRIOR_COUNTS[::-1],
            )
            for field in COMPARISON_FIELDS
        ]

        matches = [0.0] * len(patterns)
        non_matches = [0.0] * len(patterns)
        for _ in range(_ITERATIONS):
            model = cls._from_expected(patterns, matches, non_matches, u_probabilities)
            matches = [
                row.pairs / (1 + math.exp(-model._log_odds(row))) for row in patterns
            ]
            non_matches = [
                row.pairs - expected
                for row, expected in zip(patterns, matches, strict=True)
            ]
        return model

    def probability(self) -> Column:
        """Return the match probability for each row from ``generate_candidate_pairs``."""
        field_weights = {
            field: null_to_zero(
                map_from_arrays(lit(list(COMPARISON_LEVELS)), lit(weights))[col(field)]
            )
            for field, weights in zip(COMPARISON_FIELDS, self.weights, strict=True)
        }
        log_odds_by_reason = [
            when(
                col("reason") == reason,
                sum((field_weights[field] for field in fields), lit(prior)),
            )
            for (reason, fields), prior in zip(
                COMPARISON_FIELDS_BY_REASON.items(), self.starts, strict=True
            )
        ]
        return 1 / (1 + exp(-coalesce(*log_odds_by_reason)))

    def _log_odds(self, pattern: Row) -> float:
        non_null_fields = [
            field
            for field in COMPARISON_FIELDS_BY_REASON[pattern.reason]
            if pattern[field]
        ]
        prior = self.starts[list(COMPARISON_FIELDS_BY_REASON).index(pattern.reason)]
        return prior + sum(
            self.weights[COMPARISON_FIELDS.index(field)][
                COMPARISON_LEVELS.index(pattern[field])
            ]
            for field in non_null_fields
        )

    @classmethod
    def _from_expected(
        cls,
        patterns: Sequence[Row],
        matches: Sequence[float],
        non_matches: Sequence[float],
        u_probabilities: list[list[float]],
    ) -> Self:
        """Estimate model parameters from the expected ``matches`` and ``non_matches`` per pattern (M-step)."""

        def smoothed_count(reason: str, counts: Sequence[float]) -> float:
            return 1 + sum(
                count
                for row, count in zip(patterns, counts, strict=True)
                if row.reason == reason
            )

        weights = []
        for field, field_u in zip(COMPARISON_FIELDS, u_probabilities, strict=True):
            level_counts = [
                (row[field], n)
                for row, n in zip(patterns, matches, strict=True)
                if field in COMPARISON_FIELDS_BY_REASON[row.reason]
            ]
            weights.append(
                [
                    math.log(m / u)
                    for m, u in zip(
                        _estimate_level_probabilities(level_counts, _PRIOR_COUNTS),
                        field_u,
                        strict=True,
                    )
                ]
            )
        priors = [
            math.log(
                smoothed_count(reason, matches) / smoothed_count(reason, non_matches)
            )
            for reason in COMPARISON_FIELDS_BY_REASON
        ]
        return cls(priors, weights)


def _estimate_level_probabilities(
    counts: Sequence[tuple[str | None, float]], prior_counts: Sequence[float]
) -> list[float]:
    """Estimate the smoothed probability of each comparison level, ignoring pairs where the field is null."""
    totals = Counter(dict(zip(COMPARISON_LEVELS, prior_counts, strict=True)))
    for level, count in counts:
        totals[level] += count
    non_null_total = sum(totals[level] for level in COMPARISON_LEVELS)
    return [totals[level] / non_null_total for level in COMPARISON_LEVELS]
