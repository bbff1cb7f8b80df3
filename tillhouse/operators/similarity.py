"""Similarity self-join: find all text pairs in a block within edit distance two, without a cross join.

If a text is split into three segments, two edits leave at least one intact, at nearly the same
position in the other text (Li, Deng, Wang and Feng, "Pass-Join", 2011). Two texts are therefore a
candidate pair only if they share such a segment, their *signature*.

A common signature, such as the name Maria, produces an oversized bucket. Removing a shared segment,
prefix or suffix from two texts never increases their edit distance, so oversized buckets are split
repeatedly on the remaining text. No pair is missed, regardless of block size or text length.

Each text has fifteen signatures, so texts are shuffled before their signatures are generated: each
block or bucket goes to one partition and is paired locally. Only those too large for a single task
are shuffled by individual signature.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.nulls import all_not_null
from tillhouse.scratch import materialize

MAX_EDITS = 2
# A signature bucket is split again if it needs more than roughly this many comparisons per text.
COMPARISONS_PER_TEXT = 16
# Target number of texts per task, small enough to sort their signatures in memory.
TEXTS_PER_TASK = 100_000

_NUM_SEGMENTS = MAX_EDITS + 1
_TEXT_ROLE_COLUMNS = ["block", "text", "shorter"]


def find_similar_texts(
    df: DataFrame,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Return each pair of similar, non-identical texts in a ``block`` once, as ``text``, ``other`` and ``distance``.

    ``df`` must be unique on ``block`` and ``text``. It is read several times, so it should be
    materialized. The two tuning parameters affect how the work is distributed, never the result.
    """
    candidates = generate_candidate_pairs(df, comparisons_per_text, texts_per_task)
    scored_pairs = candidates.withColumn(
        "distance", levenshtein("text", "other", MAX_EDITS)
    )
    return scored_pairs.filter(col("distance") > 0).distinct()


def generate_candidate_pairs(
    df: DataFrame,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Return candidate pairs, once per shared signature, where ``other`` is at least as long as ``text``."""
    # Each text has two roles: the shorter side of a pair, which is segmented, and the longer, which is probed.
    initial_columns = {
        "signature": xxhash64("block"),
        "rest": col("text"),
        "roles": lit([True, False]),
    }
    pending = (
        df.select("block", "text")
        .filter(all_not_null("block", "text"))
        .withColumns(initial_columns)
    )
    candidate_dfs = []
    while True:
        num_partitions, hot_signatures = _plan_partitions(pending, texts_per_task)
        is_hot = col("signature").isin(hot_signatures)
        results = [
            _pair_within_partitions(
                pending.filter(~is_hot), num_partitions, comparisons_per_text
            )
        ]
        if hot_signatures:
            results.append(
                _pair_across_partitions(pending.filter(is_hot), comparisons_per_text)
            )
        pair_dfs, oversized_dfs = zip(*results, strict=True)
        candidate_dfs += pair_dfs
        oversized_buckets = materialize(
            union_by_name(*oversized_dfs).select(
                *_TEXT_ROLE_COLUMNS, "signature", "rest"
            )
        )
        if oversized_buckets.isEmpty():
            break
        pending = materialize(_strip_common_affixes(oversized_buckets))

    is_ordered = struct(length("text"), "text") < struct(
        length("other"), col("other").alias("text")
    )
    return union_by_name(*candidate_dfs).filter(is_ordered)


def _plan_partitions(texts: DataFrame, texts_per_task: int) -> tuple[int, list[int]]:
    """Return the partition count and the signatures too large for one task (always fewer than the partitions)."""
    num_partitions = max(
        math.ceil(texts.count() / texts_per_task),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    hot_signatures = (
        texts.groupBy("signature").count().filter(col("count") > texts_per_task)
    )
    return num_partitions, [row.signature for row in hot_signatures.collect()]


def _pair_within_partitions(
    texts: DataFrame, num_partitions: int, comparisons_per_text: int
) -> tuple[DataFrame, DataFrame]:
    """Refine signatures once. Return the candidate pairs from small buckets and the texts in oversized ones."""
    # Both the window and the grouping include the parent signature, so neither needs an extra shuffle.
    signatures = _refine_signatures(texts.repartition(num_partitions, "signature"))
    bucket_window = Window.partitionBy("signature", "parent")
    signatures = signatures.withColumns(
        {
            "crowded": _is_oversized_bucket(
                comparisons_per_text, lambda agg: agg.over(bucket_window)
            ),
            "met": (count_if("shorter").over(bucket_window) > 0)
            & (F.min("text").over(bucket_window) < F.max("text").over(bucket_window)),
        }
    )
    shorter, longer = (
        collect_list(when(col("shorter") == role, col("text")))
        for role in (True, False)
    )
    pairs = (
        signatures.filter(col("met") & ~col("crowded"))
        .groupBy("signature", "parent", "block")
        .agg(shorter.alias("texts"), longer.alias("others"))
        .select("block", explode("texts").alias("text"), "others")
        .select("block", "text", explode("others").alias("other"))
    )
    return pairs, signatures.filter("crowded")


def _pair_across_partitions(
    texts: DataFrame, comparisons_per_text: int
) -> tuple[DataFrame, DataFrame]:
    """Pair texts like ``_pair_within_partitions``, using a join to handle blocks and buckets of any size."""
    signatures = _refine_signatures(texts)
    bucket_flags = signatures.groupBy("signature").agg(
        _is_oversized_bucket(comparisons_per_text).alias("crowded")
    )
    oversized_buckets = materialize(bucket_flags.filter("crowded").select("signature"))
    small_bucket_rows = signatures.select(*_TEXT_ROLE_COLUMNS, "signature").join(
        oversized_buckets, "signature", "left_anti"
    )
    shorter = small_bucket_rows.filter("shorter").select("block", "text", "signature")
    # Force a sort-merge join: Spark's size estimate ignores the many signatures per text, so it might broadcast.
    longer = (
        small_bucket_rows.filter(~col("shorter"))
        .select("block", col("text").alias("other"), "signature")
        .hint("merge")
    )
    pairs = shorter.join(longer, ["signature", "block"]).select(
        "block", "text", "other"
    )
    return pairs, signatures.join(oversized_buckets, "signature", "left_semi")


def _get_segment_shifts(shorter: bool) -> list[list[int]]:
    """List the possible shifts of each segment of a text that is ``length_diff`` characters shorter.

    At least one intact segment has no more edits on each side than there are segments on that side.
    """
    return [
        [length_diff, segment, shift]
        for length_diff in range(MAX_EDITS + 1)
        for segment in range(_NUM_SEGMENTS)
        for shift in range(-segment, segment + 1)
        if (
            length_diff == shift == 0
            if shorter
            else abs(length_diff - shift) <= MAX_EDITS - segment
        )
    ]


def _refine_signatures(texts: DataFrame) -> DataFrame:
    """Hash each ``parent`` signature with each segment of ``rest``, and remove that segment from ``rest``."""
    segment_shifts = when(
        col("shorter"), lit(_get_segment_shifts(shorter=True))
    ).otherwise(lit(_get_segment_shifts(shorter=False)))
    length_diff, segment, shift = (col("place")[index] for index in range(3))
    shorter_length = length("rest") - length_diff
    start, end = (
        (shorter_length * boundary / _NUM_SEGMENTS).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    signature = xxhash64(
        "signature", shorter_length, segment, substr("rest", start + 1, end - start)
    )
    remainder = concat(F.left("rest", start), substr("rest", end + 1))
    return (
        texts.withColumn("shorter", explode("roles"))
        .withColumn("place", explode(segment_shifts))
        .filter((shorter_length >= 0) & (start >= 0) & (end <= length("rest")))
        .select(
            *_TEXT_ROLE_COLUMNS,
            col("signature").alias("parent"),
            signature.alias("signature"),
            remainder.alias("rest"),
        )
    )


def _is_oversized_bucket(
    comparisons_per_text: int, over: Callable[[Column], Column] = lambda agg: agg
) -> Column:
    """Return whether a signature bucket has too many candidate pairs and can be split further.

    Remainders of at most ``MAX_EDITS`` characters are already within the edit distance threshold.
    """
    shorter_count = over(count_if("shorter")).cast("double")
    longer_count = over(count_if(~col("shorter")))
    exceeds_limit = shorter_count * longer_count > comparisons_per_text * (
        shorter_count + longer_count
    )
    is_splittable = over(F.min(when(col("shorter"), length("rest")))) > MAX_EDITS
    return exceeds_limit & is_splittable


def _strip_common_affixes(texts: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all ``rest`` values in each signature bucket."""

    def common_prefix_length(strings: Column) -> Column:
        # The common prefix of the lexicographic minimum and maximum is shared by all values.
        min_chars, max_chars = (
            split(agg_func(strings), "") for agg_func in (F.min, F.max)
        )
        char_matches = zip_with(
            min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    remainder = col("rest")
    min_length = F.min(length(remainder))
    prefix_length = least(common_prefix_length(remainder), min_length)
    suffix_length = least(
        common_prefix_length(reverse(remainder)), min_length - prefix_length
    )
    affix_lengths = materialize(
        texts.groupBy("signature").agg(
            prefix_length.alias("head"), suffix_length.alias("tail")
        )
    )
    middle = substr(
        remainder, col("head") + 1, length(remainder) - col("head") - col("tail")
    )
    trimmed = texts.join(affix_lengths, "signature").withColumn("rest", middle)
    return trimmed.groupBy("signature", "block", "text", "rest").agg(
        collect_set("shorter").alias("roles")
    )
