"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). The minimum k-gram hash in each span of words is its fingerprint, so two texts that share a
span share its fingerprint. Texts are joined on fingerprints, and each match is extended in both
directions to the surrounding windows. These windows are joined on a 128-bit digest of their words,
so a prompt shared by thousands of items is matched once rather than once per item.

Items shorter than the window are winnowed with a span that fits them, and documents with every span
length the benchmark uses. A size-limited bitmap filters out most non-matching training
fingerprints before any shuffle.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillhouse.frames import union_by_name
from tillhouse.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    stepwise,
    text_bytes,
    exclude_by_row_key,
)
from tillhouse.llm.sequences import hash_ngrams, sliding_argmin, hash_words
from tillhouse.llm.spans import evaluate_once, merged, span
from tillhouse.llm.tasks import apply_document_udf
from tillhouse.scratch import materialize

# K-gram length as a fraction of the span: longer gives fewer chance matches, shorter gives fewer fingerprints.
NGRAM_WINDOW_RATIO = 0.6
# Bitmap bytes per benchmark fingerprint. Reaching the size cap only raises the false positive rate.
BITMAP_BYTES_PER_FINGERPRINT = 128
MAX_BITMAP_BYTES = 32 * 2**20

# Lower-cases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WINNOW_RESULT_SCHEMA = "struct<n_words:long,prints:array<struct<fingerprint:long,context_start:int,context:string>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Flag runs of ``window`` consecutive words in each document that also occur in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An item
    shorter than ``window`` counts as one window, and one with no words is ignored. Adds ``n_words``,
    ``n_hit``, ``hit_spans`` (word offsets), the sorted matching ``item_ids``, and ``contaminated``, true
    if there are matches covering at least ``min_percent`` of the words. A duplicate ``item_id`` is listed
    once; an item with a null id still matches but is not listed.
    """
    with stepwise(docs.sparkSession) as persist_result:
        benchmark_windows = _build_benchmark_windows(benchmark, window)
        matches = materialize(
            _find_matches(docs, benchmark_windows, window, min_percent)
        )
        item_lookup = materialize(
            benchmark_windows.select("owners", "item_id").distinct()
        )
        matched_items = matches.select(
            *ROW_KEY, explode("owners").alias("owners")
        ).join(item_lookup, "owners")
        items_per_doc = matched_items.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        item_ids = coalesce("item_ids", array()).alias("item_ids")
        results = matches.join(items_per_doc, ROW_KEY, "left")
        results = persist_result(
            results.select(
                *ROW_KEY, "n_words", "n_hit", "hit_spans", item_ids, "contaminated"
            )
        )
    return join_results(docs, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving clean duplicates and the input schema.

    Only the keys of contaminated rows are joined back. If they can be broadcast, no text is shuffled.
    """
    with stepwise(docs.sparkSession) as persist_result:
        matches = _find_matches(
            docs, _build_benchmark_windows(benchmark, window), window, min_percent
        )
        return exclude_by_row_key(
            docs, persist_result(matches.filter("contaminated").select(*ROW_KEY))
        )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's window digests (``extension``), with a hash of the items sharing each (``owners``)."""
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    winnowed = apply_document_udf(
        partial(_winnow_item, window), _WINNOW_RESULT_SCHEMA, text_bytes()
    )
    items = benchmark.select("item_id", winnowed.alias("item"))
    fingerprints = items.select(
        "item_id",
        least("item.n_words", lit(window)).alias("needed"),
        inline("item.prints"),
    )
    windows = materialize(
        _expand_to_windows(fingerprints)
        .select("item_id", "needed", "fingerprint", "extension")
        .distinct()
    )
    item_hash = _digest(col("item_id"))
    item_set_hash = struct(
        bit_xor(item_hash.high).alias("high"), bit_xor(item_hash.low).alias("low")
    ).alias("owners")
    return materialize(
        windows.join(
            materialize(windows.groupBy("extension").agg(item_set_hash)), "extension"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark_windows: DataFrame, window: int, min_percent: int
) -> DataFrame:
    """Return word counts, matched spans, matched ``owners`` and the contamination flag per distinct row."""
    benchmark_fingerprints = materialize(
        benchmark_windows.select("fingerprint", "needed").distinct()
    )
    counts = dict(benchmark_fingerprints.groupBy("needed").count().collect())
    spans = sorted(
        {_choose_winnow_span(match_length, window) for match_length in counts}
    )
    bitmap = _build_fingerprint_bitmap(benchmark_fingerprints, sum(counts.values()))
    winnowed = apply_document_udf(
        partial(_winnow, window, spans, bitmap), _WINNOW_RESULT_SCHEMA, text_bytes()
    )
    winnowed_docs = materialize(
        select_with_row_key(docs, winnowed.alias("document")).select(
            *ROW_KEY, "document.*"
        )
    )

    candidates = _expand_to_windows(
        winnowed_docs.select(*ROW_KEY, inline("prints")).join(
            benchmark_fingerprints, "fingerprint"
        )
    )
    window_lookup = materialize(
        benchmark_windows.select("extension", "owners").distinct()
    )
    matches = candidates.join(window_lookup, "extension").select(
        *ROW_KEY, "match", "owners"
    )
    summary = _summarise_matches(union_by_name(winnowed_docs.drop("prints"), matches))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return summary.withColumn("contaminated", is_contaminated)


def _choose_winnow_span(n_words: int, window: int) -> int:
    """Choose an item's span length. Short items round down to a power of two to limit the distinct lengths."""
    return window if n_words >= window else 1 << (n_words.bit_length() - 1)


def _winnow_item(window: int, data: bytes) -> tuple:
    n_words = len(data.translate(_WORD_TRANSLATION_TABLE).split())
    return _winnow(
        window,
        [_choose_winnow_span(n_words, window)] if n_words else [],
        np.array([255], np.uint8),
        data,
    )


def _winnow(
    window: int, spans: Sequence[int], bitmap: np.ndarray, data: bytes
) -> tuple:
    """Return the word count and the fingerprints set in ``bitmap``, each with context for extending a match."""
    words = data.translate(_WORD_TRANSLATION_TABLE).split()
    word_hashes, fingerprints = hash_words(words), []
    for span_length in spans:
        ngram_size = math.ceil(span_length * NGRAM_WINDOW_RATIO)
        max_length = min(2 * span_length - 1, window)
        ngram_hashes = hash_ngrams(word_hashes, ngram_size)
        min_positions = sliding_argmin(ngram_hashes, span_length - ngram_size + 1)
        signed_hashes = ngram_hashes.view(np.int64)
        bits = signed_hashes[min_positions] % (8 * len(bitmap))
        for position in sorted(
            set(min_positions[bitmap[bits >> 3] >> (bits & 7) & 1 == 1].tolist())
        ):
            start = max(position - max_length + ngram_size, 0)
            fingerprints.append(
                (
                    int(signed_hashes[position]),
                    start,
                    b" ".join(words[start : position + max_length]),
                )
            )
    return len(words), fingerprints


def _build_fingerprint_bitmap(
    fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a bitmap with a bit set for each benchmark fingerprint, modulo the bitmap size."""
    n_longs = (
        min(max(n_fingerprints, 1) * BITMAP_BYTES_PER_FINGERPRINT, MAX_BITMAP_BYTES)
        // 8
    )
    bits = fingerprints.select(
        pmod("fingerprint", lit(64 * n_longs)).cast("int").alias("bit")
    )
    masks = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(n_longs, "<i8")
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    return bitmap.view(np.uint8)


def _digest(*values: Column) -> Column:
    return struct(
        *[xxhash64(lit(half), *values).alias(half) for half in ("high", "low")]
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into its windows of ``needed`` words, with a span and a digest for each."""
    match_length = col("needed").cast("int")

    def build_windows(words: Column) -> Column:
        def build_window(_: Column, offset: Column) -> Column:
            start = col("context_start") + offset
            window_digest = _digest(
                col("fingerprint"), F.slice(words, offset + 1, match_length)
            )
            return struct(
                window_digest.alias("extension"),
                span(start, start + match_length).alias("match"),
            )

        return transform(F.slice(words, match_length, size(words)), build_window)

    return fingerprints.select(
        "*", inline(evaluate_once(split("context", " "), build_windows))
    )


def _summarise_matches(lengths_and_matches: DataFrame) -> DataFrame:
    positions = flatten(
        transform(
            collect_set("match"), lambda match: sequence(match.start, match.end - 1)
        )
    )
    summary = lengths_and_matches.groupBy(*ROW_KEY).agg(
        F.max("n_words").alias("n_words"),
        array_distinct(positions).alias("hit"),
        collect_set("owners").alias("owners"),
    )
    spans = merged(
        transform("hit", lambda position: span(position, position + 1))
    ).alias("hit_spans")
    return summary.select(
        *ROW_KEY, "n_words", size("hit").cast("long").alias("n_hit"), spans, "owners"
    )
