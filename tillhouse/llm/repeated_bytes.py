"""Byte-level exact substring deduplication using suffix arrays.

Suffixes are partitioned so that those with the same ``min_bytes`` prefix land in the same block.
``SuffixSorter`` builds each block's suffix array, in which adjacent entries with equal prefixes are repeats.

The partition key is the suffix's *anchor* (minimizer): the lowest-hash substring in its first ``min_bytes``.
Consecutive suffixes usually share an anchor, so they are shuffled as one *chunk* of text ("piece" in column
and parameter names). Identical chunks are shuffled once with a count, and chunks whose anchor occurs only
once are dropped because they cannot match. A *hot* anchor, one with too many distinct chunks for a block,
is repartitioned using longer anchors, up to the full ``min_bytes``, which leaves one chunk per anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillhouse.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    deduplicate_by_key,
    stepwise,
    text_bytes,
)
from tillhouse.llm.sequences import (
    hash_strings_128,
    hash_ngrams,
    find_runs,
    sliding_argmin,
)
from tillhouse.llm.spans import (
    EMPTY_SPANS_SQL,
    byte_slices,
    complement_spans,
    merged,
    span,
)
from tillhouse.llm.suffix_array import SuffixSorter
from tillhouse.llm.tasks import apply_document_udf, rebatch_by_group
from tillhouse.scratch import materialize

# Number of chunks a task sorts as one block, and number of their suffixes it sorts at a time.
CHUNKS_PER_BLOCK = 1024
SUFFIXES_PER_BUCKET = 16_384
# An anchor is also treated as hot if its chunk count exceeds both the per-task average and this minimum.
MIN_HOT_ANCHOR_SIZE = 64
# Anchors are computed for this many suffixes of a text at a time.
SUFFIXES_PER_SEGMENT = 2**18

_CHUNK_KEY = ["piece_high", "piece_low"]
_CHUNKS_SCHEMA = "array<struct<anchor:long,recurs:boolean,piece_high:long,piece_low:long,start:int,end:int>>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, anchor_pieces: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones within a document and those in duplicate rows.
    Matches are computed on the original input and never span documents. Adds ``removed_spans`` (maximal
    ranges of removed UTF-8 bytes), ``kept_bytes`` (the remainder) and ``kept_text``, in which partially
    removed characters become U+FFFD. Null text is treated as empty.

    ``anchor_pieces`` limits the chunks sent to a task per anchor and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError(f"A repeat has at least one byte, not {min_bytes}")
    anchor_lengths = sorted(
        {max(min_bytes // 3, 1), min_bytes - min_bytes // 8, min_bytes}
    )
    texts = select_with_row_key(
        docs, text_bytes().alias("data"), lit(1).cast("long").alias("copies")
    )
    with stepwise(docs.sparkSession) as persist_result:
        starts = _find_repeat_starts(
            texts.filter(length("data") >= min_bytes),
            min_bytes,
            anchor_lengths,
            anchor_pieces,
        )
        repeat_spans = transform(
            "starts", lambda run: span(run.start, run.end + min_bytes - 1)
        )
        results = persist_result(
            starts.select(*ROW_KEY, merged(repeat_spans).alias("removed_spans"))
        )

    remaining_slices = byte_slices(
        text_bytes(), complement_spans(col("removed_spans"), length(text_bytes()))
    )
    return (
        join_results(docs, results)
        .withColumn("removed_spans", coalesce("removed_spans", expr(EMPTY_SPANS_SQL)))
        .withColumn(
            "kept_bytes",
            array_join(remaining_slices.cast("array<string>"), "").cast("binary"),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_repeat_starts(
    texts: DataFrame, min_bytes: int, anchor_lengths: Sequence[int], anchor_pieces: int
) -> DataFrame:
    """Return ``starts``, the offset ranges where repeats begin in each text. Each text counts ``copies`` times."""
    anchor_length, *remaining_lengths = anchor_lengths
    chunk_array = apply_document_udf(
        partial(_chunk_text, min_bytes, anchor_length), _CHUNKS_SCHEMA, "data"
    )
    chunks = materialize(texts.select(*ROW_KEY, "copies", inline(chunk_array)))
    frequency = F.sum(col("copies") + col("recurs").cast("long"))
    anchors = materialize(
        chunks.groupBy("anchor")
        .agg(frequency.alias("seen"))
        .filter("seen > 1")
        .select("anchor")
    )
    chunks = materialize(chunks.join(anchors, "anchor"))

    distinct_chunks = materialize(_deduplicate_chunks(texts, chunks, anchor_pieces))
    needs_split = col("crowded") & lit(bool(remaining_lengths))
    chunk_repeats = _merge_start_ranges(
        distinct_chunks.filter(~needs_split)
        .select("anchor", *ROW_KEY, "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_in_blocks, min_bytes),
            "row_id long, row_digest long, start int, end int",
        )
    )
    if not distinct_chunks.filter(needs_split).isEmpty():
        hot_chunks = distinct_chunks.filter(needs_split).select(
            *ROW_KEY, "data", "copies"
        )
        chunk_repeats = chunk_repeats.union(
            _find_repeat_starts(hot_chunks, min_bytes, remaining_lengths, anchor_pieces)
        )

    matched_chunks = chunks.join(
        materialize(chunk_repeats).toDF(*_CHUNK_KEY, "starts"), _CHUNK_KEY
    )
    text_ranges = transform(
        "starts", lambda run: span(col("start") + run.start, col("start") + run.end)
    )
    return _merge_start_ranges(matched_chunks.select(*ROW_KEY, inline(text_ranges)))


def _merge_start_ranges(starts: DataFrame) -> DataFrame:
    return starts.groupBy(*ROW_KEY).agg(
        merged(collect_set(struct("start", "end"))).alias("starts")
    )


def _deduplicate_chunks(
    texts: DataFrame, chunks: DataFrame, anchor_pieces: int
) -> DataFrame:
    """Return each distinct chunk as its own text row, with its ``anchor`` and the hot-anchor flag ``crowded``."""
    locations = materialize(
        chunks.groupBy("anchor", *_CHUNK_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*ROW_KEY, "start", "end")).alias("home"),
        )
        .select("anchor", *_CHUNK_KEY, "copies", "home.*")
    )
    chunks_per_task = locations.count() // int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_threshold = min(anchor_pieces, max(chunks_per_task, MIN_HOT_ANCHOR_SIZE))
    anchor_flags = locations.groupBy("anchor").agg(
        (count("*") > hot_threshold).alias("crowded")
    )
    locations = locations.join(
        materialize(anchor_flags.filter("crowded")), "anchor", "left"
    ).fillna({"crowded": False})
    chunk_spans = sort_array(
        collect_list(struct("start", "end", "anchor", "crowded", *_CHUNK_KEY, "copies"))
    )
    sources = deduplicate_by_key(texts.select(*ROW_KEY, "data")).join(
        locations.groupBy(*ROW_KEY).agg(chunk_spans.alias("wanted")), ROW_KEY
    )
    contents = byte_slices(col("data"), col("wanted"))
    chunk_rows = sources.select(
        inline(
            zip_with(
                "wanted", contents, lambda chunk, data: chunk.withField("data", data)
            )
        )
    )
    return chunk_rows.drop("start", "end").withColumnsRenamed(
        dict(zip(_CHUNK_KEY, ROW_KEY, strict=True))
    )


def _chunk_text(min_bytes: int, anchor_length: int, data: bytes) -> list[tuple]:
    """Split a text into chunks. Long texts are hashed in segments, which at worst splits a chunk in two."""
    offsets = range(0, len(data) - min_bytes + 1, SUFFIXES_PER_SEGMENT)
    segments = (
        (offset, data[offset : offset + SUFFIXES_PER_SEGMENT + min_bytes - 1])
        for offset in offsets
    )
    return [
        chunk
        for segment in segments
        for chunk in _chunk_segment(min_bytes, anchor_length, *segment)
    ]


def _chunk_segment(
    min_bytes: int, anchor_length: int, offset: int, data: bytes
) -> Iterator[tuple]:
    """Split a segment into chunks of at most ``min_bytes`` suffixes, flagging those in which the anchor ``recurs``."""
    hashes = hash_ngrams(np.frombuffer(data, np.uint8).astype(np.uint64), anchor_length)
    positions = sliding_argmin(hashes, min_bytes - anchor_length + 1)
    anchors = hashes.view(np.int64)[positions]
    run_boundaries = [
        0,
        *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
        len(anchors),
    ]
    first_idx = np.array(
        [
            first
            for start, end in pairwise(run_boundaries)
            for first in range(start, end, min_bytes)
        ]
    )
    last_idx = np.append(first_idx[1:], len(anchors)) - 1
    bounds = zip(first_idx.tolist(), last_idx.tolist(), strict=True)
    hash_halves = hash_strings_128(
        [data[first : last + min_bytes] for first, last in bounds]
    ).T
    columns = (
        anchors[first_idx],
        positions[first_idx] != positions[last_idx],
        *hash_halves,
        offset + first_idx,
        offset + last_idx + min_bytes,
    )
    return zip(*(column.tolist() for column in columns), strict=True)


def _find_repeats_in_blocks(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the offset ranges where repeats begin in each chunk, by comparing adjacent suffix array entries."""
    for block in rebatch_by_group(batches, "anchor", CHUNKS_PER_BLOCK):
        contents = block["data"].to_pylist()
        sizes = np.array([len(content) for content in contents])
        chunk_ids = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        suffixes = np.flatnonzero(np.arange(ends[-1]) + min_bytes <= ends[chunk_ids])

        sorter = SuffixSorter(b"".join(contents), min_bytes)
        copies = block["copies"].to_numpy()
        # Pad each chunk by one position so that runs cannot cross chunk boundaries.
        repeat_mask = np.zeros(ends[-1] + len(sizes), bool)
        for order in sorter.buckets(suffixes, SUFFIXES_PER_BUCKET):
            match_idx = sorter.equal_neighbours(order)
            is_duplicate = copies[chunk_ids[order]] > 1
            is_duplicate[match_idx] = is_duplicate[match_idx + 1] = True
            repeat_mask[order + chunk_ids[order]] = is_duplicate

        offsets = ends - sizes + np.arange(len(sizes))
        run_starts, run_ends = find_runs(repeat_mask)
        run_chunk_ids = np.searchsorted(offsets, run_starts, "right") - 1
        bounds = [
            pa.array(bound - offsets[run_chunk_ids], pa.int32())
            for bound in (run_starts, run_ends)
        ]
        yield pa.record_batch(
            [*block.select(ROW_KEY).take(run_chunk_ids).columns, *bounds],
            [*ROW_KEY, "start", "end"],
        )
