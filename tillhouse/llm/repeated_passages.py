"""Cross-document passage deduplication using difference-cover anchors. The earliest document's copy is kept.

Only n-grams of ``window - period + 1`` words that start on a difference cover modulo ``period`` are hashed.
Any two occurrences of a window align on the cover within one period, so they share one of these *anchors*
at the same offset in the window, regardless of where they start.

Each anchor shared by two documents is expanded to all windows that contain it. Matching windows are
grouped by a 128-bit digest of their words, which avoids pairwise comparison.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    when,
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
    coverage_mask,
    difference_cover,
    hash_strings_128,
    hash_ngrams,
    find_runs,
    hash_words,
)
from tillhouse.llm.tasks import apply_document_udf
from tillhouse.scratch import materialize

# Approximate number of occurrences compared per map-side batch before the shuffle.
LOCAL_BATCH_SIZE = 1_000_000

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_RESULT_SCHEMA = "struct<n_words:long,n_removed:long,removed_spans:array<struct<start:int,end:int>>,kept_text:string>"

# Word positions in a text, and a row of hash values for each.
Occurrences = tuple[np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a lower id.

    Words are split on ASCII whitespace and matched exactly against the original input. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (word offsets) and ``kept_text``, which preserves each remaining word's
    trailing whitespace. Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching.

    ``period`` does not affect the result: a larger value hashes fewer but shorter anchors.
    """
    if not 1 <= period <= window:
        raise ValueError(
            f"The period must lie between 1 and the window's {window} words, not at {period}"
        )
    texts = select_with_row_key(
        docs.filter(col("doc_id").isNotNull()), text_bytes().alias("data")
    )
    with stepwise(docs.sparkSession) as persist_result:
        anchors, hash_window = _find_occurrences(
            texts, partial(_find_anchors, window, difference_cover(period)), ["anchor"]
        )
        is_shared = col("shared") | (
            F.min("row_id").over(hash_window) < F.max("row_id").over(hash_window)
        )
        shared_anchors = materialize(
            _collect_positions(anchors.withColumn("chosen", is_shared))
        )

        candidates = materialize(
            deduplicate_by_key(texts).join(shared_anchors, ROW_KEY)
        )
        passages, hash_window = _find_occurrences(
            candidates, partial(_expand_anchors, window, period), ["high", "low"]
        )
        is_duplicate = col("later") | (
            F.min("row_id").over(hash_window) < col("row_id")
        )
        results = persist_result(
            _collect_positions(passages.withColumn("chosen", is_duplicate)).toDF(
                *ROW_KEY, "removed_spans"
            )
        )

    cleaned = apply_document_udf(
        partial(_remove_windows, window), _RESULT_SCHEMA, text_bytes(), "removed_spans"
    )
    output_cols = ("n_words", "n_removed", "removed_spans", "kept_text")
    return join_results(docs, results).withColumns(
        {name: cleaned[name] for name in output_cols}
    )


def _collect_positions(occurrences: DataFrame) -> DataFrame:
    position = explode(
        array_append(coalesce("echoes", array()), col("position"))
    ).alias("position")
    selected = occurrences.filter("chosen").select(*ROW_KEY, position)
    return selected.groupBy(*ROW_KEY).agg(collect_set("position").alias("positions"))


def _find_occurrences(
    texts: DataFrame, find: Callable[..., Occurrences], key: list[str]
) -> tuple[DataFrame, WindowSpec]:
    """Apply ``find`` to each text. Return the occurrences and a window spec for comparing them across batches.

    Each local batch flags occurrences that are ``shared`` between its documents, and those in a ``later``
    document than the first match. Only that first document is compared across batches, as a single row
    with its other positions in ``echoes``. This prevents skew from passages that repeat across much of
    the corpus or many times within a document.
    """
    schema = ", ".join(f"{name} long" for name in (*key, *ROW_KEY))
    schema += ", position int, echoes array<int>, later boolean, shared boolean"
    occurrences = texts.mapInArrow(partial(_find_in_local_batches, find, key), schema)
    return occurrences, Window.partitionBy(*key, when(col("later"), col("row_digest")))


def _find_in_local_batches(
    find: Callable[..., Occurrences], key: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    local_batch, size = {}, 0
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            row_id, row_digest, *args = (value.as_py() for value in values)
            positions, hashes = find(*args)
            if len(positions):
                local_batch[row_id, row_digest] = positions, hashes
                size += len(positions)
            if size >= LOCAL_BATCH_SIZE:
                yield _compare_local_batch(local_batch, key)
                local_batch, size = {}, 0
    if local_batch:
        yield _compare_local_batch(local_batch, key)


def _compare_local_batch(
    local_batch: dict[tuple[int, int], Occurrences], key: list[str]
) -> pa.RecordBatch:
    positions, hashes = (
        np.concatenate(arrays) for arrays in zip(*local_batch.values(), strict=True)
    )
    doc_idx = np.repeat(
        np.arange(len(local_batch), dtype=np.int32),
        [len(starts) for starts, _ in local_batch.values()],
    )
    row_ids, row_digests = np.array(list(local_batch), np.int64).T
    order = np.argsort(hashes[:, 0])
    is_group_start = np.append(True, np.diff(hashes[order], axis=0).any(axis=1))
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_group_start) - 1
    min_ids, max_ids = (
        ufunc.reduceat(row_ids[doc_idx[order]], np.flatnonzero(is_group_start))
        for ufunc in (np.minimum, np.maximum)
    )
    is_duplicate = min_ids[group_ids] < row_ids[doc_idx]
    # Known duplicates no longer need their hashes, and zeros compress well in the shuffle.
    hashes[is_duplicate] = 0

    positions = positions.astype(np.int32)
    repeat_positions, is_collapsed = _collapse_in_document_repeats(
        positions, group_ids, doc_idx, np.flatnonzero(~is_duplicate)
    )
    columns = [
        *hashes.T,
        row_ids[doc_idx],
        row_digests[doc_idx],
        positions,
        repeat_positions,
        is_duplicate,
        (min_ids < max_ids)[group_ids],
    ]
    return pa.record_batch(
        columns, [*key, *ROW_KEY, "position", "echoes", "later", "shared"]
    ).filter(~is_collapsed)


def _collapse_in_document_repeats(
    positions: np.ndarray,
    group_ids: np.ndarray,
    doc_idx: np.ndarray,
    unresolved_idx: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Pick one unresolved occurrence per group and collapse the others from the same document into it.

    Return each representative's list of collapsed positions, and a mask of the collapsed occurrences.
    """
    representative_by_group = np.empty(len(positions), np.int32)
    representative_by_group[group_ids[unresolved_idx]] = unresolved_idx
    representatives = representative_by_group[group_ids[unresolved_idx]]
    is_repeat = (representatives != unresolved_idx) & (
        doc_idx[representatives] == doc_idx[unresolved_idx]
    )
    collapsed_idx = unresolved_idx[is_repeat]
    representatives = representatives[is_repeat]

    counts = np.bincount(representatives, minlength=len(positions))
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    values = positions[collapsed_idx[np.argsort(representatives)]]
    is_collapsed = np.zeros(len(positions), bool)
    is_collapsed[collapsed_idx] = True
    return (
        pa.ListArray.from_arrays(offsets, values, mask=pa.array(counts == 0)),
        is_collapsed,
    )


def _find_anchors(window: int, cover: np.ndarray, data: bytes) -> Occurrences:
    words = data.split()
    hashes = hash_ngrams(
        hash_words(words if len(words) >= window else []), window - len(cover) + 1
    )
    positions = np.flatnonzero(cover[np.arange(len(hashes)) % len(cover)])
    return positions, hashes.view(np.int64)[positions, None]


def _expand_anchors(
    window: int, period: int, data: bytes, anchors: list[int]
) -> Occurrences:
    """Return the start positions and hashes of the windows that contain any of the ``anchors``."""
    words = data.split()
    starts = np.flatnonzero(
        coverage_mask(np.array(anchors) - period + 1, period, len(words) - window + 1)
    )
    return starts, hash_strings_128(
        [b" ".join(words[start : start + window]) for start in starts.tolist()]
    )


def _remove_windows(window: int, data: bytes, starts: list[int] | None) -> tuple:
    if not starts:
        return len(data.split()), 0, [], data
    words = _WORD_AND_SPACE.findall(data)
    is_removed = coverage_mask(np.array(starts), window, len(words))
    spans = list(
        zip(*(bounds.tolist() for bounds in find_runs(is_removed)), strict=True)
    )
    return (
        len(words),
        int(is_removed.sum()),
        spans,
        b"".join(compress(words, (~is_removed).tolist())),
    )
