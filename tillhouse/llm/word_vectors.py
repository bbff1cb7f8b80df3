"""Word vectors learned by random indexing and pooled into one vector per document.

Based on Sahlgren, "An introduction to random indexing" (2005). Every token has a fixed, sparse, random
*index vector*, and its *context vector* is the sum of the index vectors of its neighbours over the
whole corpus. Tokens are hashed into a fixed number of buckets, so the table of sums has the same
size for any corpus. The sums are integers, so they do not depend on how the corpus is partitioned.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.rows import text_bytes
from tillhouse.llm.sequences import hash_words

# Number of (+1, -1) entry pairs placed at random dimensions of each index vector.
SIGNED_PAIRS = 2
# Default number of hash buckets. Tokens in the same bucket share a vector.
BUCKETS = 2**15

# Tokenise runs of symbols as well as words, and preserve case: both are strong quality signals.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_TOKEN_BATCH_SIZE = 8192


def learn_word_vectors(
    docs: DataFrame,
    num_buckets: int = BUCKETS,
    dimensions: int = 64,
    reach: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Learn a unit vector for each token bucket, using a context window of ``reach`` tokens on each side.

    The component common to all contexts is removed. Each token's own index vector is added so that
    out-of-vocabulary tokens also have a vector.
    """
    places = np.random.default_rng(seed).integers(
        dimensions, size=(2 * SIGNED_PAIRS, num_buckets)
    )
    names = [f"d{dimension}" for dimension in range(dimensions)]
    schema = ", ".join(f"{name} long" for name in ("bucket", *names))
    partial_sums = docs.select(text_bytes()).mapInArrow(
        partial(_sum_contexts, places, names, reach), schema
    )
    bucket_ids, *sums = partial_sums.groupBy("bucket").sum(*names).toArrow().columns

    vectors = np.zeros((num_buckets, dimensions))
    for i, dimension_by_bucket in enumerate(places):
        vectors[np.arange(num_buckets), dimension_by_bucket] += (-1) ** i
    contexts = np.column_stack([column.to_numpy() for column in sums]).astype(float)
    mean_direction = _l2_normalise(contexts.sum(axis=0))
    vectors = _l2_normalise(vectors)
    vectors[bucket_ids.to_numpy()] += _l2_normalise(
        contexts - np.outer(contexts @ mean_direction, mean_direction)
    )
    return _l2_normalise(vectors).astype(np.float32)


def pooled(vectors: np.ndarray, data: bytes) -> np.ndarray | None:
    """Pool a text's word vectors into mean, standard deviation, adjacent-token similarity and length features.

    Cosine similarity is pooled both as a mean and through a high power that isolates near repeats.
    Returns ``None`` if the text has no tokens.
    """
    tokens = _hash_to_buckets(data, len(vectors))
    if not len(tokens):
        return None
    total = np.zeros(vectors.shape[1])
    sum_squares = np.zeros(vectors.shape[1])
    cosines = []
    for offset in range(0, len(tokens), _TOKEN_BATCH_SIZE):
        batch_with_next = vectors[tokens[offset : offset + _TOKEN_BATCH_SIZE + 1]]
        batch = batch_with_next[:_TOKEN_BATCH_SIZE]
        total += batch.sum(axis=0)
        sum_squares += np.einsum("ij,ij->j", batch, batch)
        cosines.append(np.einsum("ij,ij->i", batch_with_next[1:], batch_with_next[:-1]))
    mean = total / len(tokens)
    cosines = np.concatenate(cosines)
    std = np.sqrt(np.maximum(sum_squares / len(tokens) - mean**2, 0))
    similarity = cosines.sum() / len(tokens), np.sqrt(
        (np.abs(cosines) ** 8).sum() / len(tokens)
    )
    return np.concatenate([mean, std, similarity, [len(tokens) ** -0.5]]).astype(
        np.float32
    )


def _hash_to_buckets(data: bytes, num_buckets: int) -> np.ndarray:
    return (hash_words(_TOKEN_PATTERN.findall(data)) % np.uint64(num_buckets)).astype(
        np.int64
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _sum_contexts(
    places: np.ndarray, names: list[str], reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial context sums for the buckets that occur in one partition."""
    sums = np.zeros((places.shape[1], len(names)), np.int64)
    for batch in batches:
        for data in batch.column(0):
            tokens = _hash_to_buckets(data.as_py(), len(sums))
            left = np.concatenate(
                [tokens[:-distance] for distance in range(1, reach + 1)]
            )
            right = np.concatenate(
                [tokens[distance:] for distance in range(1, reach + 1)]
            )
            row_offsets = np.append(left, right) * len(names)
            neighbours = np.append(right, left)
            for i, dimension_by_bucket in enumerate(places):
                np.add.at(
                    sums.reshape(-1),
                    row_offsets + dimension_by_bucket[neighbours],
                    (-1) ** i,
                )
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [pa.array(col) for col in (nonzero_buckets, *sums[nonzero_buckets].T)],
        ["bucket", *names],
    )
