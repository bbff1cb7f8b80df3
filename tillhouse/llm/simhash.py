"""Near-duplicate document detection using SimHash and pivot distance tables.

By the triangle inequality, two fingerprints within ``d`` bits have Hamming distances to any *pivot*
that differ by at most ``d``. Each fingerprint gets a vector of distances to many pivots. Pairs whose
vectors differ by more in any coordinate are pruned, and only the remaining candidates are compared bitwise.

Pivot distances also provide the blocking keys. Besides the random pivots there is one for each pair
of adjacent bits; the distance to it, minus the distance to zero, depends only on those two bits.
These coordinates are split into ``d + k`` families. Since ``d`` differing bits affect at most ``d`` families,
every near-duplicate pair matches exactly in some ``k`` and shares the *cell* (bucket) keyed by their values.
Any ``k`` finds the same pairs. It grows with the corpus size to keep random collisions rare.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    select_one_per_row_key,
    stepwise,
    text_bytes,
)
from tillhouse.llm.tasks import to_matrix, apply_document_udf, rebatch_by_group
from tillhouse.llm.tiles import TILE_KEY, replicate_to_tiles, find_component_roots
from tillhouse.operators.graph import connected_components
from tillhouse.scratch import materialize

SHINGLE_SEED = 42
RANDOM_PIVOTS = tuple(xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(32))
CELL_PIVOTS = tuple(0b11 << shift for shift in range(0, 64, 2))

# Small tiles are searched together in batches of about this many rows.
_SEARCH_BATCH_ROWS = 8192
# Probability that two unrelated fingerprints have the same popcount over a cell pivot's two bits.
_RANDOM_COLLISION_PROBABILITY = 3 / 8
# Assumed cost of shuffling a fingerprint to a cell, measured in comparisons within the cell.
_COMPARISONS_PER_SHUFFLE = 100


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, block_rows: int = 512
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_bits`` Hamming distance.

    Adds ``fingerprint`` (a signed 64-bit integer), ``component_id`` (the smallest id in the group) and
    ``kept`` (true for rows with that id; if several texts share the id, for only one text). Texts
    without words have fingerprint zero and are matched like any other. Null ids sort last.

    Fingerprints are deduplicated before the search, and each task compares two blocks of about
    ``block_rows`` rows regardless of skew in cell sizes.
    """
    return join_results(
        docs, _find_duplicate_groups(docs, shingle_words, max_bits, block_rows)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, block_rows: int = 512
) -> DataFrame:
    """Return exactly one ``kept`` row per ``near_duplicates`` group, with its columns, even if rows repeat."""
    return select_one_per_row_key(
        docs,
        _find_duplicate_groups(docs, shingle_words, max_bits, block_rows).filter(
            "kept"
        ),
    )


def fingerprint(shingle_words: int, data: bytes) -> int:
    """Compute a text's SimHash as the bitwise majority of its XXH64 shingle hashes. A short text is one shingle."""
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def choose_families_per_cell(num_fingerprints: int, max_bits: int) -> int:
    """Choose the number of families per cell key. More families give smaller cells but more replication."""

    def estimate_cost(k: int) -> float:
        num_families = max_bits + k
        collisions = num_fingerprints * _RANDOM_COLLISION_PROBABILITY ** (
            len(CELL_PIVOTS) * k / num_families
        )
        return math.comb(num_families, k) * (_COMPARISONS_PER_SHUFFLE + collisions)

    return min(range(2, len(CELL_PIVOTS) - max_bits + 1), key=estimate_cost)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_bits: int, block_rows: int, families_per_cell: int
) -> DataFrame:
    """Return edges over distinct fingerprints that give the same components as all pairs within ``max_bits``."""
    coordinates = [
        _hamming_distance(pivot) - _hamming_distance(0) for pivot in CELL_PIVOTS
    ]
    num_families = max_bits + families_per_cell
    families = {
        f"family_{i}": xxhash64(lit(i), *coordinates[i::num_families])
        for i in range(num_families)
    }
    cells = array(
        *[
            xxhash64(*family_cols)
            for family_cols in combinations(families, families_per_cell)
        ]
    )
    cell_assignments = fingerprints.withColumns(families).select(
        "fingerprint", explode(cells).alias("cell")
    )
    return (
        replicate_to_tiles(cell_assignments, "cell", "fingerprint", block_rows)
        .select(xxhash64("cell", *TILE_KEY).alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .withColumn(
            "distances",
            array(*map(_hamming_distance, RANDOM_PIVOTS)).cast("array<tinyint>"),
        )
        .mapInArrow(partial(_search_tiles, max_bits), "fingerprint long, root long")
    )


def _hamming_distance(pivot: int) -> Column:
    signed_pivot = pivot - 2**64 if pivot >= 2**63 else pivot
    return expr(f"bit_count(fingerprint ^ {signed_pivot}L)")


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, block_rows: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle_words}")
    if not 0 <= max_bits <= len(CELL_PIVOTS) - 2:
        raise ValueError(
            f"The distance must lie between 0 and {len(CELL_PIVOTS) - 2} bits, not at {max_bits}"
        )
    simhash = apply_document_udf(
        partial(fingerprint, shingle_words), "long", text_bytes()
    )
    with stepwise(docs.sparkSession) as keep_result:
        rows = materialize(
            select_with_row_key(docs, "doc_id", simhash.alias("fingerprint")).distinct()
        )
        families_per_cell = choose_families_per_cell(rows.count(), max_bits)
        edges = find_fingerprint_edges(
            rows.select("fingerprint").distinct(),
            max_bits,
            block_rows,
            families_per_cell,
        )
        components = materialize(
            connected_components(edges).select(
                col("node").alias("fingerprint"), "component"
            )
        )
        members = rows.join(components, "fingerprint", "left")
        members = materialize(
            members.withColumn("component", coalesce("component", "fingerprint"))
        )
        sort_key = struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", "row_digest"
        )
        representatives = materialize(
            members.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        result_cols = col("leader.doc_id").alias("component_id"), (
            sort_key == col("leader")
        ).alias("kept")
        return keep_result(
            members.join(representatives, "component").select(
                *ROW_KEY, "fingerprint", *result_cols
            )
        )


def _search_tiles(
    max_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find matches in each tile by sorting on the first pivot distance and scanning rows within ``max_bits`` of it."""
    for batch in rebatch_by_group(batches, "tile", _SEARCH_BATCH_ROWS):
        tiles = batch["tile"].to_numpy()
        dists = to_matrix(batch["distances"])
        order = np.lexsort((dists[:, 0], tiles))
        tiles = tiles[order]
        dists = dists[order]
        fingerprints = batch["fingerprint"].to_numpy()[order]
        edges, rows = [], np.arange(len(order))
        for offset in count(1):
            rows = rows[rows + offset < len(order)]
            rows = rows[
                (tiles[rows] == tiles[rows + offset])
                & (dists[rows + offset, 0] - dists[rows, 0] <= max_bits)
            ]
            candidates = rows[
                np.abs(dists[rows] - dists[rows + offset]).max(axis=1) <= max_bits
            ]
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            matches = candidates[np.bitwise_count(differing_bits) <= max_bits]
            edges.append((matches, matches + offset))
            if not len(rows):
                break
        roots = fingerprints[
            find_component_roots(*np.concatenate(edges, axis=1), len(order))
        ]
        yield pa.record_batch({"fingerprint": fingerprints, "root": roots}).filter(
            fingerprints != roots
        )
