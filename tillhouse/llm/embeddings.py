"""Near-duplicate embedding detection with int8 candidate generation and double-precision verification.

A unit vector ``x`` is quantised to ``x' = scale * codes``, with error ``e`` equal to the norm of ``x - x'``.
By the Cauchy-Schwarz inequality, cosine similarity differs from the quantised dot product by at
most ``e1 + e2 + e1 * e2``. Tiles of codes are multiplied first, and full vectors are fetched only for
pairs whose upper bound reaches the threshold, so there are no false negatives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    forall,
    greatest,
    lit,
    rint,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.rows import join_results, stepwise
from tillhouse.llm.spans import evaluate_once
from tillhouse.llm.tasks import to_matrix
from tillhouse.llm.tiles import TILE_KEY, replicate_to_tiles, find_component_roots
from tillhouse.operators.graph import connected_components
from tillhouse.scratch import materialize

MAX_QUANTISED_VALUE = 127
# Exceeds the rounding error of the few single-precision operations that follow the exact integer product.
ROUNDING_TOLERANCE = 1e-5

_GROUP_TILE_KEY = ["group", *TILE_KEY]
_CANDIDATES_SCHEMA = "group string, low_block int, high_block int, node string, slot long, partners binary"


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = 2048
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest
    ``vec_id`` in the connected component; and ``kept``, whether that is the row's own id. Rows with a
    null label, or a vector that is null, empty, zero or has a null or non-finite element, are never
    linked. Neither are vectors of different dimensions. Duplicate rows are linked to one another,
    and ``component_id`` is null only if every id in the component is null.

    Vectors are deduplicated before comparison, and each task holds two blocks of about ``block_rows``
    vectors regardless of label size. Cost is quadratic in the distinct vectors per label, so labels
    should be clusters whose number grows with the table.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {threshold}")
    vector = col("embedding").cast("array<double>")
    node_key = when(
        col("label").isNotNull() & _is_finite_nonzero(vector),
        _digest(col("label"), vector),
    )
    group_key = _digest(col("label"), size(vector))

    with stepwise(vectors.sparkSession) as persist_result:
        valid_vectors = vectors.select(
            node_key.alias("node"), group_key.alias("group"), "embedding", "vec_id"
        ).dropna(subset="node")
        grouped = valid_vectors.groupBy("node", "group", "embedding")
        nodes = materialize(
            grouped.agg(count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
        )
        edges = materialize(_find_similarity_edges(nodes, threshold, block_rows))

        degrees = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
        components = connected_components(
            edges.select("node", "root").filter(col("node") != col("root"))
        )
        members = materialize(
            nodes.join(degrees, "node", "left")
            .join(components, "node", "left")
            .select(
                "node",
                "vec_id",
                coalesce("component", "node").alias("component"),
                (col("copies") - 1 + coalesce("linked_rows", lit(0))).alias("n_links"),
            )
        )
        component_ids = materialize(
            members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
        )
        results = persist_result(
            members.join(component_ids, "component").select(
                "node", "n_links", "component_id"
            )
        )

    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "vec_id"),
    }
    annotated = join_results(vectors, results, {"node": node_key}).withColumns(
        singleton_defaults
    )
    return annotated.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def quantise_embeddings(vectors: DataFrame) -> DataFrame:
    """Replace ``embedding`` with its unit vector's int8 ``codes``, ``scale`` and quantisation ``error``."""
    vector = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    scaled = evaluate_once(
        max_abs,
        lambda divisor: transform(vector, lambda x: x / divisor * MAX_QUANTISED_VALUE),
    )
    return (
        vectors.withColumn("embedding", scaled)
        .withColumn("codes", transform("embedding", lambda x: rint(x).cast("tinyint")))
        .withColumn("scale", 1 / _l2_norm(col("embedding")))
        .withColumn(
            "error",
            col("scale")
            * _l2_norm(zip_with("embedding", "codes", lambda x, code: x - code)),
        )
        .drop("embedding")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _digest(*values: Column) -> Column:
    return concat_ws("-", *[F.hex(xxhash64(lit(seed), *values)) for seed in (1, 2)])


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _find_similarity_edges(
    nodes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked node's component ``root`` and ``linked_rows`` count within each tile."""

    def apply_per_tile(
        df: DataFrame, func: Callable[[float, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def apply(tile: pa.Table) -> pa.Table:
            return func(threshold, tile)

        return df.groupBy(*_GROUP_TILE_KEY).applyInArrow(apply, schema)

    quantised = materialize(
        quantise_embeddings(nodes.select("group", "node", "embedding"))
    )
    candidates = materialize(
        apply_per_tile(
            replicate_to_tiles(quantised, "group", "node", block_rows),
            _find_candidates,
            _CANDIDATES_SCHEMA,
        )
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "embedding", "copies"), "node"
    )
    return apply_per_tile(
        candidate_vectors,
        _verify_candidates,
        "node string, root string, linked_rows long",
    )


def _find_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the tile's candidates, each with its index (``slot``) and a bitmap of later indices to verify."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks = tile["block"].to_numpy()
    codes = to_matrix(tile["codes"])
    low, high = (
        np.flatnonzero(blocks == tile[block_col][0].as_py()) for block_col in TILE_KEY
    )
    # Float matrix multiplication is much faster than integer, and exact while the sums fit in the mantissa.
    codes = codes.astype(
        np.float32 if codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24 else np.float64
    )
    scales, errors = (
        tile[name].to_numpy().astype(np.float32) for name in ("scale", "error")
    )

    upper_bounds = codes[low] @ codes[high].T
    upper_bounds *= scales[low, None]
    upper_bounds *= scales[high]
    upper_bounds += np.outer(1 + errors[low], 1 + errors[high]) - 1
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    is_candidate[: len(low), len(tile) - len(high) :] = (
        upper_bounds >= threshold - ROUNDING_TOLERANCE
    ) & (low[:, None] < high)

    slots = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    bitmaps = pa.array(
        [row.tobytes() for row in np.packbits(is_candidate[slots], axis=1)], pa.binary()
    )
    candidates = tile.select([*_GROUP_TILE_KEY, "node"]).take(slots)
    return candidates.append_column("slot", pa.array(slots)).append_column(
        "partners", bitmaps
    )


def _verify_candidates(threshold: float, suspects: pa.Table) -> pa.Table:
    """Verify candidate pairs using double-precision cosine similarity."""
    suspects = suspects.sort_by("slot")
    slots = suspects["slot"].to_numpy()
    row_counts = suspects["copies"].to_numpy()
    vectors = to_matrix(suspects["embedding"]).astype(np.float64)
    # Scale by a power of two to keep the squares from overflowing without losing precision.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)

    linked_rows = np.zeros(len(slots), np.int64)
    adjacency = []
    for row, bitmap in enumerate(suspects["partners"].to_pylist()):
        candidates = np.searchsorted(
            slots, np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        )
        similarities = np.einsum(
            "ij,j->i", vectors[candidates], vectors[row]
        ) / np.sqrt(squared_norms[candidates] * squared_norms[row])
        neighbours = candidates[similarities >= threshold]
        linked_rows[row] += row_counts[neighbours].sum()
        linked_rows[neighbours] += row_counts[row]
        adjacency.append(neighbours.astype(np.int32))

    edge_sources = np.repeat(
        np.arange(len(slots), dtype=np.int32),
        [len(neighbours) for neighbours in adjacency],
    )
    roots = find_component_roots(edge_sources, np.concatenate(adjacency), len(slots))
    edges = pa.table(
        {
            "node": suspects["node"],
            "root": suspects["node"].take(roots),
            "linked_rows": linked_rows,
        }
    )
    return edges.filter(linked_rows > 0)
