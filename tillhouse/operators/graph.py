"""Connected components by iterative graph contraction.

Each iteration merges every node into the node of lowest random rank within two hops (Łącki,
Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018). One iteration
collapses a star of any size and shrinks a path to a third of its length, so the iteration count is
logarithmic in the length of the longest path. Each iteration processes only the remaining edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` (smallest node) and component ``size``."""
    edges = materialize(_symmetrise_edges(edges.toDF("node", "other")))
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1]))

    roots = merges.pop()
    for merge_targets in reversed(merges):
        resolved = skew_join(merge_targets, roots.toDF("target", "root"), "target")
        roots = materialize(
            resolved.select("node", coalesce("root", "target").alias("target"))
        )
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(roots, components, "target").drop("target")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(
        inline(array(struct("node", "other"), reversed_edge))
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``target``, the lowest-ranked node within two hops."""

    def select_min_rank(df: DataFrame, *candidate_cols: str) -> DataFrame:
        candidates = df.select("node", explode(array(*candidate_cols)).alias("target"))
        return candidates.groupBy("node").agg(
            min_by("target", xxhash64(lit(seed), "target")).alias("target")
        )

    one_hop_targets = select_min_rank(edges, "node", "other").withColumnRenamed(
        "node", "other"
    )
    return select_min_rank(
        skew_join(edges, one_hop_targets, "other", "inner"), "target"
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their merge targets and drop self-loops."""
    forward_edges = edges.filter(col("node") < col("other"))
    remapped = skew_join(forward_edges, merge_targets, "node", "inner")
    remapped = skew_join(
        remapped,
        merge_targets.toDF("other", "other_target"),
        "other",
        "inner",
        left_keys=forward_edges,
    )
    contracted = remapped.select("target", "other_target").filter(
        col("target") != col("other_target")
    )
    return _symmetrise_edges(contracted.toDF("node", "other"))
