"""All-pairs comparison within groups, split into tasks of bounded size.

Each group is partitioned into blocks, and each pair of blocks forms a tile for one task. A tile emits
a spanning forest instead of all its edges, so its output is no larger than its input.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from tillhouse.scratch import materialize

TILE_KEY = ["low_block", "high_block"]


def replicate_to_tiles(
    df: DataFrame, group_col: str, member_col: str, block_rows: int
) -> DataFrame:
    """Hash each row to a ``block`` of about ``block_rows`` rows and replicate it to each ``TILE_KEY`` of that block.

    Single-row groups have no pairs to compare and are dropped.
    """
    if block_rows < 1:
        raise ValueError(f"A block needs at least one row, not {block_rows}")
    sizes = df.groupBy(group_col).count().filter(col("count") > 1)
    block_counts = materialize(
        sizes.select(
            group_col, ceil(col("count") / block_rows).cast("int").alias("blocks")
        )
    )
    assignments = df.join(block_counts, group_col).withColumn(
        "block", pmod(F.hash(member_col), "blocks")
    )
    replicated = assignments.withColumn(
        "other_block", explode(sequence(lit(0), col("blocks") - 1))
    )
    block_pair = (least("block", "other_block"), greatest("block", "other_block"))
    return replicated.withColumns(dict(zip(TILE_KEY, block_pair, strict=True))).drop(
        "blocks", "other_block"
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component, given edges ``left``-``right``."""
    roots = np.arange(num_rows, dtype=np.int32)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
