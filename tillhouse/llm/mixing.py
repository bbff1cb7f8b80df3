"""Mix sources to target weights using Poisson resampling.

A source upsampled to twice its size has a sampling rate of 2, and one downsampled to half has a
rate of 0.5. Each document's copy count is drawn from a Poisson distribution with that mean.
Sampling is based on a hash of the document, so it needs no coordination and is deterministic
across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    temp_column_name,
    stepwise,
    text_bytes,
    add_duplicate_tiebreaker,
)
from tillhouse.llm.spans import evaluate_once
from tillhouse.operators.lookup import cluster_by_column
from tillhouse.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the text.

    The expected output size is ``epochs`` times the input's UTF-8 bytes. Shares follow ``weights``,
    normalised to sum to one over the sources that have text; unlisted sources are dropped.
    Without weights, a source's weight is its size to the power ``1 / temperature``, which balances
    large and small sources. Null is treated as a regular source. A source whose texts are all null or
    empty is dropped; in other sources such texts are sampled normally. Duplicate rows are sampled
    and shuffled independently.

    Adds the source's sampling ``rate``, the zero-based ``copy`` index, and the ``shuffle_key`` by which
    all rows are ordered.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs finite and not negative"
        )
    source_key = to_json(array("source"))
    with stepwise(docs.sparkSession) as persist_result:
        doc_sizes = materialize(
            select_with_row_key(docs, "source", length(text_bytes()).alias("size"))
        )
        duplicate_counts = persist_result(
            doc_sizes.groupBy(*ROW_KEY).count().filter(col("count") > 1)
        )
        source_sizes = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > 0)
        )
        source_sizes = materialize(
            source_sizes.withColumn("weight", _source_weight(weights, temperature))
        )
        total_size, total_weight = source_sizes.agg(
            F.sum("size"), F.sum("weight")
        ).first()
        rate = (
            col("weight")
            / (total_weight or 1.0)
            * (epochs * (total_size or 0))
            / col("size")
        )
        rates = persist_result(
            source_sizes.select(source_key.alias("source_key"), rate.alias("rate"))
        )

    tiebreaker_col = temp_column_name()
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text", tiebreaker_col), 12)
        + 0.5
    ) / 2**52
    copies = array_repeat(lit(True), poisson_quantile(col("rate"), uniform))
    replicated = (
        join_results(
            add_duplicate_tiebreaker(docs, duplicate_counts, tiebreaker_col),
            rates,
            {"source_key": source_key},
        )
        .filter(col("rate") > 0)
        .withColumn("copy", explode(transform(copies, lambda _, index: index)))
        .withColumn(
            "shuffle_key", xxhash64(lit(seed), "copy", "doc_id", "text", tiebreaker_col)
        )
        .drop(tiebreaker_col)
    )
    return cluster_by_column(replicated, "shuffle_key")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least ``probability``. The mean must be positive.

    Probability masses are computed in log space to avoid underflow for large means. The sum is
    truncated once the remaining tail is below double-precision resolution.
    """
    max_count = ceil(mean + 9 * sqrt(mean) + 12).cast("int")

    def build_state(count: Column, cdf: Column, log_mass: Column) -> Column:
        return struct(
            count.alias("drawn"), cdf.alias("below"), log_mass.alias("log_mass")
        )

    def invert_cdf(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            cdf = acc.below + exp(acc.log_mass)
            next_state = build_state(count, cdf, acc.log_mass + log(mean / count))
            return when(cdf < target, next_state).otherwise(acc)

        return aggregate(
            sequence(lit(1), max_count), build_state(lit(0), lit(0.0), -mean), step
        ).drawn

    return evaluate_once(probability, invert_cdf)


def _source_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("size", 1 / temperature)
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    sources = lit(list(source_weights)).cast("array<string>")
    values = lit(list(source_weights.values())).cast("array<double>")
    mapped_weight = coalesce(
        try_element_at(map_from_arrays(sources, values), "source"), lit(0.0)
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )
