"""Helpers for keying documents, selecting narrow projections and joining results back.

Document ids may be null or duplicated, so the row key combines the id with a digest of the text.
Unlike a generated id, this key is deterministic across task retries.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.frames import alias_columns
from tillhouse.scratch import materialize, scratch_scope

ROW_KEY = ["row_id", "row_digest"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that deletes each step's shuffle files as soon as its result is materialized.

    Peak disk usage is then that of the largest step instead of the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_key_columns() -> dict[str, Column]:
    """Return the ``ROW_KEY`` column expressions by name. Neither is ever null."""
    doc_id = col("doc_id").cast("long")
    return dict(
        zip(ROW_KEY, (coalesce(doc_id, lit(0)), xxhash64("text", doc_id)), strict=True)
    )


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``ROW_KEY`` followed by ``columns``."""
    return docs.select(*alias_columns(row_key_columns()), *columns)


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, never null."""
    return text_or_empty().cast("binary")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"spare_{uuid.uuid4().hex}"


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str] = tuple(ROW_KEY),
    order_by: Column | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Duplicates are dropped map-side before the shuffle."""
    rank_col = temp_column_name()
    window = Window.partitionBy(*key_cols).orderBy(
        key_cols[-1] if order_by is None else order_by
    )
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have at most one row per join key, onto ``df``.

    ``results`` should be materialized so that Spark knows whether it is small enough to broadcast,
    and can split a hot key if it is not.
    """
    join_keys = join_keys or row_key_columns()
    temp_names = {name: temp_column_name() for name in join_keys}
    result_cols = [name for name in results.columns if name not in join_keys]
    df = df.withColumns(
        {temp_names[name]: column for name, column in join_keys.items()}
    ).drop(*result_cols)
    return df.join(
        results.withColumnsRenamed(temp_names), list(temp_names.values()), "left"
    ).drop(*temp_names.values())


def select_one_per_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each ``ROW_KEY`` in ``keys``, breaking ties by a hash of the non-text columns."""
    temp_names = {name: temp_column_name() for name in ROW_KEY}
    key_cols = list(temp_names.values())
    keyed_docs = docs.withColumns(
        {temp_names[name]: column for name, column in row_key_columns().items()}
    )
    keys = keys.select(*ROW_KEY).withColumnsRenamed(temp_names)
    return (
        deduplicate_by_key(keyed_docs, key_cols, xxhash64(_non_text_columns_json(docs)))
        .join(keys, key_cols, "left_semi")
        .drop(*key_cols)
    )


def exclude_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``ROW_KEY`` is in ``keys``, which should be materialized (see ``join_results``)."""
    return _filter_by_key(docs, keys, "left_anti")


def add_duplicate_tiebreaker(
    docs: DataFrame, duplicate_keys: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, a hash that distinguishes rows sharing a key in ``duplicate_keys``; null for other rows.

    Identical rows are numbered within each partition, offset by their count in earlier partitions. This avoids
    sending them all to one task and produces the same set of hashes regardless of partitioning.
    """
    temp_names = [f"column_{index}" for index in range(len(docs.columns))]
    duplicates = _filter_by_key(docs, duplicate_keys, "left_semi")
    duplicates = duplicates.select(
        "*", xxhash64("text", _non_text_columns_json(duplicates)), spark_partition_id()
    )
    duplicates = materialize(duplicates.toDF(*temp_names, "content", "part"))

    running_count = F.sum("count").over(Window.partitionBy("content").orderBy("part"))
    partition_counts = (
        duplicates.groupBy("content", "part")
        .count()
        .withColumn("so_far", running_count)
    )
    duplicate_index = col("so_far") - row_number().over(
        Window.partitionBy("content", "part").orderBy("part")
    )
    with_tiebreaker = duplicates.join(partition_counts, ["content", "part"]).select(
        *temp_names, xxhash64("content", duplicate_index)
    )
    return (
        exclude_by_row_key(docs, duplicate_keys)
        .withColumn(output_col, lit(None).cast("long"))
        .union(with_tiebreaker)
    )


def _non_text_columns_json(docs: DataFrame) -> Column:
    """Encode all columns except ``text`` as JSON so that they can be hashed regardless of type."""
    escaped_names = [name.replace("`", "``") for name in docs.columns if name != "text"]
    return to_json(struct(*[f"`{name}`" for name in escaped_names]))


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    temp_names = {name: temp_column_name() for name in ROW_KEY}
    join_condition = [
        column == col(temp_names[name]) for name, column in row_key_columns().items()
    ]
    return docs.join(
        keys.select(*ROW_KEY).withColumnsRenamed(temp_names), join_condition, how
    )
