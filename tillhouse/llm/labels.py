"""Training samples and holdout folds for document classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from tillhouse.llm.rows import text_or_empty


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of its id. Null ids belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels, ids with conflicting labels and
    blank texts give no training signal and are excluded. Ids are deduplicated, keeping ``max(text)``.
    """
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    consistent_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .filter(col("text").rlike(r"\S"))
        .join(broadcast(sampled_labels), "doc_id")
    )
    return sampled_docs.groupBy("doc_id").agg(
        F.max(text_or_empty()).alias("text"), F.max("label").cast("int").alias("label")
    )
