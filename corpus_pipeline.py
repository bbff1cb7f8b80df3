"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the previous stage's output, and the raw table directory, which
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns,
regardless of column names. Every stage accepts an empty table and nulls in any column.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.personal_data import sanitise
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.reports import select_training_labels
from tillhouse.llm.rows import temp_column_name, stepwise
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.raw import open_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_input_columns(stage: Stage) -> Stage:
    """Temporarily rename extra columns to avoid collisions within a stage, and return only the input columns."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in ("doc_id", "text", "n_chars") else temp_column_name()
            for name in docs.columns
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return run_stage


@_preserve_input_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    model = train_quality_model(
        docs, select_training_labels(open_table(spark, sf_dir, "labels"), "quality")
    )
    return score_quality(docs, model).filter(col("quality") >= 0.5)


@_preserve_input_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


@_preserve_input_columns
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, open_table(spark, sf_dir, "benchmark"))


@_preserve_input_columns
def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and identifying terms, and recompute ``n_chars`` for modified documents."""
    updates = {"text": col("sanitised_text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(
            size("pii_spans") > 0, length("sanitised_text")
        ).otherwise(col("n_chars"))
    return sanitise(docs).withColumns(updates)


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources and shuffle rows into training order; sets ``rate``, ``copy`` and ``shuffle_key``."""
    return mix_sources(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("mixing", mix_and_shuffle),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix.

    Intermediate results are stored as Parquet in the cluster's shared directory; each is deleted once the next is written.
    """
    *filter_stages, (_, final_stage) = STAGES
    return final_stage(spark, _run_stages(spark, filter_stages, sf_dir), sf_dir)


def _run_stages(
    spark: SparkSession, stages: list[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    if not stages:
        return open_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with stepwise(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, upstream_stages, sf_dir), sf_dir)
        )
