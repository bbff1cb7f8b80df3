"""Jobs that run one operator over a full source table and report per-row results.

Reports summarise texts and lists as counts and digests, which are small enough to store and
compare between runs. Call the operators directly to get the texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    format_string,
    inline_outer,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.embeddings import near_duplicate_vectors
from tillhouse.llm.labels import in_fold
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.personal_data import DETECTORS, TERM_KIND, sanitise
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.repeated_bytes import remove_repeated_bytes
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.rows import text_bytes
from tillhouse.llm.simhash import near_duplicates
from tillhouse.llm.tokens import count_tokens, load_encoding
from tillhouse.llm.toxicity import learn_lexicon, score_toxicity
from tillhouse.sources.raw import open_table

# Label name -> (fold held out from training, number of folds).
HELD_OUT_FOLDS = {"toxic": (0, 5), "quality": (1, 3)}


def select_training_labels(labels: DataFrame, name: str) -> DataFrame:
    """Select ``doc_id`` and column ``name`` as ``label``, excluding the held-out fold."""
    return labels.filter(~in_fold(*HELD_OUT_FOLDS[name])).select(
        "doc_id", col(name).alias("label")
    )


def toxicity_scores(
    spark: SparkSession, source: str, sample_size: int = 30_000
) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from at most ``sample_size`` labelled documents."""
    docs = open_table(spark, source, "documents")
    labels = open_table(spark, source, "labels")
    lexicon = learn_lexicon(
        docs, select_training_labels(labels, "toxic"), sample_size=sample_size
    )
    return _select_predictions(score_toxicity(docs, lexicon), "toxicity", "toxic")


def quality_scores(
    spark: SparkSession, source: str, sample_size: int = 20_000
) -> DataFrame:
    """Score every document for quality, using a classifier trained on at most ``sample_size`` labelled documents."""
    docs = open_table(spark, source, "documents")
    labels = open_table(spark, source, "labels")
    model = train_quality_model(
        docs, select_training_labels(labels, "quality"), sample_size
    )
    return _select_predictions(score_quality(docs, model), "quality", "quality")


def embedding_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity of at least ``threshold``."""
    clusters = near_duplicate_vectors(
        open_table(spark, source, "embeddings"), threshold
    )
    return clusters.select(
        "vec_id", "n_links", col("component_id").cast("long"), "kept"
    )


def simhash_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Cluster documents, linking pairs whose SimHash fingerprints are within Hamming distance ``max_bits``."""
    clusters = near_duplicates(
        open_table(spark, source, "documents"), shingle_words, max_bits
    )
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id", "kept")


def repeated_byte_removal(
    spark: SparkSession, source: str, min_bytes: int = 400
) -> DataFrame:
    """Report per-document results of removing all repeated substrings of at least ``min_bytes`` bytes."""
    docs = remove_repeated_bytes(open_table(spark, source, "documents"), min_bytes)
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return docs.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(
    spark: SparkSession, source: str, window: int = 13
) -> DataFrame:
    """Report per-document results of removing ``window``-word passages that appear in earlier documents."""
    docs = remove_repeated_passages(
        open_table(spark, source, "documents"), window, period=(window + 1) // 2
    )
    normalised_text = trim(regexp_replace("kept_text", r"\s\s++|[\t-\r]", " "))
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, source: str, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    docs = open_table(spark, source, "documents")
    benchmark = open_table(spark, source, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window, min_percent).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(
    spark: SparkSession, source: str, max_disclosure: float = 0.9
) -> DataFrame:
    """Report the spans of PII entities and re-identifying terms in each document."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("pii_spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return sanitise(
        open_table(spark, source, "documents"), max_disclosure=max_disclosure
    ).select(
        "doc_id",
        *map(count_spans, DETECTORS),
        sha2(
            format_spans(F.filter("pii_spans", lambda span: span.kind != TERM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
        count_spans(TERM_KIND),
    )


def token_counts(
    spark: SparkSession, source: str, rank_file: str | None = None, rule: str = "middle"
) -> DataFrame:
    """Count the tokens in each line of each document. A document without text gets one row of zeros."""
    docs = count_tokens(
        open_table(spark, source, "documents"), load_encoding(rank_file), rule=rule
    )
    lines = docs.select(
        "doc_id",
        col("n_tokens").alias("document_tokens"),
        inline_outer("section_tokens"),
    )
    return lines.withColumnRenamed("name", "section").fillna(
        0, ["start", "end", "n_tokens", "n_crossing"]
    )


def source_mix(
    spark: SparkSession,
    source: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the documents in training order, with sources rebalanced by ``temperature`` sampling."""
    return mix_sources(
        open_table(spark, source, "documents"),
        temperature=temperature,
        epochs=epochs,
        seed=seed,
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _select_predictions(
    scored_docs: DataFrame, score_col: str, label: str
) -> DataFrame:
    held_out = in_fold(*HELD_OUT_FOLDS[label]).alias("held_out")
    predicted = (col(score_col) >= 0.5).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out, col(score_col).alias("score"), predicted
    )
