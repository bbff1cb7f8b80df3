"""Text quality classification using pooled random-indexing vectors and a small calibrated neural network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.labels import sample_labelled_docs
from tillhouse.llm.network import MLPClassifier, fit_network
from tillhouse.llm.rows import stepwise, text_bytes
from tillhouse.llm.tasks import apply_document_udf
from tillhouse.llm.word_vectors import BUCKETS, learn_word_vectors, pooled


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier over their pooled features. Model size is independent of the corpus."""

    vectors: np.ndarray
    network: MLPClassifier

    def score(self, data: bytes) -> float:
        """Return the probability that a UTF-8 text is high quality, or 0 if it is blank."""
        features = pooled(self.vectors, data)
        return 0.0 if features is None else float(self.network.probability(features))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    buckets: int = BUCKETS,
) -> QualityModel:
    """Train word vectors on all documents and the classifier on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality). With no labels, every text with a token scores 0.5.
    Tokens are hashed into ``buckets`` vectors. More buckets reduce collisions but use more memory per task.
    """
    with stepwise(docs.sparkSession):
        vectors = learn_word_vectors(docs, buckets)
        features = apply_document_udf(
            partial(pooled, vectors), "array<float>", text_bytes()
        ).alias("features")
        examples = (
            sample_labelled_docs(docs, labels, sample_size)
            .select("doc_id", "label", features)
            .toArrow()
        )
    # Sort by label so that taking every nth example gives a stratified calibration set.
    examples = examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(pooled(vectors, b"a")))
    )
    return QualityModel(vectors, fit_network(features, examples["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that a text is high quality, without a shuffle. Null and blank texts score 0."""
    return docs.withColumn(
        "quality", apply_document_udf(model.score, "double", text_bytes())
    )
