"""Test the quality classifier's word vectors, neural network and calibration."""

import random

import numpy as np
import pytest

from tests.llm.corpora import make_df, random_text
from tillhouse.llm.labels import sample_labelled_docs
from tillhouse.llm.network import fit_temperature, fit_network
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.word_vectors import learn_word_vectors, pooled

LABELS_SCHEMA = "doc_id long, label int"


def test_similar_contexts_produce_similar_vectors_regardless_of_partitioning(spark):
    texts = [f"my hungry {pet} eats fish" for pet in ("cat", "dog")] + [
        "prices of copper fell sharply"
    ] * 2
    docs = make_df(spark, enumerate([*texts, random_text(random.Random(0), 500), None]))
    vectors = learn_word_vectors(docs)
    cat, dog, copper = (
        pooled(vectors, word)[:64] for word in (b"cat", b"dog", b"copper")
    )
    assert cat @ dog > 0.4 > cat @ copper
    assert np.array_equal(vectors, learn_word_vectors(docs.coalesce(1)))


def test_more_buckets_reduce_hash_collisions(spark):
    words = [f"word{number}" for number in range(1000)]
    docs = make_df(spark, [(1, " ".join(words))])
    labels = make_df(spark, [], LABELS_SCHEMA)

    def count_distinct_vectors(**options):
        vectors = train_quality_model(docs, labels, **options).vectors
        return len({pooled(vectors, word.encode()).tobytes() for word in words})

    assert count_distinct_vectors() < count_distinct_vectors(buckets=2**18)


def test_pooling_does_not_truncate_long_texts():
    vectors = np.random.default_rng(0).normal(size=(1000, 8)).astype(np.float32)
    first, last = (pooled(vectors, word)[:8] for word in (b"first", b"last"))
    features = pooled(vectors, b"first " * 30_000 + b"last " * 10_000)
    assert features[:8] == pytest.approx(0.75 * first + 0.25 * last, abs=1e-3)
    assert features[8:16] == pytest.approx(
        np.sqrt(0.75 * 0.25) * abs(first - last), abs=1e-2
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (12_000, 2))
    true_probs = 1 / (1 + np.exp(-8 * features.prod(axis=1)))
    network = fit_network(
        features[:10_000], (rng.random(10_000) < true_probs[:10_000]).astype(int)
    )
    assert (
        np.abs(network.probability(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_sample_respects_limit_and_excludes_invalid_examples(spark):
    docs = make_df(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (2, "c"),
            (3, None),
            (4, "d"),
            (5, "e"),
            (6, "f"),
            (None, "g"),
        ],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 1),
        (4, None),
        (5, 0),
        (6, 1),
        (7, 1),
        (None, 1),
    ]
    labels = make_df(spark, label_rows, LABELS_SCHEMA)
    assert sorted(map(tuple, sample_labelled_docs(docs, labels, 100).collect())) == [
        (1, "b", 1),
        (5, "e", 0),
        (6, "f", 1),
    ]
    assert sample_labelled_docs(docs, labels, 2).count() <= 2


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_too_few_labels_and_zero_for_blank_texts(
    spark, labels, expected
):
    docs = make_df(spark, [(1, "some words"), (2, "others"), (3, None), (4, " \n")])
    model = train_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    scores = [
        row.quality for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx([expected, expected, 0, 0], abs=0.05)
