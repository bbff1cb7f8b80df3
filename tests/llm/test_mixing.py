"""Test Poisson resampling: the inverse CDF, source proportions and shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import make_df
from tillhouse.llm.mixing import mix_sources, poisson_quantile

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from three sources (one null) with 90,000, 40,000 and 10,000 bytes of text."""
    text_source_pairs = (
        [("x" * 10, "web")] * 9000
        + [("é" * 10, "books")] * 2000
        + [("x" * 10, None)] * 1000
    )
    return make_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(text_source_pairs)],
        DOCS_WITH_SOURCE_SCHEMA,
    )


def collect_sampling_rates(mixed_df):
    return dict(mixed_df.select("source", "rate").distinct().collect())


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (mean, p)
        for mean in (1e-9, 0.3, 1.0, 7.5, 2000.0)
        for p in (1e-12, 0.2, 0.5, 0.9, 1 - 1e-9)
    ]
    result_df = make_df(spark, cases, "mean double, p double").withColumn(
        "k", poisson_quantile(col("mean"), col("p"))
    )
    assert {(row.mean, row.p): row.k for row in result_df.collect()} == {
        case: reference_quantile(*case) for case in cases
    }


def test_sources_match_target_weights_with_poisson_copy_counts(docs):
    mixed_df = mix_sources(docs, {"web": 1, "books": 2, None: 1, "absent": 5}, epochs=2)
    assert collect_sampling_rates(mixed_df) == pytest.approx(
        {"web": 70 / 90, "books": 140 / 40, None: 70 / 10}
    )
    rows = mixed_df.collect()
    bytes_by_source = Counter()
    for row in rows:
        bytes_by_source[row.source] += len(row.text.encode())
    assert bytes_by_source == pytest.approx(
        {"web": 70_000, "books": 140_000, None: 70_000}, rel=0.04
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "web").values()
    )
    for k in (1, 2, 3):
        assert copy_histogram[k] / 9000 == pytest.approx(
            math.exp(-7 / 9) * (7 / 9) ** k / math.factorial(k), abs=0.015
        )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    assert collect_sampling_rates(mix_sources(docs)) == pytest.approx(
        {"web": 70 / 90, "books": 140 / 3 / 40, None: 140 / 6 / 10}
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(docs):
    def collect_order(df, seed):
        return [
            (row.doc_id, row.copy)
            for row in mix_sources(df, seed=seed).select("doc_id", "copy").collect()
        ]

    baseline = collect_order(docs, 0)
    assert baseline == collect_order(docs.repartition(7), 0) != collect_order(docs, 1)
    assert len(set(baseline)) == len(baseline)
    for chunk in (baseline[:1000], baseline[-1000:]):
        assert sum(doc_id < 9000 for doc_id, _ in chunk) == pytest.approx(600, abs=50)


def test_excludes_sources_without_weight_or_text(spark):
    rows = [
        (1, "a", "kept"),
        (1, "a", "kept"),
        (None, None, "kept"),
        (2, "b", "unlisted"),
        (3, "", "blank"),
    ]
    docs = make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    mixed_rows = mix_sources(docs, {"kept": 1, "blank": 1}, epochs=20).collect()
    assert Counter(row.doc_id for row in mixed_rows if row.copy == 0) == {1: 2, None: 1}
    assert mix_sources(docs, {}).isEmpty()


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_source_of_identical_rows_matches_target_weight_and_is_shuffled_evenly(
    request, session
):
    rows = [(7, "x", "echo")] * 3000 + [(doc_id, "y", "web") for doc_id in range(6000)]
    docs = make_df(request.getfixturevalue(session), rows, DOCS_WITH_SOURCE_SCHEMA)
    mixed_rows = mix_sources(docs, {"echo": 1, "web": 1}).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"echo": 4500, "web": 4500}, rel=0.05
    )
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)
    assert sum(row.source == "echo" for row in mixed_rows[:1000]) == pytest.approx(
        500, abs=60
    )
    assert (
        mixed_rows == mix_sources(docs.repartition(7), {"echo": 1, "web": 1}).collect()
    )


def test_rows_differing_only_in_extra_columns_keep_values_and_are_sampled_independently(
    spark,
):
    rows = [(None, "x", "web", {"page": page}, page, -page) for page in range(2000)]
    docs = make_df(
        spark,
        rows,
        f"{DOCS_WITH_SOURCE_SCHEMA}, content map<string,int>, part int, `page.rank` int",
    )
    mixed_rows = mix_sources(docs).collect()
    assert all(
        row.content == {"page": row.part} and row["page.rank"] == -row.part
        for row in mixed_rows
    )
    assert len({row.part for row in mixed_rows}) / 2000 == pytest.approx(
        1 - math.exp(-1), abs=0.04
    )
