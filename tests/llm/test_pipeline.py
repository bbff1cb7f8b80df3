"""Test the five pipeline stages on a corpus seeded with known cases. The low-quality text and PII are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpora import random_text
from tillhouse.scratch import materialize

CLEAN, JUNK = range(200), range(200, 260)
COPY, LEAK, PRIVATE, BLANK, LONG = range(300, 305)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: random_text(rng, 80) for doc_id in CLEAN}
    texts |= {doc_id: random_text(rng, 80).replace(" ", "$$$ ") for doc_id in JUNK}
    benchmark_text = random_text(rng, 30)
    texts |= {
        COPY: texts[7].replace(" ", "  "),
        LEAK: f"{random_text(rng, 60)} {benchmark_text}",
        BLANK: None,
    }
    texts |= {
        LONG: random_text(rng, 50_000),
        PRIVATE: f"{random_text(rng, 300)} jo@mail.example",
        None: random_text(rng, 80),
    }
    sources = ["web"] * 8 + [None]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": rng.choice(sources),
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [*rows, rows[3]],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN)}
            for doc_id in (*CLEAN, *JUNK)
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def documents(spark, source):
    colliding_columns = (
        "quality",
        "kept",
        "fingerprint",
        "contaminated",
        "n_words",
        "pii_spans",
        "sanitised_text",
    )
    df = spark.read.parquet(f"{source}/documents.parquet").withColumn(
        "lang", col("lang").cast("string")
    )
    return df.withColumns({name: lit("mine") for name in colliding_columns})


@pytest.fixture(scope="module")
def outputs(spark, source, documents):
    docs, stage_outputs = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, source))
    return stage_outputs


def collect_sorted_ids(docs):
    return sorted(
        (row.doc_id for row in docs.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def test_each_filter_drops_only_expected_rows(outputs):
    assert collect_sorted_ids(outputs["quality"]) == [
        *sorted([*CLEAN, 3]),
        COPY,
        LEAK,
        PRIVATE,
        LONG,
        None,
    ]
    assert collect_sorted_ids(outputs["near_duplicates"]) == [
        *CLEAN,
        LEAK,
        PRIVATE,
        LONG,
        None,
    ]
    assert (
        collect_sorted_ids(outputs["decontamination"])
        == collect_sorted_ids(outputs["personal_data"])
        == [*CLEAN, PRIVATE, LONG, None]
    )


def test_only_pii_redaction_modifies_rows(documents, outputs):
    assert [outputs[name].dtypes for name, _ in corpus_pipeline.STAGES[:-1]] == [
        documents.dtypes
    ] * 4
    (changed_row,) = outputs["personal_data"].exceptAll(documents).collect()
    assert (changed_row.doc_id, changed_row.text[-8:], changed_row.n_chars) == (
        PRIVATE,
        " [EMAIL]",
        len(changed_row.text),
    )


def test_full_run_matches_stage_by_stage_output(spark, source, outputs):
    mixed_df = corpus_pipeline.run(spark, source).select("doc_id", "text", "copy")
    assert (
        mixed_df.collect()
        == outputs["mixing"].orderBy("shuffle_key").select(*mixed_df.columns).collect()
    )
    assert set(collect_sorted_ids(mixed_df)) < set(
        collect_sorted_ids(outputs["personal_data"])
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_accept_an_empty_table(spark, source, documents, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents.limit(0), source
    ).isEmpty()
