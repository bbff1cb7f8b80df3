"""Tests for reports on the sample tables, using equivalent SQL, reference implementations and held-out labels."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import sha256, min_component_ids
from tests.llm.test_near_duplicates import (
    find_pairs_within_hamming_distance,
    reference_simhash,
)
from tests.llm.test_personal_data import REFERENCE_DETECTORS, expected_entities
from tests.llm.test_repeats import reference_remove_repeated_bytes
from tests.results import assert_matches_sql, assert_rows_equal
from tillhouse.llm import reports

CLASSIFIERS = [
    (reports.toxicity_scores, "toxic", 0, 5),
    (reports.quality_scores, "quality", 1, 3),
]
# Minimum recall for labels 0 and 1. Many insults in the sample are rare and also occur in non-toxic texts.
MIN_RECALL = {"toxic": (0.98, 0.9), "quality": (0.98, 0.98)}


@pytest.fixture(scope="module")
def source(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="module")
def corpus(source):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    "report", [reports.repeated_passage_removal, reports.benchmark_contamination]
)
def test_reports_match_equivalent_sql(spark, sample_tables, report):
    source = str(sample_tables / "sf0.01")
    assert_matches_sql(report(spark, source), report, source)


@pytest.mark.parametrize(("report", "label", "fold", "folds"), CLASSIFIERS)
def test_classifiers_meet_min_recall_on_held_out_labels(
    spark, sample_tables, report, label, fold, folds
):
    source = sample_tables / "sf0.1"
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(source / "labels.parquet").to_pylist()
    }
    rows = report(spark, str(source)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    for value, min_recall in enumerate(MIN_RECALL[label]):
        assert confusion[value, value] >= min_recall * (
            confusion[value, 0] + confusion[value, 1]
        ), confusion


@pytest.mark.parametrize(("report", "label", "fold", "folds"), CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, source, tmp_path, report, label, fold, folds
):
    labels = pq.read_table(f"{source}/labels.parquet").to_pylist()
    for row in labels:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    documents = pq.read_table(f"{source}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert_rows_equal(report(spark, str(tmp_path)), report(spark, source).collect())


def test_byte_removal_report_hashes_remaining_bytes(spark, source, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            corpus, reference_remove_repeated_bytes(corpus, 400), strict=True
        )
    ]
    assert_rows_equal(reports.repeated_byte_removal(spark, source), expected)


def test_simhash_report_formats_fingerprints_as_hex(spark, source, corpus):
    ids = [doc_id for doc_id, _ in corpus]
    fingerprints = [reference_simhash(text) for _, text in corpus]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        min_component_ids(ids, find_pairs_within_hamming_distance(fingerprints, 2)),
        strict=True,
    )
    assert_rows_equal(reports.simhash_duplicates(spark, source).drop("kept"), expected)


def test_personal_data_report_counts_and_hashes_entities(spark, source, corpus):
    expected = []
    for doc_id, text in corpus:
        entity_counts = Counter(
            entity_type for entity_type, *_ in expected_entities(text)
        )
        serialized = ",".join(
            ":".join(map(str, entity)) for entity in expected_entities(text)
        )
        expected.append(
            (
                doc_id,
                *(entity_counts[entity_type] for entity_type in REFERENCE_DETECTORS),
                sha256(serialized),
            )
        )
    assert_rows_equal(
        reports.personal_data_spans(spark, source).drop("spans", "n_term"), expected
    )
