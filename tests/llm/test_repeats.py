"""Tests for repeated byte and passage removal, compared with brute-force sliding-window references."""

import random
from collections import Counter
from functools import partial

import pytest

from tests.llm.corpora import (
    make_df,
    random_text,
    make_corpus_with_duplicates,
    positions_to_spans,
)
from tillhouse.llm import repeated_passages
from tillhouse.llm.repeated_bytes import SUFFIXES_PER_SEGMENT, remove_repeated_bytes
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.rows import select_with_row_key, text_bytes
from tillhouse.llm.sequences import difference_cover


def reference_remove_repeated_bytes(corpus, size):
    texts = [(text or "").encode() for _, text in corpus]
    window_counts = Counter(
        data[i : i + size] for data in texts for i in range(len(data) - size + 1)
    )
    for (doc_id, _), data in zip(corpus, texts, strict=True):
        starts = {
            i
            for i in range(len(data) - size + 1)
            if window_counts[data[i : i + size]] > 1
        }
        removed = {
            pos
            for start, end in positions_to_spans(starts)
            for pos in range(start, end + size - 1)
        }
        yield doc_id, tuple(positions_to_spans(removed)), bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )


def reference_remove_repeated_passages(corpus, size):
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in corpus]
    min_doc_ids = {}
    for doc_id, words in sorted(
        (doc for doc in docs if doc[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            {tuple(words[i : i + size]): doc_id for i in range(len(words) - size + 1)}
        )
    for doc_id, words in docs:
        starts = range(0 if doc_id is None else len(words) - size + 1)
        removed = {
            i + offset
            for i in starts
            if min_doc_ids[tuple(words[i : i + size])] < doc_id
            for offset in range(size)
        }
        kept_words = tuple(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), tuple(
            positions_to_spans(removed)
        ), kept_words


def assert_bytes_removed(spark, corpus, size, **options):
    rows = remove_repeated_bytes(make_df(spark, corpus), size, **options).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert actual == Counter(reference_remove_repeated_bytes(corpus, size))


def assert_passages_removed(spark, corpus, size, period):
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            tuple(kept_bytes.split()),
        )
        for row in remove_repeated_passages(
            make_df(spark, corpus), size, period
        ).collect()
        for kept_bytes in [row.kept_text.encode()]
    )
    assert actual == Counter(reference_remove_repeated_passages(corpus, size))


@pytest.mark.parametrize("size", [400, 30, 1])
def test_repeated_bytes_match_brute_force(spark, size):
    assert_bytes_removed(spark, make_corpus_with_duplicates(), size)


def test_skewed_anchors_are_repartitioned_without_losing_matches(shuffling_spark):
    assert_bytes_removed(
        shuffling_spark, make_corpus_with_duplicates(seed=1), 400, anchor_pieces=2
    )


def test_repeats_do_not_span_documents_and_may_split_multibyte_characters(spark):
    corpus = [(1, "xxabc"), (2, "defyy"), (3, "abcdef"), (4, "12345é"), (5, "12345è")]
    actual = {
        row.doc_id: row.kept_text
        for row in remove_repeated_bytes(make_df(spark, corpus), 6).collect()
    }
    assert actual == {1: "xxabc", 2: "defyy", 3: "abcdef", 4: "\ufffd", 5: "\ufffd"}


@pytest.mark.parametrize(("size", "period"), [(13, 7), (13, 13), (4, 1)])
def test_repeated_passages_match_brute_force(shuffling_spark, size, period):
    assert_passages_removed(
        shuffling_spark, make_corpus_with_duplicates(), size, period
    )


def test_minimum_length_passage_is_detected_at_every_offset_pair(spark):
    rng, texts = random.Random(0), []
    for first_offset in range(7):
        for second_offset in range(7):
            window = random_text(rng, 13)
            texts += ["x " * first_offset + window, "y " * second_offset + window]
    rows = remove_repeated_passages(make_df(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.n_removed for row in rows} == {
        doc_id: 13 * (doc_id % 2) for doc_id in range(98)
    }


def test_single_repeated_word_emits_one_occurrence_per_task(spark):
    corpus = [(doc_id, "ha " * 500) for doc_id in range(30)]
    texts_df = select_with_row_key(make_df(spark, corpus), text_bytes().alias("data"))
    find_anchors = partial(repeated_passages._find_anchors, 13, difference_cover(7))
    anchors_df, _ = repeated_passages._find_occurrences(
        texts_df, find_anchors, ["anchor"]
    )
    assert anchors_df.filter("NOT later").count() == 3
    assert_passages_removed(spark, corpus, 13, 7)


def test_passage_removal_preserves_remaining_whitespace(spark):
    corpus = [(1, "a b c"), (2, "Title\n\na  b\tc\nLast line\n")]
    actual = {
        row.doc_id: row.kept_text
        for row in remove_repeated_passages(make_df(spark, corpus), 3, 2).collect()
    }
    assert actual == {1: "a b c", 2: "Title\n\nLast line\n"}


def test_repeats_are_detected_at_end_of_long_text_and_across_segments(spark):
    data = random_text(random.Random(2), 60_000).encode()
    passages = (
        data[-700:],
        data[SUFFIXES_PER_SEGMENT - 30 : SUFFIXES_PER_SEGMENT + 430],
        data,
    )
    corpus = [
        (doc_id, passage.decode(errors="ignore"))
        for doc_id, passage in enumerate(passages)
    ]
    assert_bytes_removed(spark, corpus, 400)
    assert_passages_removed(spark, corpus, 13, 7)
