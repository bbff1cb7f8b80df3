"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import random
import re
from collections import Counter

from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    random_text,
    make_corpus_with_duplicates,
    positions_to_spans,
)
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_contamination(corpus, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in corpus:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in range(1, 14):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids.update(ngram_index[words[start : start + size]] - {None})
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), tuple(
            positions_to_spans(hit_positions)
        ), tuple(sorted(item_ids)), contaminated


def assert_contamination(spark, corpus, items):
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(map(tuple, row.hit_spans)),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in find_contamination(
            make_df(spark, corpus), make_df(spark, items, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert actual == Counter(expected_contamination(corpus, items))


def test_matches_only_complete_ngrams_for_any_item_length(shuffling_spark):
    rng = random.Random(0)
    items = [(size, random_text(rng, size)) for size in (*range(1, 17), 40, 100)]
    texts = [
        f"{random_text(rng, padding)} {text}, {random_text(rng, padding)}"
        for _, text in items
        for padding in (0, 3, 300)
    ]
    texts += [
        transform(text)
        for _, text in items
        for transform in (str.upper, lambda text: apply_random_edits(rng, text))
    ]
    texts += [
        "--".join(text.split()[offset : offset + 13])
        for _, text in items
        for offset in (1, 2)
    ]
    assert_contamination(shuffling_spark, list(enumerate(texts)), items)


def test_handles_edge_cases_and_periodic_texts(spark):
    corpus = make_corpus_with_duplicates()
    long_text = max(
        (text for _, text in corpus if text), key=lambda text: len(set(text.split()))
    )
    items = [
        (1, "Ha " * 40),
        (1, "one"),
        (2, long_text[:300]),
        (2, long_text[:300]),
        (None, long_text[600:900]),
    ]
    assert_contamination(
        spark, corpus, [*items, (3, None), (4, ""), (5, "?!"), (10, "two words")]
    )


def test_handles_frequent_ties_from_small_vocabulary(spark):
    rng = random.Random(1)
    corpus, items = (
        [(i, " ".join(rng.choices("ab", k=size))) for i in range(30)]
        for size in (150, 20)
    )
    assert_contamination(spark, corpus, [*items, (77, "a a a b b b a a a b b")])


def test_threshold_is_five_percent_and_long_texts_are_not_truncated(spark):
    item = random_text(random.Random(2), 13)
    corpus = [(padding, "x " * padding + item) for padding in (247, 248, 200_000)]
    rows = find_contamination(
        make_df(spark, corpus), make_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    ).collect()
    actual = {row.doc_id: (row.n_hit, row.contaminated) for row in rows}
    assert actual == {247: (13, True), 248: (13, False), 200_000: (13, False)}


def test_shared_prompt_reports_all_matching_item_ids(spark):
    rng = random.Random(3)
    prompt = random_text(rng, 40)
    items = [(item_id, f"{prompt} {random_text(rng, 20)}") for item_id in range(1000)]
    corpus = [(doc_id, f"{random_text(rng, 50)} {prompt}") for doc_id in range(1500)]
    result_df = find_contamination(
        make_df(spark, corpus), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert list(
        map(tuple, result_df.groupBy("n_hit", "item_ids").count().collect())
    ) == [(40, list(range(1000)), 1500)]


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    corpus = make_corpus_with_duplicates()
    items = [
        (1, "one"),
        (2, dict(corpus)[2**63 - 1][:300]),
        (3, next(text for doc_id, text in corpus if doc_id is None)),
    ]
    contamination_flags = [
        contaminated for *_, contaminated in expected_contamination(corpus, items)
    ]
    clean_rows = [
        row
        for row, contaminated in zip(corpus, contamination_flags, strict=True)
        if not contaminated
    ]
    result_df = drop_contaminated(
        make_df(spark, corpus * 2), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert 0 < len(clean_rows) < len(corpus)
    assert Counter(map(tuple, result_df.collect())) == Counter(clean_rows * 2)


def test_empty_benchmark_produces_no_matches(spark):
    assert_contamination(spark, [(1, "some words"), (2, None)], [])
