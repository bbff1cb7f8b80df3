"""Tests for token attribution, compared with the tokenizer's offsets."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import make_df, random_text, make_corpus_with_duplicates
from tillhouse.llm.tokens import (
    BOUNDARY_RULES,
    count_tokens,
    concat_fields,
    load_encoding,
)

DOCS_WITH_SECTIONS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name:string,start:int,end:int>>"
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


def expected_section_tokens(encoding, text, start, end, rule):
    byte_to_char = [pos for pos, char in enumerate(text) for _ in char.encode()]
    n_tokens, n_crossing, byte_offset = 0, 0, 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_positions = range(
            byte_to_char[byte_offset], byte_to_char[byte_offset + len(token) - 1] + 1
        )
        in_section = [start <= pos < end for pos in char_positions]
        weight_by_rule = {
            "first": in_section[0],
            "middle": in_section[len(in_section) // 2],
            "last": in_section[-1],
        }
        n_tokens += weight_by_rule.get(rule, sum(in_section) / len(in_section))
        n_crossing += any(in_section) and not all(in_section)
        byte_offset += len(token)
    return n_tokens, n_crossing


@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_section_token_counts_follow_boundary_rule(spark, encoding, rule):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 6)} internationalization 😀\n\n  understanding"
        for _ in range(30)
    ] + [""]
    rows = [
        (
            0,
            text,
            [("part", rng.randint(-2, 80), rng.randint(-2, 90)) for _ in range(8)],
        )
        for text in texts
    ]
    for row in count_tokens(
        make_df(spark, rows, DOCS_WITH_SECTIONS_SCHEMA), encoding, col("parts"), rule
    ).collect():
        assert row.n_tokens == len(encoding.encode_ordinary(row.text))
        for section in row.section_tokens:
            expected = expected_section_tokens(
                encoding, row.text, section.start, section.end, rule
            )
            assert (section.n_tokens, section.n_crossing) == pytest.approx(expected)


def test_line_sections_cover_text_and_sum_to_total_tokens(spark, encoding):
    corpus = [
        *make_corpus_with_duplicates(),
        (600, "\n\n  lead\n\n\n   <|endoftext|>\n"),
        (601, "a line\n " * 30_000),
    ]
    for row in count_tokens(make_df(spark, corpus), encoding).collect():
        text = row.text or ""
        assert (
            "".join(text[line.start : line.end] for line in row.section_tokens) == text
        )
        assert (
            sum(line.n_tokens for line in row.section_tokens)
            == row.n_tokens
            == len(encoding.encode_ordinary(text))
        )


def test_long_whitespace_runs_are_tokenized_correctly(spark, encoding):
    corpus = [
        (1, "a" + "\n" * 20_001 + "b" + " " * 20_000 + "c"),
        (2, " " * 1_500_000 + "word"),
    ]
    counts = dict(
        count_tokens(make_df(spark, corpus), encoding)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == {1: len(encoding.encode_ordinary(corpus[0][1])), 2: 1_500_000}


def test_concatenated_fields_are_tokenized_as_one_text(spark, encoding):
    df = make_df(
        spark, [("hel", "lo world"), (None, "hello")], "title string, body string"
    )
    counts_df = count_tokens(
        concat_fields(df, ["title", "body"], ""),
        encoding,
        col("sections"),
        "proportional",
    )
    actual = {
        row.text: [(section.name, section.n_tokens) for section in row.section_tokens]
        for row in counts_df.collect()
    }
    assert actual == {
        "hello world": [("title", 0.6), ("body", 1.4)],
        "hello": [("title", 0), ("body", 1)],
    }


def test_null_sections_return_null_and_null_bounds_count_zero_tokens(spark, encoding):
    rows = [(1, "a b", None), (2, "a b", [("x", None, 3), ("y", 0, None)])]
    first, second = (
        count_tokens(
            make_df(spark, rows, DOCS_WITH_SECTIONS_SCHEMA), encoding, col("parts")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (first.n_tokens, first.section_tokens) == (2, None)
    assert [section.n_tokens for section in second.section_tokens] == [0, 0]
