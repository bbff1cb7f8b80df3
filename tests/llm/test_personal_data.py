"""Test PII detection against reference regexes, and disclosure risk on worked examples. All PII is synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import make_df
from tillhouse.llm.personal_data import (
    DETECTORS,
    Detector,
    make_taxonomy_generaliser,
    sanitise,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_entities(text):
    entities = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(entities, key=lambda entity: entity[1])


def expected_redacted_text(text):
    parts, cursor = [], 0
    for kind, start, end in expected_entities(text):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def sanitise_and_collect_by_id(docs, **options):
    return {row.doc_id: row for row in sanitise(docs, **options).collect()}


def test_entities_match_reference_regexes(shuffling_spark):
    rng = random.Random(0)
    fragments = [
        "a@b.example",
        "_x",
        "@",
        ".",
        "10.0.0.255",
        "1.2.3.256",
        "0001",
        "4111 1111 1111 1111",
        "000000000000",
    ]
    fragments += [
        "+1 (555) 010-0199",
        "+",
        "-",
        " ",
        " ",
        "\n",
        "7",
        "é",
        "😀",
        "\ufeff",
        "word",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)
    ] + [None, "a@b.c_d@e.f"]
    rows = sanitise_and_collect_by_id(
        make_df(shuffling_spark, enumerate(texts)), max_disclosure=2
    )
    assert {kind for text in texts for kind, *_ in expected_entities(text)} == set(
        REFERENCE_DETECTORS
    )
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, rows[doc_id].pii_spans)) == expected_entities(text), text
        assert rows[doc_id].sanitised_text == expected_redacted_text(text), text


def test_very_long_texts_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "x" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "+1" + " " * 300_000,
        "1." * 150_000,
    ]
    texts.append(" ".join(f"é{number}@mail.example" for number in range(20_000)))
    rows = sanitise_and_collect_by_id(make_df(spark, enumerate(texts)))
    assert [len(rows[doc_id].pii_spans) for doc_id in range(6)] == [
        0,
        0,
        1,
        0,
        37_500,
        40_000,
    ]
    assert Counter(span.kind for span in rows[5].pii_spans) == {
        "email": 20_000,
        "term": 20_000,
    }
    assert rows[5].sanitised_text == " ".join(["[REDACTED][EMAIL]"] * 20_000)


def test_redacts_all_names_in_long_duplicated_contact_list(spark):
    n_entries = 30_000
    contact_list = " ".join(
        f"name{number} of town{number} p{number}@mail.example"
        for number in range(n_entries)
    )
    rows = sanitise_and_collect_by_id(
        make_df(spark, enumerate([contact_list] * 2 + ["of towns"] * 50))
    )
    assert (
        rows[0].sanitised_text
        == rows[1].sanitised_text
        == " ".join(["[REDACTED] of tow* [EMAIL]"] * n_entries)
    )


def test_identifying_terms_are_generalised_or_redacted(spark):
    padding = "and so on " * 20
    texts = [
        f"Write to Kowalczyk of Zyxville at jk@mail.example {padding}{suffix}"
        for suffix in ("KOWALCZYK", "Quux")
    ]
    texts += [
        f"Quux {padding}at jk@mail.example",
        "Write to Unique at once@mail.example",
    ]
    texts += [f"Write to all of us at home, kowtow {padding}" for _ in range(60)]
    rows = sanitise_and_collect_by_id(make_df(spark, enumerate(texts)))
    assert (
        rows[0].sanitised_text
        == f"Write to Kow* of [REDACTED] at [EMAIL] {padding}KOW*"
    )
    expected_spans = [
        ("term", 9, 18),
        ("term", 22, 30),
        ("email", 34, 49),
        ("term", 250, 259),
    ]
    assert list(map(tuple, rows[0].pii_spans)) == expected_spans
    assert (
        rows[1].sanitised_text
        == f"Write to Kow* of [REDACTED] at [EMAIL] {padding}[REDACTED]"
    )
    assert rows[2].sanitised_text == f"[REDACTED] {padding}at [EMAIL]"
    assert rows[3].sanitised_text == "Write to [REDACTED] at [EMAIL]"
    assert (rows[4].sanitised_text, rows[4].pii_spans) == (texts[4], [])


def test_masks_rare_name_and_keeps_common_words_for_single_row_entity(spark):
    body = "writes to all of us " * 20
    rows = sanitise_and_collect_by_id(
        make_df(
            spark,
            enumerate([f"Kowalczyk {body}jk@mail.example", *[f"kowtow {body}"] * 60]),
        )
    )
    assert rows[0].sanitised_text == f"Kow* {body}[EMAIL]"


def test_masks_all_names_in_contact_list_and_individual_pages(spark):
    pages = [f"name{number} of p{number}@mail.example" for number in range(10_000)]
    rows = sanitise_and_collect_by_id(
        make_df(spark, enumerate([" ".join(pages), *pages]))
    )
    assert rows[0].sanitised_text == " ".join(["nam* of [EMAIL]"] * len(pages))
    assert {row.sanitised_text for doc_id, row in rows.items() if doc_id} == {
        "nam* of [EMAIL]"
    }


def test_masks_names_contained_in_or_adjacent_to_entity(spark):
    texts = (
        ["Kowalczyk 田中kowalczyk@mail.example"] * 2
        + ["kowalczyk@mail.example"] * 6
        + ["kowtow"] * 60
    )
    assert (
        sanitise_and_collect_by_id(make_df(spark, enumerate(texts)))[0].sanitised_text
        == "Kow* [REDACTED][EMAIL]"
    )


@pytest.mark.parametrize("max_disclosure", [0.55, 0.9])
def test_identifying_terms_match_brute_force(shuffling_spark, max_disclosure):
    rng = random.Random(0)

    def generate_document():
        person_ids = [int(rng.expovariate(0.03)) for _ in range(rng.randint(1, 3))]
        names = [
            f"n{person_id % 100}" for person_id in person_ids if rng.random() < 0.8
        ]
        body = [
            f"w{int(rng.expovariate(0.1)) % 100}" for _ in range(rng.randint(0, 60))
        ]
        return " ".join(
            [
                *names,
                *body,
                *(
                    f"p{person_id}@mail.example"
                    for person_id in person_ids
                    if rng.random() < 0.7
                ),
            ]
        )

    docs = [(doc_id, generate_document()) for doc_id in range(150)]
    docs += [*docs[:10], *((None, text) for _, text in docs[5:20])]
    word_sets = [set(text.split()) for _, text in docs]
    doc_freqs = Counter(word for words in word_sets for word in words)
    cooccurrences = Counter(
        (entity, word)
        for words in word_sets
        for entity in words
        if "@" in entity
        for word in words
    )

    def exceeds_max_disclosure(word, entity):
        joint_count = cooccurrences[entity, word]
        mutual_information = math.log(
            joint_count * len(docs) / (doc_freqs[entity] * doc_freqs[word])
        )
        return (
            mutual_information / math.log(len(docs) / doc_freqs[entity])
            > max_disclosure
        )

    rows = sanitise(
        make_df(shuffling_spark, docs), max_disclosure=max_disclosure
    ).collect()
    assert len(rows) == len(docs)
    assert any(span.kind == "term" for row in rows for span in row.pii_spans)
    for row in rows:
        emails = [word for word in row.text.split() if "@" in word]
        words = [word for word in row.text.split() if "@" not in word]
        expected = [
            word
            for word in words
            if any(exceeds_max_disclosure(word, email) for email in emails)
        ]
        assert [
            row.text[span.start : span.end]
            for span in row.pii_spans
            if span.kind == "term"
        ] == expected


def test_taxonomy_generalises_term_unless_category_is_also_identifying(spark):
    texts = ["Kowalczyk, falconer of Zyxville: jk@mail.example"] * 2 + [
        "kowtow, all of Springfield"
    ] * 60
    generalise = make_taxonomy_generaliser(
        {"town": ["Zyxville", "Springfield"], "trade": ["falconer"]}
    )
    rows = sanitise_and_collect_by_id(
        make_df(spark, enumerate(texts)), generalise=generalise
    )
    assert rows[0].sanitised_text == "Kow*, [REDACTED] of [TOWN]: [EMAIL]"
    assert rows[2].sanitised_text == texts[2]


def test_disclosure_is_mutual_information_over_information_content(shuffling_spark):
    # Of 64 rows, 4 contain the entity, 8 the term and 2 both: log(2 * 64 / (4 * 8)) / log(64 / 4) = 0.5.
    texts = ["ox 10.0.0.1"] * 2 + ["10.0.0.1"] * 2 + ["ox"] * 6 + [None] * 54
    docs = make_df(
        shuffling_spark, [(0, texts[0]), (0, texts[1]), *enumerate(texts[2:], 2)]
    )
    assert (
        sanitise_and_collect_by_id(docs, max_disclosure=0.49)[0].sanitised_text
        == "[REDACTED] [IP]"
    )
    assert (
        sanitise_and_collect_by_id(docs, max_disclosure=0.51)[0].sanitised_text
        == "ox [IP]"
    )


def test_supports_custom_detectors_and_entity_in_every_row_has_no_disclosure(spark):
    docs = make_df(
        spark, [(1, "has Lycanthropy, see a@b.example"), (2, "has lycanthropy")]
    )
    rows = sanitise_and_collect_by_id(
        docs, detectors={**DETECTORS, "illness": Detector("(?i)lycanthropy")}
    )
    # "see" occurs only with the email, whereas "has" and the illness both occur in every row.
    assert [rows[1].sanitised_text, rows[2].sanitised_text] == [
        "has [ILLNESS], [REDACTED] [EMAIL]",
        "has [ILLNESS]",
    ]
