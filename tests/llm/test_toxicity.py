"""Tests for text normalisation, term matching and lexicon learning. All insults and obfuscations are synthetic."""

import random

import pytest

from tests.llm.corpora import apply_random_edits, make_df, random_text
from tillhouse.llm.folding import normalise_words, accent_variants
from tillhouse.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id long, label int"


def score_texts(spark, texts, lexicon=None):
    return (
        score_toxicity(make_df(spark, enumerate(texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    "disguise",
    [
        "STUPID LOSER",
        "5tup1d 1053r",
        "$tup!d lo$er!!",
        "ѕtuріd lоѕеr",
        "ｓｔｕｐｉｄ 𝐥𝐨𝐬𝐞𝐫",
        "stü\u200bpi\u0301d...lóser$$$",
    ],
)
def test_obfuscated_text_normalises_to_plain_spelling(disguise):
    assert accent_variants(normalise_words(disguise)) >= accent_variants(
        normalise_words("stupid loser")
    )


def test_term_weights_are_summed_and_divided_by_sqrt_of_word_count(spark):
    lexicon = Lexicon(
        {"grub": 0.5, "grub*": 0.2, "go away": 1.0}, ["pub grub"], threshold=0.25
    )
    texts = [
        "grub grub, go away",
        "grubby a b c",
        "pub grub or grub",
        "a grub" + " x" * 98,
        "bigrub go awayward",
    ]
    rows = score_texts(spark, [*texts, None, "", "?!"], lexicon)
    raw_scores = [2.4 / 2, 0.2 / 2, 0.7 / 2, 0.7 / 10, 0, 0, 0, 0]
    assert [row.toxicity for row in rows] == pytest.approx(
        [score / (score + 0.25) for score in raw_scores]
    )
    assert [row.toxic_terms for row in rows[:2]] == [
        ["go away", "grub", "grub*"],
        ["grub*"],
    ]


def test_matching_requires_term_accents_and_ignores_extra_text_accents(spark):
    rows = score_texts(
        spark,
        ["moño", "mono", "mon\u0303o", "grüb"],
        Lexicon({"moño": 1.0, "grub": 1.0}),
    )
    assert [row.toxic_terms for row in rows] == [["moño"], [], ["moño"], ["grub"]]


def test_default_lexicon_ignores_allowlisted_phrases_and_scans_full_text(spark):
    rows = score_texts(
        spark,
        [
            "You m0r0n!",
            "An idiot-proof trash can, free of soap scum.",
            "fine " * 200_000 + "idiots",
        ],
    )
    predictions = [(row.toxicity >= 0.5, row.toxic_terms) for row in rows]
    assert predictions == [(True, ["moron*"]), (False, []), (False, ["idiot*"])]


def test_learn_lexicon_adds_toxic_terms_but_not_benign_words_from_near_duplicates(
    spark,
):
    rng = random.Random(0)
    insults = [
        "zzwug",
        *(f"quux{suffix}" for suffix in ("a", "er", "ish", "ling", "oid", "y")),
    ]
    toxic_texts = [f"{random_text(rng, 30)} {rng.choice(insults)}" for _ in range(90)]
    duplicated_text = f"{random_text(rng, 40)} marmalade zzwug"
    texts = toxic_texts + [
        apply_random_edits(rng, duplicated_text) + " zzwug" for _ in range(20)
    ]
    texts += [random_text(rng, 30) + " trash" for _ in range(400)]
    labels = [(doc_id, int(doc_id < 110)) for doc_id in range(len(texts))]
    labels += [(0, 1), (1, 0), (2, None), (None, 1), (3, 7), (9999, 1)]
    lexicon = learn_lexicon(
        make_df(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert {"zzwug", "quux*", "idiot*"} <= set(lexicon.terms)
    assert not {"marmalade", "trash", "zzw*", "quu*"} & set(lexicon.terms)
    unseen_texts = [
        f"{random_text(rng, 30)} {word}"
        for word in ("QUUXES", "zzwug", "marmalade", "trash")
    ]
    assert [
        row.toxicity >= 0.5 for row in score_texts(spark, unseen_texts, lexicon)
    ] == [True, True, False, False]


def test_empty_labels_return_default_lexicon_and_empty_lexicon_scores_zero(spark):
    assert (
        learn_lexicon(make_df(spark, [(1, "idiot")]), make_df(spark, [], LABELS_SCHEMA))
        == Lexicon()
    )
    assert score_texts(spark, ["idiot"], Lexicon({}, ()))[0].toxicity == 0
