"""Toxicity scoring with a weighted lexicon, matched against normalised text using Aho-Corasick.

The weights of a document's matches, excluding those inside an exception phrase, are summed and divided
by the square root of its word count. A single insult can therefore flag a short comment but not a
book-length document, while padding an abusive text lowers its score only slowly.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode

from tillhouse.llm.folding import normalise_words, accent_variants
from tillhouse.llm.labels import sample_labelled_docs
from tillhouse.llm.network import Adam, sigmoid
from tillhouse.llm.rows import deduplicate_by_key, stepwise, text_or_empty
from tillhouse.llm.sequences import hash_ngrams, hash_words
from tillhouse.llm.tasks import apply_document_udf
from tillhouse.scratch import materialize

# Default English abusive terms, weighted by how rarely they are benign. A trailing * matches any suffix.
STARTER_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.9,
    "dumb": 0.4,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 0.9,
    "hate you": 0.7,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "loser*": 0.6,
    "moron*": 0.9,
    "pathetic": 0.5,
    "piece of shit": 1.0,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shut up": 0.6,
    "stupid*": 0.7,
    "trash": 0.3,
    "worthless": 0.5,
}
# Allowlist of benign phrases that contain one of the terms above.
STARTER_EXCEPTIONS = (
    "bastard file",
    "dumb luck",
    "dumb terminal*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "winners and losers",
)

# Prefix lengths tried as candidate terms, so that a lexicon generalises to unseen word forms.
STEM_LENGTHS = range(3, 9)

# The prior probability that a text with no matches is toxic is about 1 in 150.
PRIOR_LOG_ODDS = 5.0
LASSO_PENALTY = 0.005
RIDGE_PENALTY = 0.0003
FIT_STEPS = 600


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, their exceptions, and the raw score at which a text is considered toxic."""

    terms: Mapping[str, float] = field(default_factory=STARTER_TERMS.copy)
    exceptions: Sequence[str] = STARTER_EXCEPTIONS
    threshold: float = 0.1

    def __post_init__(self) -> None:
        if self.threshold <= 0 or any(weight < 0 for weight in self.terms.values()):
            raise ValueError("The threshold must be positive and no weight negative")


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 (0.5 at the lexicon's threshold) and the sorted ``toxic_terms`` matched.

    Terms match whole words, and unaccented terms also match accented words. A text with no matches,
    including a null or empty one, scores 0. Rows are scored independently, so no shuffle is required.
    """
    lexicon = lexicon or Lexicon()
    terms = list(lexicon.terms)
    weights = list(lexicon.terms.values())
    automaton = _build_automaton(terms, lexicon.exceptions)

    def score_text(text: str) -> tuple[float, list[str]]:
        hits = _match_terms(automaton, text)
        raw_score = sum(weights[term_index] * density for term_index, density in hits)
        return raw_score / (raw_score + lexicon.threshold), sorted(
            terms[term_index] for term_index, _ in hits
        )

    result = apply_document_udf(
        score_text, "struct<toxicity:double,terms:array<string>>", text_or_empty()
    )
    return docs.withColumns({"toxicity": result.toxicity, "toxic_terms": result.terms})


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    sample_size: int = 30_000,
    max_terms: int = 20_000,
    min_precision: float = 0.4,
) -> Lexicon:
    """Extend and reweight a lexicon using at most ``sample_size`` documents labelled 0 or 1 in ``labels``.

    Exact duplicates and most near-duplicates count once. A word or stem is a candidate if it occurs in at
    least two toxic documents with a precision of at least ``min_precision``. The top ``max_terms`` candidates
    and the base terms are fitted by logistic regression with non-negative weights, which drops words that
    merely co-occur with abuse. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    base_lexicon = base_lexicon or Lexicon()
    with stepwise(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, sample_size).withColumn(
            "kin", apply_document_udf(_minhash, "long", "text")
        )
        sample = materialize(
            deduplicate_by_key(sample, ["kin", "label"], col("doc_id"))
        )
        terms = sample.select(
            "label",
            explode(
                apply_document_udf(_extract_candidate_terms, "array<string>", "text")
            ).alias("term"),
        )
        n_toxic = col("toxic")
        precision = col("precision")
        stats = terms.groupBy("term").agg(
            F.sum("label").alias("toxic"), avg("label").alias("precision")
        )
        candidates = stats.filter(
            (n_toxic >= 2) & (precision >= min_precision)
        ).orderBy(desc(n_toxic * precision), "term")
        term_stats = {
            row.term: (row.toxic, row.precision) for row in candidates.take(max_terms)
        }
        prior = {
            **dict.fromkeys(_drop_redundant_stems(term_stats), 0.0),
            **base_lexicon.terms,
        }

        match = partial(
            _match_terms, _build_automaton(list(prior), base_lexicon.exceptions)
        )
        hits = apply_document_udf(
            match, "array<struct<place:int,density:double>>", "text"
        ).alias("hits")
        examples = (
            sample.select("doc_id", "label", hits)
            .toArrow()
            .sort_by("doc_id")
            .combine_chunks()
        )
    if len(examples["label"].unique()) < 2:
        return base_lexicon
    weights = base_lexicon.threshold * _fit_weights(
        examples, np.array(list(prior.values())) / base_lexicon.threshold
    )
    learned_terms = {
        term: weight
        for term, weight in zip(prior, weights.tolist(), strict=True)
        if weight
    }
    return replace(base_lexicon, terms=learned_terms)


def _build_automaton(
    terms: Sequence[str], exceptions: Sequence[str]
) -> ahocorasick.Automaton:
    """Build an automaton mapping each normalised phrase to its length and term index (``None`` for exceptions)."""
    automaton = ahocorasick.Automaton()
    for term_index, phrase in [
        *enumerate(terms),
        *((None, phrase) for phrase in exceptions),
    ]:
        if words := normalise_words(phrase):
            pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), term_index))
    automaton.make_automaton()
    return automaton


def _match_terms(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, float]]:
    """Return ``(term index, count / sqrt(word count))`` for each term matched outside exception phrases."""
    words = normalise_words(text)
    matches, excluded_offsets = set(), set()
    for variant in accent_variants(words) if len(automaton) else ():
        for end_index, (length, term_index) in automaton.iter(variant):
            if term_index is None:
                excluded_offsets.update(range(end_index - length + 1, end_index))
            else:
                matches.add((end_index - length + 1, term_index))
    counts = Counter(
        term_index for start, term_index in matches if start not in excluded_offsets
    )
    return [
        (term_index, count / math.sqrt(len(words)))
        for term_index, count in sorted(counts.items())
    ]


def _extract_candidate_terms(text: str) -> list[str]:
    """Return the distinct words and stems of a text."""
    words = set("".join(accent_variants(normalise_words(text))).split())
    return [
        *words,
        *{
            word[:length] + "*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        },
    ]


def _drop_redundant_stems(term_stats: Mapping[str, tuple]) -> list[str]:
    """Drop each stem that matches no more documents than a word or longer stem that starts with it."""
    redundant_stems = {
        stem
        for term, stats in term_stats.items()
        for stem in (term.rstrip("*")[:length] + "*" for length in STEM_LENGTHS)
        if stem != term and term_stats.get(stem) == stats
    }
    return [term for term in term_stats if term not in redundant_stems]


def _minhash(text: str) -> int:
    """Return the minimum hash of a text's five-word shingles, which near-duplicates are likely to share."""
    word_hashes = hash_words(text.encode().split())
    return int(hash_ngrams(word_hashes, min(5, len(word_hashes))).view(np.int64).min())


def _fit_weights(examples: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit term weights for a threshold of 1 using projected Adam, regularised towards ``prior``."""
    labels = examples["label"].to_numpy()
    hits = examples["hits"].combine_chunks()
    rows = hits.value_parent_indices().to_numpy()
    term_indices, densities = (field.to_numpy() for field in hits.flatten().flatten())
    # The last coefficient is the negated intercept: the log odds that a text with no matches is not toxic.
    prior_mean = np.append(prior, 1) * PRIOR_LOG_ODDS
    coefs = prior_mean.copy()
    optimiser = Adam(prior_mean.shape, rate=1.0, steps=FIT_STEPS)
    for _ in range(FIT_STEPS):
        errors = (
            sigmoid(
                np.bincount(rows, densities * coefs[term_indices], len(labels))
                - coefs[-1]
            )
            - labels
        )
        gradient = np.append(
            np.bincount(term_indices, densities * errors[rows], len(prior)),
            -errors.sum(),
        )
        gradient += RIDGE_PENALTY * (coefs - prior_mean) + LASSO_PENALTY * (
            coefs >= prior_mean
        )
        coefs = np.maximum(coefs + optimiser.step(gradient), 0)
    return coefs[:-1] / max(coefs[-1], 1e-3)
