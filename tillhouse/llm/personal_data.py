"""Removing personal data, and the words that would give it away, with built-in functions only.

After Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). Patterns find the protected *entities*. The corpus then tells how much a term ``t`` reveals
of an entity ``e``: their pointwise mutual information ``log(p(e, t) / (p(e) p(t)))`` as a share of
the entity's information content ``-log p(e)``. At 1 the term never appears without the entity, as a
rare surname beside an email address, and hiding the entity alone would hide nothing.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    forall,
    format_string,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.frames import alias_columns, union_by_name
from tillhouse.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    deduplicate_by_key,
    stepwise,
    text_or_empty,
)
from tillhouse.llm.spans import (
    evaluate_once,
    contains_sorted,
    find_regex_spans,
    replace_spans,
    span,
)
from tillhouse.scratch import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
# By default a word is generalised to this many leading characters and a star, as in "Kow*" or "902*".
STEM_LENGTH = 3

# Gives the broader term that may stand for a word, or null if there is none.
Generaliser = Callable[[Column], Column]

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EMPTY_SPANS_SQL = "cast(array() as array<struct<kind:string,start:int,end:int>>)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = transform(split(reverse(_extract_digits(value)), ""), luhn_value)
    passes = aggregate(values, lit(0), lambda total, digit: total + digit) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class Detector:
    """Finds one kind of entity: the leftmost matches of ``pattern`` that are ``valid``.

    ``identity`` makes different spellings of one entity equal. Texts in which the cheaper pattern
    ``clue`` does not occur are not searched.
    """

    pattern: str
    clue: str = ""
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


# Matches start only where a run of their characters does and never backtrack, so long texts cost linear time.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Detector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ip_address),
    "card": Detector(
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9](?:[ -]?[0-9]){11}",
        _is_card_number,
        _extract_digits,
    ),
    "phone": Detector(
        r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number, _extract_digits
    ),
}


def stem(word: Column) -> Column:
    """Generalise a word to its beginning, if that is shorter than the word."""
    return when(
        length(word) > STEM_LENGTH, concat(F.left(word, lit(STEM_LENGTH)), lit("*"))
    )


def make_taxonomy_generaliser(classes: Mapping[str, Collection[str]]) -> Generaliser:
    """Generalise a word to the first of the ``classes`` that lists it, as in ``[TOWN]``, or else to its stem."""

    def generalise(word: Column) -> Column:
        listed = (
            lower(word).isin([member.lower() for member in members])
            for members in classes.values()
        )
        return coalesce(
            *map(when, listed, (f"[{name.upper()}]" for name in classes)), stem(word)
        )

    return generalise


def sanitise(
    docs: DataFrame,
    detectors: Mapping[str, Detector] = DETECTORS,
    max_disclosure: float = 0.9,
    generalise: Generaliser = stem,
) -> DataFrame:
    """Add ``sanitised_text``, the ``pii_spans`` that were replaced in it, and the ``pii_edits`` that did so.

    An entity becomes its kind, as in ``[EMAIL]``. A term occurs *with* an entity in every row that has
    both, however far apart; probabilities are shares of all rows, repeated ones included. A term
    that occurs with an entity, if only in one row, and discloses more than ``max_disclosure`` of it
    is replaced throughout those rows: by what ``generalise`` makes of it if that is not too revealing
    itself, else by ``[REDACTED]``. Rows without an entity are left alone, and a null text stays null.

    Spans have a ``kind``, a detector's or ``term``, and a ``start`` and ``end`` in code points. They are
    ordered by start and then as the detectors are. Overlapping entities are all listed, and replaced
    together under the kind of the first.
    """
    total = docs.count()

    def reveals(together: Column) -> Column:
        return _disclosure_score(together, total) > max_disclosure

    with stepwise(docs.sparkSession) as keep:
        # A filter on the entities would search each text once more to test it; an empty array yields no row.
        entities = F.filter(
            array(_detect_entities(col("readable"), detectors)),
            lambda found: size(found) > 0,
        )
        texts = select_with_row_key(docs, text_or_empty().alias("readable"))
        marked = texts.select(*ROW_KEY, "readable", explode(entities).alias("entities"))
        marked = marked.withColumn("edits", _build_entity_replacements(col("entities")))
        blanks = transform(
            "edits",
            lambda edit: edit.withField(
                "replacement", repeat(lit(" "), _span_length(edit))
            ),
        )
        marked = materialize(
            marked.withColumn("text", replace_spans(col("readable"), blanks))
        )

        distinct = deduplicate_by_key(marked.drop("readable"))
        terms = distinct.select(
            *ROW_KEY, explode(_extract_terms(col("text"), generalise)).alias("term")
        )
        terms = materialize(
            terms.join(
                materialize(_count_term_documents(texts, marked, generalise)), "term"
            )
        )
        revealing = _find_revealing_terms(
            _collect_entity_mentions(marked), terms, reveals
        )
        exposed = revealing.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("term")).alias("terms")
        )
        findings = keep(
            _build_spans_and_edits(distinct.join(exposed, ROW_KEY, "left"), generalise)
        )

    edited = replace_spans(text_or_empty(), col("pii_edits"))
    return join_results(docs, findings).withColumns(
        {
            "pii_spans": coalesce("pii_spans", expr(_EMPTY_SPANS_SQL)),
            "sanitised_text": when(isnull("pii_edits"), col("text")).otherwise(edited),
        }
    )


def _span_length(found: Column) -> Column:
    return found.end - found.start


def _detect_entities(text: Column, detectors: Mapping[str, Detector]) -> Column:
    """Each entity in a text, in order, with its span and kind."""

    def detect(rank: int, kind: str, detector: Detector) -> Column:
        def describe(match: Column) -> Column:
            entity = concat(lit(f"{kind}:"), detector.identity(match.value))
            order = {"start": match.start, "rank": lit(rank)}
            return struct(
                *alias_columns(
                    {**order, "end": match.end, "kind": lit(kind), "entity": entity}
                )
            )

        valid = F.filter(
            find_regex_spans(text, detector.pattern),
            lambda match: detector.valid(match.value),
        )
        return when(text.rlike(detector.clue), transform(valid, describe)).otherwise(
            array()
        )

    return sort_array(
        concat(*[detect(rank, *entry) for rank, entry in enumerate(detectors.items())])
    )


def _build_entity_replacements(entities: Column) -> Column:
    """One replacement for each stretch of overlapping entities.

    A stretch opens at an entity if as many have ended by its start as have started before it.
    """

    def edits(ends: Column) -> Column:
        def opens(place: Column) -> Column:
            return coalesce(
                get(ends, place - 1) <= get(entities, place).start, lit(True)
            )

        def edit(first: Column, end: Column) -> Column:
            return span(first.start, end).withField(
                "replacement", format_string("[%s]", upper(first.kind))
            )

        firsts = F.filter(entities, lambda _, place: opens(place))
        return zip_with(firsts, F.filter(ends, lambda _, place: opens(place + 1)), edit)

    return evaluate_once(sort_array(entities.end), edits)


def _extract_terms(text: Column, generalise: Generaliser) -> Column:
    """The distinct words of a text in lower case, and what they are generalised to."""

    def with_broader(words: Column) -> Column:
        return array_union(words, array_compact(transform(words, generalise)))

    spellings = array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    return evaluate_once(transform(spellings, lambda word: lower(word)), with_broader)


def _count_term_documents(
    texts: DataFrame, marked: DataFrame, generalise: Generaliser
) -> DataFrame:
    """For each ``term`` of the marked rows, the number of all rows ``with_term`` outside of an entity.

    A marked row is taken back and counted again as blanked, which spares joining the marks to all texts.
    """

    def counted(
        rows: DataFrame, text: str, weight: int, wanted: bool = False
    ) -> DataFrame:
        term = explode(_extract_terms(col(text), generalise))
        return rows.select(
            *alias_columns({"term": term, "weight": lit(weight), "wanted": lit(wanted)})
        )

    terms = union_by_name(
        counted(texts, "readable", 1),
        counted(marked, "readable", -1),
        counted(marked, "text", 1, True),
    )
    counts = terms.groupBy("term").agg(
        F.sum("weight").alias("with_term"), bool_or("wanted").alias("wanted")
    )
    return counts.filter("wanted").drop("wanted")


def _collect_entity_mentions(marked: DataFrame) -> DataFrame:
    """Per distinct row, with its ``copies``: each ``entity``, its count ``with_entity`` and its ``longest`` row.

    Every term discloses as much of entities that occur in just the same rows, so one of them stands for all.
    """
    entity = explode(array_distinct("entities.entity")).alias("entity")
    mentions = marked.select(*ROW_KEY, length("text").alias("size"), entity)
    mentions = materialize(
        mentions.groupBy(*mentions.columns).agg(count("*").alias("copies"))
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.max(struct("size", *ROW_KEY, "copies")).alias("longest"),
        bit_xor(xxhash64(*ROW_KEY)).alias("rows_digest"),
    )
    entities = entities.groupBy("with_entity", "longest", "rows_digest").agg(
        F.min("entity").alias("entity")
    )
    return materialize(
        mentions.join(materialize(entities), "entity").drop("size", "rows_digest")
    )


def _disclosure_score(together: Column, total: int) -> Column:
    """How much a term discloses of an entity that it shares ``together`` rows with; null if all rows have that."""
    information = log(float(total) / col("with_entity"))
    return try_divide(information + log(together / col("with_term")), information)


def _find_revealing_terms(
    mentions: DataFrame, terms: DataFrame, reveals: Callable[[Column], Column]
) -> DataFrame:
    """Each row with each ``term`` that ``reveals`` one of its entities, perhaps more than once.

    The result is that of scoring every entity of a row against every term of it, but few such pairs are formed.
    Disclosure grows with the rows shared and with the entity's rarity. So a term that meets an entity in one
    row only needs testing against that row's rarest entity alone. Any other pair also occurs outside the
    entity's longest row, which may be a whole directory, and is merely looked up in that one.
    """
    rarest = mentions.groupBy(*ROW_KEY, "copies").agg(
        F.min("with_entity").alias("with_entity")
    )
    by_one_row = terms.join(rarest, ROW_KEY).filter(reveals(col("copies")))

    longest = {name: col("longest")[name] for name in ROW_KEY}
    elsewhere = mentions.filter(struct(*ROW_KEY) != struct(*alias_columns(longest)))
    # A pair shares at most the rows of its rarer half, which rules out common terms before they are counted.
    pairs = materialize(
        elsewhere.join(terms, ROW_KEY).filter(
            reveals(least("with_entity", "with_term"))
        )
    )
    counts = pairs.groupBy("entity", "term", "with_entity", "with_term", "longest").agg(
        F.sum("copies").alias("shared")
    )
    held = terms.select(*ROW_KEY, "term", lit(True).alias("in_longest"))
    counts = counts.withColumns(longest).join(held, [*ROW_KEY, "term"], "left")
    together = col("shared") + when(col("in_longest"), col("longest.copies")).otherwise(
        0
    )
    revealing = materialize(counts.filter(reveals(together)))

    found = (
        by_one_row,
        revealing.filter("in_longest"),
        pairs.join(revealing, ["entity", "term"], "left_semi"),
    )
    return union_by_name(*[rows.select(*ROW_KEY, "term") for rows in found])


def _build_spans_and_edits(marked: DataFrame, generalise: Generaliser) -> DataFrame:
    """Find the sorted, revealing ``terms`` in each blanked text, and list them together with its entities."""

    def is_revealing(term: Column) -> Column:
        return contains_sorted(col("terms"), term)

    def edit(word: Column) -> Column:
        broader = when(
            ~is_revealing(generalise(lower(word.value))), generalise(word.value)
        )
        return span(word.start, word.end).withField(
            "replacement", coalesce(broader, lit(REDACTION_PLACEHOLDER))
        )

    def listed(kind: Column, found: Column) -> Column:
        return struct(
            kind.alias("kind"), found.start.alias("start"), found.end.alias("end")
        )

    words = F.filter(
        find_regex_spans(col("text"), _WORD_PATTERN),
        lambda word: is_revealing(lower(word.value)),
    )
    term_edits = when(col("terms").isNotNull(), transform(words, edit)).otherwise(
        array()
    )
    spans = concat(
        transform("entities", lambda entity: listed(entity.kind, entity)),
        transform("term_edits", lambda term: listed(lit(TERM_KIND), term)),
    )
    return marked.withColumn("term_edits", term_edits).select(
        *ROW_KEY,
        array_sort(spans, lambda left, right: left.start - right.start).alias(
            "pii_spans"
        ),
        sort_array(concat("edits", "term_edits")).alias("pii_edits"),
    )
