"""Column expressions for finding, merging and replacing text spans within a single row.

A span is a struct with a zero-based ``start`` and an exclusive ``end``. The cost of each
expression is roughly linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

EMPTY_SPANS_SQL = "cast(array() as array<struct<start:int,end:int>>)"

# The decoder strips one leading byte order mark, so prepend an extra one to preserve any in the text.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Used directly in a lambda, it is recomputed per element."""
    return transform(array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct for ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array in O(log n) passes."""

    def scan_step(totals: Column, level: Column) -> Column:
        step = call_function("shiftleft", lit(1), level)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - step), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return evaluate_once(numbers.cast("array<int>"), scan)


def contains_sorted(sorted_values: Column, value: Column) -> Column:
    """Check whether a sorted array without nulls contains ``value``, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance_lower_bound(lower_bound: Column, level: Column) -> Column:
            probe = lower_bound + call_function("shiftleft", lit(1), level)
            return when(get(sorted_values, probe - 1) < target, probe).otherwise(
                lower_bound
            )

        levels = sequence(log2(size(sorted_values) + 1).cast("int"), lit(0))
        return get(
            sorted_values, aggregate(levels, lit(0), advance_lower_bound)
        ).eqNullSafe(target)

    return evaluate_once(value, binary_search)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the code point span and ``value`` of each match. The pattern must not produce empty matches."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            ends,
            lambda value, end: span(end - length(value), end).withField("value", value),
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), to_spans)


def merged(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent. No span may be strictly inside another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(sorted_spans, i - 1).end < get(sorted_spans, i).start, lit(True)
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i))
        last_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i + 1))
        return zip_with(
            first_spans, last_spans, lambda first, last: span(first.start, last.end)
        )

    return evaluate_once(sort_array(spans), merge_sorted)


def complement_spans(spans: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint ``spans`` in a text of ``text_length``."""
    return zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, text_length), span
    )


def byte_slices(data: Column, spans: Column) -> Column:
    """Extract the bytes of each span from binary ``data``."""
    return evaluate_once(
        data,
        lambda buf: transform(
            spans, lambda s: substring(buf, s.start + 1, s.end - s.start)
        ),
    )


def slices(text: Column, spans: Column) -> Column:
    """Extract the text of each span. A fixed-width encoding avoids rescanning the text for every span."""
    utf32_slices = byte_slices(
        encode(text, "UTF-32"), transform(spans, lambda s: span(s.start * 4, s.end * 4))
    )
    return transform(
        utf32_slices, lambda encoded: decode(concat(lit(_UTF32_BOM), encoded), "UTF-32")
    )


def replace_spans(text: Column, edits: Column) -> Column:
    """Replace each span of ``text`` in ``edits`` with its ``replacement``. Spans must be sorted and disjoint."""

    def apply_edits(spans: Column) -> Column:
        unchanged = slices(text, complement_spans(spans, length(text)))
        return array_join(
            zip_with(
                unchanged,
                spans.replacement,
                lambda part, repl: concat_ws("", part, repl),
            ),
            "",
        )

    return evaluate_once(
        edits, lambda spans: when(size(spans) > 0, apply_edits(spans)).otherwise(text)
    )
