"""Token counts per document and per section, from a single tokenisation of the full text.

Encoding sections separately would produce different tokens than training sees, because tokens merge
across section boundaries. Instead, each token is mapped to its character span, the spans are joined
to the sections they overlap, and a boundary rule allocates tokens that cross a boundary.
"""

import base64
import os
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    struct,
    transform,
    zip_with,
)

from tillhouse.llm.rows import temp_column_name, text_or_empty
from tillhouse.llm.spans import find_regex_spans
from tillhouse.llm.tasks import apply_document_udf

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# A token is assigned to the section containing its first, middle or last character, or prorated by overlap.
BOUNDARY_RULES = ("first", "middle", "last", "proportional")

# The pattern splits before the last character of a whitespace run, but backtracking to that position
# overflows on very long runs. Splitting the text there beforehand produces the same tokens.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_LENGTH = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE}){_SPACE}{{{_LONG_WHITESPACE_LENGTH},}}+(?!\Z)"
)


def load_encoding(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load an encoding from a BPE rank file, by default the one in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError("Give the path of a rank file, or set TOKENIZER_DIR")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def line_sections() -> Column:
    """Return one section per line, including trailing line breaks, named by line number."""
    lines = find_regex_spans(text_or_empty(), r"[^\n]++\n*+|\n++")
    return transform(
        lines,
        lambda line, i: _section_struct(
            format_string("line %d", i + 1), line.start, line.end
        ),
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record their spans in ``sections``. Nulls become empty strings."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(_section_struct(lit(name), start, start + length(value)))
        start = start + length(value) + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*sections)}
    )


def count_tokens(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Add ``n_tokens`` and ``section_tokens``, which lists each section with its ``n_tokens`` and ``n_crossing``.

    ``sections`` is an array of ``name``, ``start`` and ``end`` structs in code points, by default one per line.
    ``n_crossing`` counts the tokens that cross a section's boundaries; ``rule``, one of ``BOUNDARY_RULES``,
    allocates them. If the sections partition the text, their counts sum to its total under every rule.
    Sections may also overlap or leave gaps, and one with null or reversed bounds has no tokens. A null or
    empty text has no tokens and no lines. No shuffle is required.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"The rule must be one of {BOUNDARY_RULES}, not {rule!r}")
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)

    tmp_col = temp_column_name()
    bounds = col(tmp_col).start, col(tmp_col).end
    result_type = (
        "struct<n_tokens:long,sections:array<struct<n_tokens:double,n_crossing:int>>>"
    )
    result = apply_document_udf(
        partial(_allocate_tokens, encoding, sizes, rule),
        result_type,
        text_or_empty(),
        *bounds,
    )

    def add_counts(section: Column, counts: Column) -> Column:
        return section.withField("n_tokens", counts.n_tokens).withField(
            "n_crossing", counts.n_crossing
        )

    new_cols = {
        "n_tokens": result.n_tokens,
        "section_tokens": zip_with(tmp_col, result.sections, add_counts),
    }
    return (
        docs.withColumn(tmp_col, line_sections() if sections is None else sections)
        .withColumns(new_cols)
        .drop(tmp_col)
    )


def _section_struct(name: Column, start: Column, end: Column) -> Column:
    return struct(name.alias("name"), start.alias("start"), end.alias("end"))


def _token_spans(
    encoding: tiktoken.Encoding, sizes: np.ndarray, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span. A multi-byte character split across tokens is included in each."""
    splits = (
        [run.end() - 1 for run in _LONG_WHITESPACE_PATTERN.finditer(text)]
        if len(text) > _LONG_WHITESPACE_LENGTH
        else []
    )
    chunks = [
        text[start:end]
        for start, end in zip([0, *splits], [*splits, len(text)], strict=True)
    ]
    byte_lengths = sizes[
        np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )
    ]
    byte_ends = np.cumsum(byte_lengths)
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return (
        cumulative_chars[byte_ends - byte_lengths] - 1,
        cumulative_chars[byte_ends - 1],
    )


def _allocate_tokens(
    encoding: tiktoken.Encoding,
    sizes: np.ndarray,
    rule: str,
    text: str,
    *bounds: list | None,
) -> tuple:
    # A null bound becomes NaN, which fails every comparison.
    section_starts, section_ends = (
        np.array(offsets or [], float) for offsets in bounds
    )
    if not text:
        return 0, [(0.0, 0)] * len(section_starts)
    token_starts, token_ends = _token_spans(encoding, sizes, text)

    # Token spans are sorted, so a section overlaps a contiguous range; only the first and last can cross a boundary.
    first_token = np.searchsorted(token_ends, section_starts, "right")
    n_overlaps = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_token,
        0,
    )
    boundary_tokens = np.clip(
        [first_token, first_token + n_overlaps - 1], 0, len(token_starts) - 1
    )
    start = token_starts[boundary_tokens]
    end = token_ends[boundary_tokens]
    is_crossing = np.array([n_overlaps > 0, n_overlaps > 1]) & (
        (start < section_starts) | (end > section_ends)
    )
    if rule == "proportional":
        share = (np.minimum(end, section_ends) - np.maximum(start, section_starts)) / (
            end - start
        )
    else:
        anchor = {"first": start, "middle": (start + end) // 2, "last": end - 1}[rule]
        share = (section_starts <= anchor) & (anchor < section_ends)
    token_counts = n_overlaps - (is_crossing * (1.0 - share)).sum(axis=0)
    return len(token_starts), list(
        zip(token_counts.tolist(), is_crossing.sum(axis=0).tolist(), strict=True)
    )
