"""Small test corpora. All text is synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "an",
    "ber",
    "ço",
    "dé",
    "el",
    "fü",
    "ga",
    "ho",
    "in",
    "ko",
    "ma",
    "ne",
    "or",
    "pe",
    "ra",
    "st",
    "ун",
    "字",
)

Document = tuple[int | None, str | None]


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with several partitions so that combining rows requires a shuffle."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).repartition(3)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, rng.randint(1, 2))
    return " ".join(words)


def make_corpus_with_duplicates(seed: int = 0) -> list[Document]:
    """Generate exact and near duplicates, shared passages at every alignment, periodic texts and edge cases."""
    rng = random.Random(seed)
    passage = random_text(rng, 90)
    original = random_text(rng, 220)
    texts = [random_text(rng, rng.randint(1, 200)) for _ in range(15)]
    texts += [
        f"{random_text(rng, prefix_len)} {passage} {random_text(rng, 20)}"
        for prefix_len in range(9)
    ]
    texts += [
        f"{random_text(rng, size)} {' '.join(passage.split()[size : 2 * size])} end"
        for size in range(10, 18)
    ]
    texts += [original] * 4 + [apply_random_edits(rng, original) for _ in range(25)]
    texts += [
        original.upper(),
        original.replace(" ", " \t\n\x0b\x0c\r"),
        original.replace(" ", "\u00a0"),
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "ha " * 700,
        "ha " * 13,
        "\0" * 900,
        "é" * 450,
        f"{texts[0]} | {texts[0]}",
    ]
    texts += [None, None, "", " \n ", "one", "One", "two words", "😀 " * 30]
    rng.shuffle(texts)
    duplicate = random_text(rng, 120)
    edge_cases = [
        (500, duplicate),
        (500, duplicate),
        (500, apply_random_edits(rng, duplicate)),
        (None, passage),
        (None, random_text(rng, 99)),
        (None, None),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        (-(2**63), f" {passage[200:]} "),
        (2**63 - 1, duplicate),
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        merged = components[left] | components[right]
        for row in merged:
            components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )
