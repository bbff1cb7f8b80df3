"""Test that every operator handles empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import make_df
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.embeddings import near_duplicate_vectors
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.personal_data import sanitise
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.repeated_bytes import remove_repeated_bytes
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicates
from tillhouse.llm.tokens import count_tokens, load_encoding
from tillhouse.llm.toxicity import learn_lexicon, score_toxicity

INPUT_SCHEMA = "doc_id long, text string, source string, vec_id long, embedding array<float>, label int"
INTERNAL_COLUMN_NAMES = """
    row_id row_digest data copies anchor start end position node group component count term entity
    weight size source_key item_id match features content part so_far
""".split()

OPERATORS = {
    "toxicity": lambda df: score_toxicity(df, learn_lexicon(df, df)),
    "embeddings": near_duplicate_vectors,
    "bytes": lambda df: remove_repeated_bytes(df, 8),
    "passages": lambda df: remove_repeated_passages(df, 2, 1),
    "personal_data": sanitise,
    "tokens": lambda df: count_tokens(df, load_encoding()),
    "simhash": near_duplicates,
    "simhash_filter": drop_near_duplicates,
    "quality": lambda df: score_quality(df, train_quality_model(df, df)),
    "mixing": lambda df: mix_sources(df, epochs=3),
    "decontamination": lambda df: find_contamination(
        df, df.withColumn("item_id", col("doc_id"))
    ),
    "decontamination_filter": lambda df: drop_contaminated(
        df, df.withColumn("item_id", col("doc_id"))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_tables_and_column_name_collisions(spark, name):
    operator = OPERATORS[name]
    # The email address is synthetic.
    text = "mail me at jo@mail.example"
    df = make_df(
        spark,
        [(1, text, "a", 1, [1.0], 1), (2, text, "b", 2, [2.0], 1), (None,) * 6],
        INPUT_SCHEMA,
    )
    baseline_df = operator(df)
    empty_df = operator(df.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.isEmpty()

    extra_columns = [*INTERNAL_COLUMN_NAMES, "odd.name"]
    added_columns = [
        column for column in baseline_df.columns if column not in df.columns
    ]
    collision_df = operator(
        df.withColumns(
            {column: lit("mine") for column in (*extra_columns, *added_columns)}
        )
    )
    assert sorted(collision_df.columns) == sorted(
        [*baseline_df.columns, *extra_columns]
    )
    results = collision_df.collect()
    assert {row[column] for row in results for column in extra_columns} == {"mine"}
    actual = sorted(
        repr([row[column] for column in baseline_df.columns]) for row in results
    )
    assert actual == sorted(repr(list(row)) for row in baseline_df.collect())


@pytest.mark.parametrize(
    "name", [name for name in OPERATORS if name not in ("embeddings", "mixing")]
)
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, name):
    # The text is deliberately invalid UTF-8, and the email address is synthetic.
    data = b"you \xff idiot \xe2\x82 mail jo@mail.example \xf0"
    schema = "doc_id long, text binary, label int"

    def run_operator(text):
        df = make_df(spark, [(1, text, 1), (2, b"and " + text, 0)], schema)
        return (
            OPERATORS[name](df.withColumn("text", col("text").cast("string")))
            .drop("text")
            .collect()
        )

    assert sorted(run_operator(data)) == sorted(
        run_operator(data.decode(errors="replace").encode())
    )
