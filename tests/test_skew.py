"""Tests that skew-aware operators match their standard equivalents and balance rows across partitions."""

import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tests.results import assert_rows_equal
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import per_key, sliced_scan, windowed_scan
from tillhouse.operators.quantiles import compute_exact_medians, get_values_at_ranks
from tillhouse.operators.skew import find_hot_keys


@pytest.fixture(scope="module")
def session(spark):
    """Return a session without broadcast joins or partition coalescing, so all eight partitions can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_keyed_df(session, num_rows, key_expr, value_col):
    return session.range(num_rows, numPartitions=8).select(
        expr(key_expr).alias("key"), col("id").alias(value_col)
    )


def max_partition_share(rows):
    partition_sizes = Counter(
        partition_id for (partition_id,) in rows.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


SKEWED_KEY_EXPR = "if(id % 3 = 0, 1, id)"
SKEWED_KEY_WITH_NULLS_EXPR = "case id % 6 when 0 then 1 when 1 then 1 when 2 then null when 3 then -1 else id % 900 end"


def test_only_dominant_keys_are_hot(session):
    df = make_keyed_df(session, 60_000, SKEWED_KEY_WITH_NULLS_EXPR, "item")
    assert_rows_equal(
        df.filter(find_hot_keys(df, ["key"]).is_hot()).select("key").distinct(),
        [(1,), (-1,), (None,)],
    )
    assert not find_hot_keys(df, ["item"])
    assert not find_hot_keys(df.limit(0), ["key"])


def test_hot_key_detection_is_deterministic(session):
    df = make_keyed_df(session, 6000, SKEWED_KEY_WITH_NULLS_EXPR, "item")
    first, *others = (find_hot_keys(df, ["key"]) for _ in range(3))
    assert others == [first, first]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(session, how):
    left_df = make_keyed_df(session, 6000, SKEWED_KEY_WITH_NULLS_EXPR, "item")
    right_df = make_keyed_df(
        session,
        3000,
        "case when id < 3 then 1 when id % 3 = 0 then 4 when id % 7 > 0 then id end",
        "order",
    )
    assert find_hot_keys(left_df, ["key"]) and find_hot_keys(right_df.dropna(), ["key"])
    assert_rows_equal(
        skew_join(left_df, right_df, "key", how, right_repeats=True),
        left_df.join(right_df, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(session, hot_side):
    skewed_df = make_keyed_df(session, 90_000, SKEWED_KEY_EXPR, "item")
    uniform_df = make_keyed_df(session, 90_000, "id", "order")
    left_df, right_df = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    assert max_partition_share(left_df.join(right_df, "key", "inner")) > 1 / 3
    assert (
        max_partition_share(
            skew_join(left_df, right_df, "key", "inner", right_repeats=True)
        )
        < 1 / 5
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(session):
    df = make_keyed_df(session, 1, "id", "item")
    with pytest.raises(ValueError, match="join type"):
        skew_join(df, df, "key", "full")
    with pytest.raises(TypeError, match="same types"):
        skew_join(df, df.withColumn("key", col("key").cast("int")), "key")


def walk(rows, scan):
    return scan(rows, ["key"], [desc("item")], sums=["item"], neighbours=["note"])


@pytest.fixture
def notes(session):
    df = make_keyed_df(session, 6000, SKEWED_KEY_WITH_NULLS_EXPR, "item")
    return df.withColumn("note", when(col("item") % 5 > 0, col("item").cast("string")))


def test_sliced_scan_matches_windowed_scan(notes):
    low_cardinality_df = notes.withColumn("key", col("key") % 4)
    sliced_df = walk(low_cardinality_df, sliced_scan)
    assert sliced_df.dtypes == walk(low_cardinality_df, windowed_scan).dtypes
    assert_rows_equal(sliced_df, walk(low_cardinality_df, windowed_scan).collect())


def test_sliced_scan_distributes_single_group_across_partitions(notes):
    assert (
        max_partition_share(sliced_scan(notes, [], ["item"]).filter("position > 0"))
        < 1 / 5
    )


def test_per_key_scan_with_hot_keys_matches_windowed_scan(notes):
    assert_rows_equal(per_key(notes, "key", walk), walk(notes, windowed_scan).collect())


@pytest.mark.parametrize(
    "value",
    ["id * id % 1009 / 7 - 30", "if(id % 3 = 0, 50d, id / 100)", "80 + id * 1e-9"],
)
def test_medians_are_exact(session, value):
    key_expr = "case when id < 3 then id div 2 when id % 3 > 0 then 2 end"
    df = session.range(9001).select(
        expr(key_expr).alias("key"), expr(value).alias("value")
    )
    grouped_values = df.groupBy("key").agg(collect_list("value")).collect()
    assert dict(compute_exact_medians(df, "key", "value").collect()) == {
        key: statistics.median(xs) for key, xs in grouped_values
    }


def test_out_of_range_rank_returns_null(session):
    ranks = {
        "none": lit(0),
        "first": lit(1),
        "last": col("group_size"),
        "beyond": col("group_size") + 1,
    }
    assert_rows_equal(
        get_values_at_ranks(
            make_keyed_df(session, 10, "7", "value"), "key", "value", ranks
        ),
        [(7, None, 0, 9, None)],
    )
