"""Record linkage tests against brute-force results and synthetic accounts with known matches."""

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, lower, substring, xxhash64

from tests.results import assert_rows_equal
from tests.shops import write_shop
from tillhouse.models import linkage
from tillhouse.operators.graph import connected_components
from tillhouse.operators.similarity import generate_candidate_pairs, find_similar_texts
from tillhouse.plans.identity import probable_same_person


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_char != right_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typo(text: str, rng: random.Random, alphabet: str) -> str:
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *alphabet])
        + text[position + rng.randrange(2) :]
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(1000), k=1000)
    star = range(2000, 5000)
    edges = [*itertools.pairwise(chain), *[(star[-1], node) for node in star], (-5, -6)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    groups = [chain, star, [-5, -6]]
    assert_rows_equal(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


@pytest.mark.parametrize("comparisons_per_text", [2, 10_000])
def test_similar_texts_match_brute_force_regardless_of_comparison_limit(
    spark, comparisons_per_text
):
    rng, texts = random.Random(0), set()
    for length in (1, 2, 3, 4, 7, 12, 39, 40, 41, 43):
        original = "".join(rng.choices("abé😀", k=length))
        for _ in range(24):
            text = original
            for _ in range(rng.randrange(4)):
                text = add_typo(text, rng, "abé😀")
            texts.add(text)
    by_length = sorted(texts, key=lambda text: (len(text), text))
    pairs = [
        (left, right)
        for left, right in itertools.combinations(by_length, 2)
        if len(right) - len(left) <= 2
    ]
    expected = [
        ("01001", *pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair)) <= 2
    ]

    df = spark.createDataFrame(
        [*[("01001", text) for text in texts], ("02002", "ab")],
        "block string, text string",
    )
    assert len(expected) > 300
    assert_rows_equal(find_similar_texts(df, comparisons_per_text), expected)


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    prefixes = lit(["maria ", "maria aparecida da conceicao dos santos "])
    name = concat(
        prefixes[col("block")], lower(substring(conv(xxhash64("id"), 10, 36), 2, 6))
    )
    names_df = (
        spark.range(20_000)
        .withColumn("block", (col("id") % 2).cast("int"))
        .select("block", name.alias("text"))
    )
    all_pairs_count = 2 * math.comb(10_000, 2)
    assert generate_candidate_pairs(names_df).count() < all_pairs_count / 100


def test_candidate_generation_shuffles_once_before_exploding(shuffling_spark, capsys):
    names_df = shuffling_spark.range(20).select(
        (col("id") % 2).alias("block"), F.hex(xxhash64("id")).alias("text")
    )
    generate_candidate_pairs(names_df).explain("formatted")
    operators = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_finds_all_similar_texts_in_oversized_blocks(spark):
    rng = random.Random(0)
    blocks = {
        size: {
            "ana " + "".join(rng.choices("abé", k=size % 2 + 4)) for _ in range(size)
        }
        for size in (9, 60)
    }
    blocks[60] |= {add_typo(text, rng, "xy") for text in sorted(blocks[60])}
    expected = [
        (block, *pair, distance)
        for block, texts in blocks.items()
        for pair in itertools.combinations(
            sorted(texts, key=lambda text: (len(text), text)), 2
        )
        if (distance := edit_distance(*pair)) <= 2
    ]
    rows = [
        (block, text)
        for block, texts in {**blocks, None: ["ab", "ac"]}.items()
        for text in [*texts, None]
    ]
    assert {block for block, *_ in expected} == set(blocks)
    assert_rows_equal(
        find_similar_texts(
            spark.createDataFrame(rows, "block long, text string"), texts_per_task=20
        ),
        expected,
    )


def test_accounts_without_shared_blocking_key_are_filtered_before_pairing(
    shuffling_spark, tmp_path, monkeypatch
):
    seen_user_ids = []
    original_per_key = linkage.per_key

    def spy_per_key(members_df, *args):
        seen_user_ids.extend(row.account.user_id for row in members_df.collect())
        return original_per_key(members_df, *args)

    def make_account(user_id, local_part):
        fields = {
            "first_name": "Ana",
            "last_name": "Vale",
            "city": str(user_id),
            "postal_code": str(user_id),
        }
        return {"id": user_id, "email": f"{local_part}@shop.example", **fields}

    # Among these synthetic accounts, only 7 and 50 share anything other than the name.
    users = [
        *[make_account(user_id, user_id) for user_id in range(50)],
        make_account(50, 7),
    ]
    monkeypatch.setattr(linkage, "per_key", spy_per_key)
    pairs_df = probable_same_person(
        shuffling_spark, write_shop(tmp_path, shop_users=users)
    )
    assert_rows_equal(pairs_df.select(*linkage.PAIR_KEY), [(7, 50)])
    assert sorted(seen_user_ids) == [7, 50]


def test_candidate_pairs_do_not_depend_on_which_account_has_lowest_id(spark, tmp_path):
    def make_account(user_id, name, email="home@shop.example", **fields):
        first_name, last_name = name.split()
        return {
            "id": user_id,
            "email": email,
            "first_name": first_name,
            "last_name": last_name,
            **fields,
        }

    household = [
        make_account(*row)
        for row in enumerate(
            ["Maria Costa", "Joao Silva", "Joao Silvaa", "Zoao Silva"], 1
        )
    ]
    same_person_accounts = [
        make_account(user_id, "Ana Vale", age=30, postal_code=str(-user_id))
        for user_id in range(10, 40)
    ]
    emails = [
        (50, "old@shop.example"),
        (50, "z@shop.example"),
        (51, "old@shop.example"),
    ]
    duplicate_id_accounts = [
        make_account(user_id, "Rui Melo", email) for user_id, email in emails
    ]
    source = write_shop(
        tmp_path, shop_users=[*household, *same_person_accounts, *duplicate_id_accounts]
    )
    groups = {
        (row.user_id_a, row.user_id_b): row.group_id
        for row in probable_same_person(spark, source).collect()
    }
    assert (groups[2, 3], groups[2, 4], groups[50, 51]) == (2, 2, 50)
    assert {
        user_id for pair, group in groups.items() if group == 10 for user_id in pair
    } == set(range(10, 40))
    assert len(groups) < 45


def test_pairs_accounts_that_are_not_adjacent_in_sort_order(shuffling_spark, tmp_path):
    fields = ("id", "first_name", "last_name", "age", "gender")
    blocks = {
        ("city", "Lorn"): [
            (1, "Ana", "Vale", None, "F"),
            (2, "Ana", "Vale", 20, "M"),
            (3, "Ana", "Vale", 50, "F"),
        ],
        ("postal_code", "1"): [
            (4, "Rui", "Melo", 30, "F"),
            (5, "Rui", "Melo", 30, "M"),
            (6, "Rui", "Melo", 31, "F"),
        ],
        ("postal_code", "2"): [
            (7, "Eva", "Lim", None, "F"),
            (8, "Eva", "Lim", 20, "M"),
            (9, "Eva", "Lin", 50, "F"),
        ],
        ("email", "a@shop.example"): [
            (10, None, "Sa", 40, "M"),
            (11, "Bo", "Luz", 9, "F"),
            (12, "Tom", "Sa", 40, "M"),
        ],
    }
    users = [
        dict([*zip(fields, row, strict=True), block_key])
        for block_key, rows in blocks.items()
        for row in rows
    ]
    rows = probable_same_person(
        shuffling_spark, write_shop(tmp_path, shop_users=users)
    ).collect()
    expected = {
        pair
        for first in (1, 4, 7, 10)
        for pair in itertools.combinations(range(first, first + 3), 2)
    }
    assert {(row.user_id_a, row.user_id_b) for row in rows} == expected


def test_duplicate_accounts_score_high_and_household_members_score_low(spark, tmp_path):
    rng = random.Random(0)

    def make_word():
        return "".join(rng.choices("abdeiklmnorstu", k=6))

    def make_person(user_id):
        names = {
            "first_name": make_word(),
            "last_name": make_word(),
            "email": f"{make_word()}{user_id}@shop.example",
        }
        address = {
            "city": f"city {rng.randrange(50)}",
            "postal_code": str(rng.randrange(500)),
        }
        return {
            "id": user_id,
            "age": rng.randrange(18, 80),
            "gender": rng.choice("FM"),
            **names,
            **address,
        }

    people = [make_person(user_id) for user_id in range(1000)]
    relocated = [
        {**row, "id": row["id"] + 1000, "postal_code": "999", "city": "far"}
        for row in people[:50]
    ]
    misspelled = [
        {
            **row,
            "id": row["id"] + 1000,
            "email": None,
            "last_name": add_typo(row["last_name"], rng, "xyz"),
        }
        for row in people[50:100]
    ]
    relatives = [
        {**make_person(row["id"] + 1000), "email": row["email"]}
        for row in people[100:150]
    ]
    shared_email_users = [
        {**make_person(user_id), "email": "desk@shop.example"}
        for user_id in range(2000, 2600)
    ]
    source = write_shop(
        tmp_path,
        shop_users=[
            *people,
            *relocated,
            *misspelled,
            *relatives,
            *shared_email_users,
            {"id": 9999},
            {},
        ],
    )

    pairs = probable_same_person(spark, source).collect()
    likely_matches = {
        (row.user_id_a, row.user_id_b) for row in pairs if row.match_probability > 0.5
    }
    assert likely_matches == {(user_id, user_id + 1000) for user_id in range(100)}
    assert len(pairs) < 800


@pytest.mark.parametrize("shop", ["messy_shop", "empty_shop"])
def test_each_candidate_pair_gets_one_probability(request, shuffling_spark, shop):
    pairs = probable_same_person(
        shuffling_spark, request.getfixturevalue(shop)
    ).collect()
    assert len({(row.user_id_a, row.user_id_b) for row in pairs}) == len(pairs)
    assert all(
        row.user_id_a < row.user_id_b and 0 <= row.match_probability <= 1
        for row in pairs
    )
