"""Edge case tests for column expressions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, pmod

from tests.shops import parse_timestamp
from tillhouse.functions import dates, numbers, segments, text
from tillhouse.rules import GOLD_AGE_BANDS, SILVER_AGE_BANDS, Rules


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on a column ``x`` with the given values and data type."""

    def evaluate_expression(expression, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def round_half_up(value: Decimal, step: str) -> float:
    return float(value.quantize(Decimal(step), ROUND_HALF_UP))


def test_round_money_matches_decimal_rounding(evaluate):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 1000
        for digits in [*range(1, 15)] * 500
    ]
    amounts += map(
        Decimal, ["1.005", "-1.005", "2.675", "0.004999999999", "24.989999771118164"]
    )
    rounded = evaluate(numbers.round_money("x"), map(float, amounts), "double")
    assert rounded == [round_half_up(amount, "0.01") for amount in amounts]


def test_ratio_rounds_half_away_from_zero(spark):
    pairs_df = spark.range(-30_000, 30_000).select(
        expr("id div 200").alias("a"), (pmod("id", 200) + 1).alias("b")
    )
    for a, b, quotient in pairs_df.withColumn(
        "quotient", numbers.ratio("a", "b", 2)
    ).collect():
        assert quotient == round_half_up(Decimal(a) / b, "0.01")


def test_round_money_preserves_nulls_and_avoids_negative_zero(evaluate):
    assert list(
        map(str, evaluate(numbers.round_money("x"), [None, -0.001], "double"))
    ) == ["None", "0.0"]


def test_percent_is_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(numbers.percent(lit(1), "x", 1), [0, None, 3], "long") == [
        None,
        None,
        33.3,
    ]


def test_log_bin_is_monotonic(evaluate):
    magnitudes = [0.0, 1e-9, 0.01, 1.0, 1.001, 1.01, 1e6, 1e300, 1e308]
    bins = evaluate(
        numbers.log_bin("x", 256),
        sorted([*magnitudes, *(-value for value in magnitudes)]),
        "double",
    )
    assert bins == sorted(bins)


def test_days_between_counts_calendar_days(evaluate):
    timestamps = [
        parse_timestamp("2025-06-30 23:59:59"),
        parse_timestamp("2025-07-01 00:00:00"),
        parse_timestamp("2025-07-02 00:00:01"),
        None,
    ]
    assert evaluate(
        dates.days_between("x", date(2025, 7, 1)), timestamps, "timestamp_ntz"
    ) == [1, 0, -1, None]


def test_truncate_to_hour_ignores_session_time_zone(shuffling_spark):
    nonexistent_local_time = lit("2011-12-30 02:59:59").cast("timestamp_ntz")
    assert shuffling_spark.range(1).select(
        dates.truncate_to_hour(nonexistent_local_time)
    ).first()[0] == parse_timestamp("2011-12-30 02:00:00")


def test_month_range_crosses_year_boundary():
    assert dates.month_range(date(2024, 12, 31), date(2025, 1, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


@pytest.mark.parametrize("labels", [SILVER_AGE_BANDS, GOLD_AGE_BANDS])
def test_age_band_bounds_are_inclusive(evaluate, labels):
    ages = [None, 17, 18, 25, 26, 35, 36, 45, 46, 60, 61, 999]
    bands = evaluate(segments.age_band(col("x"), labels), ages, "long")
    assert bands == [label for label in labels for _ in range(2)]


@pytest.mark.parametrize(
    ("segment", "rules", "expected"),
    [
        (
            segments.recency_segment,
            Rules(),
            {-5: "Ativo", 30: "Ativo", 31: "Em risco", 90: "Em risco", 91: "Churn"},
        ),
        (
            segments.recency_segment,
            Rules(active_days=7, churn_days=14),
            {7: "Ativo", 8: "Em risco", 15: "Churn"},
        ),
        (
            segments.frequency_segment,
            Rules(),
            {1: "Compra unica", 2: "Ocasional", 3: "Recorrente"},
        ),
        (
            segments.frequency_segment,
            Rules(),
            {0: "Sem compra", 4: "Recorrente", 5: "Muito recorrente"},
        ),
        (
            segments.value_segment,
            Rules(),
            {
                0: "Sem compra",
                -1: "Baixo valor",
                49.9: "Baixo valor",
                50: "Medio valor",
            },
        ),
        (
            segments.value_segment,
            Rules(),
            {199.99: "Medio valor", 200: "Alto valor", 500: "Premium"},
        ),
    ],
)
def test_segments_change_at_their_thresholds(evaluate, segment, rules, expected):
    labels = evaluate(segment(col("x"), rules), [*map(float, expected), None], "double")
    assert labels == [*expected.values(), "Sem compra"]


@pytest.mark.parametrize(
    "thresholds",
    [{"active_days": 91}, {"value_floors": (200, 50, 500)}, {"value_floors": (50,)}],
)
def test_rules_reject_inconsistent_thresholds(thresholds):
    with pytest.raises(ValueError):
        Rules(**thresholds)


def test_only_normalise_upper_or_null_strips_tabs_and_non_breaking_spaces(evaluate):
    raw_values = ["  são ", "\tvd\u00a0", "лорвания", " ", None]
    assert evaluate(text.normalise_upper("x"), raw_values, "string") == [
        "SÃO",
        "\tVD\u00a0",
        "ЛОРВАНИЯ",
        "",
        None,
    ]
    assert evaluate(text.normalise_upper_or_null("x"), raw_values, "string") == [
        "SÃO",
        "VD",
        "ЛОРВАНИЯ",
        None,
        None,
    ]


def test_composite_key_avoids_collisions_and_propagates_nulls(evaluate):
    parts = [["ab", "c"], ["a", "bc"], ["a1:b", ""], ["a", "b0:"], ["a", None]]
    *keys, incomplete_key = evaluate(
        text.composite_key(col("x")[0], col("x")[1]), parts, "array<string>"
    )
    assert len(set(keys)) == len(keys)
    assert incomplete_key is None
