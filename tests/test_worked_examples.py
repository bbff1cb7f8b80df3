"""Tests for reports, using a small dataset with hand-calculated results."""

from datetime import date

import pytest

from tests.results import assert_rows_equal
from tests.shops import parse_timestamp, write_shop
from tillhouse.jobs import JOBS


def order(order_id, user_id, created_at, shipped_at=None, delivered_at=None):
    timestamps = {
        "created_at": created_at,
        "shipped_at": shipped_at,
        "delivered_at": delivered_at,
    }
    return {"order_id": order_id, "user_id": user_id, "status": "Complete"} | {
        k: v and parse_timestamp(v) for k, v in timestamps.items()
    }


def item(order_id, user_id, created_at, price, status="Complete"):
    sale = {
        "created_at": created_at and parse_timestamp(created_at),
        "sale_price": price,
        "status": status,
    }
    return {"order_id": order_id, "user_id": user_id, **sale}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    """Return a function that runs a job by name against the sample dataset.

    Order 20 is duplicated, order 30 has no items, user 9 has no user record, and February has no sales.
    """
    source = write_shop(
        tmp_path_factory.mktemp("worked"),
        shop_users=[
            {"id": 1, "country": " valdoria"},
            {"id": 2, "country": "KER"},
            {"id": 3, "country": "ker"},
        ],
        shop_orders=[
            order(10, 1, "2025-01-10 23:00", "2025-01-14 01:00", "2025-01-20"),
            order(11, 1, "2025-04-02"),
            *[order(20, 2, "2025-03-05", "2025-03-06", "2025-03-09")] * 2,
            order(30, 3, "2025-04-01", "2025-04-06"),
            order(40, 9, "2025-06-30", "2025-06-30"),
        ],
        shop_order_items=[
            item(10, 1, "2025-01-10", 60.0),
            item(10, 1, "2025-01-10", 40.0, "Returned"),
            item(11, 1, "2025-04-02", 30.0, "Cancelled"),
            item(20, 2, "2025-03-05", 75.0),
            item(40, 9, None, 8.0),
            item(77, 1, "2025-04-20", 15.0),
            item(None, 1, "2025-04-20", 1.0),
        ],
    )
    return lambda job_name: JOBS[job_name](spark, source)


def test_monthly_growth_uses_previous_row_across_null_and_missing_months(result_of):
    assert_rows_equal(
        result_of("monthly_growth"),
        [
            (None, 8.0, 8.0, 0.0, 1, 1, 1, None, None, None, None, 8.0),
            (
                date(2025, 1, 1),
                100.0,
                60.0,
                40.0,
                1,
                1,
                1,
                8.0,
                1150.0,
                None,
                None,
                54.0,
            ),
            (
                date(2025, 3, 1),
                150.0,
                150.0,
                0.0,
                1,
                1,
                1,
                100.0,
                50.0,
                None,
                None,
                86.0,
            ),
            (
                date(2025, 4, 1),
                45.0,
                15.0,
                30.0,
                1,
                1,
                0,
                150.0,
                -70.0,
                None,
                None,
                98.33,
            ),
        ],
    )


def test_control_totals_count_duplicate_order_twice_but_its_id_once(result_of):
    assert_rows_equal(
        result_of("join_validation"), [(7, 5, 3, 303.0, 263.0, 40.0, 1, 2, 2.0, 7.0)]
    )


def test_sla_metrics_weight_orders_by_line_count(result_of):
    expected = [
        ("KER", 2, 2.3, 4.0, 1, 33.3, 75.0, 150.0),
        ("VALDORIA", 1, 4.0, 10.0, 2, 100.0, 50.0, 60.0),
    ]
    assert [tuple(row) for row in result_of("sla_by_country").collect()] == expected


def test_order_facts_remove_duplicates_and_keep_orders_without_items(result_of):
    assert_rows_equal(
        result_of("fct_sales_orders").drop(
            "order_created_at", "shipped_at", "delivered_at"
        ),
        [
            (10, 1, "VALDORIA", 2, 100.0, 60.0, 40.0, 50.0, 4, 10, True),
            (20, 2, "KER", 1, 75.0, 75.0, 0.0, 75.0, 1, 4, False),
            (30, 3, "KER", 0, 0.0, 0.0, 0.0, None, 5, None, True),
            (40, 9, None, 1, 8.0, 8.0, 0.0, 8.0, 0, None, False),
        ],
    )


def test_churn_starts_at_91_days_of_inactivity(result_of):
    assert_rows_equal(
        result_of("customer_status"),
        [
            (1, 90, 2, 76.0, "Recorrente"),
            (2, 118, 2, 75.0, "Churn"),
            (3, 91, 1, 0.0, "Churn"),
            (9, 1, 1, 8.0, "Novo"),
        ],
    )


def test_churn_summary_rounds_half_up(result_of):
    assert_rows_equal(
        result_of("churn_summary"),
        [
            ("Churn", 2, 50.0, 75.0, 37.5, 105.0, 1.5),
            ("Recorrente", 1, 25.0, 76.0, 76.0, 90.0, 2.0),
            ("Novo", 1, 25.0, 8.0, 8.0, 1.0, 1.0),
        ],
    )
