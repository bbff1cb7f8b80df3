"""Tests for current-state jobs, compared with applying the change feeds row by row. All personal data is synthetic."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.results import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.shops import parse_timestamp, generate_messy_tables, write_shop
from tillhouse.jobs import JOBS, equivalent_sql
from tillhouse.plans.gold import GOLD_TABLES
from tillhouse.plans.nightly import gold_nightly_publish, publish_gold

FEEDS = {
    "shop_users": ("user_updates", "id"),
    "shop_orders": ("order_updates", "order_id"),
    "shop_order_items": ("item_updates", "id"),
}


def make_update(update_id, day, **row):
    return {
        "update_id": update_id,
        "updated_at": parse_timestamp(f"2025-07-{day:02d}"),
        "deleted": False,
        **row,
    }


@pytest.fixture(scope="module")
def current():
    tables, current_rows = generate_messy_tables(), {}
    for table, (feed, key) in FEEDS.items():
        sorted_updates = sorted(
            tables[feed], key=lambda row: (row["updated_at"], row["update_id"])
        )
        latest_by_key = {
            row[key]: row for row in sorted_updates if row[key] is not None
        }
        current_rows[table] = [
            row for row in tables[table] if row[key] not in latest_by_key
        ]
        current_rows[table] += [
            row for row in latest_by_key.values() if not row.get("deleted")
        ]
    return current_rows


def test_interrupted_publish_recovers_and_matches_current_state(
    spark, messy_shop, current, tmp_path, run_with_stops
):
    run_with_stops(
        publish_gold,
        spark,
        messy_shop,
        str(tmp_path / "warehouse"),
        "tonight",
        date(2025, 7, 1),
    )
    current_source = write_shop(tmp_path / "applied", **current)
    for name in GOLD_TABLES:
        assert_matches_sql(spark.table(f"tonight.{name}"), JOBS[name], current_source)


def test_publish_preserves_null_duplicate_and_hot_keys_without_broadcast(
    shuffling_spark, messy_shop, current, tmp_path
):
    publish_gold(
        shuffling_spark, messy_shop, database="shuffled", as_of=date(2025, 7, 1)
    )
    current_source = write_shop(tmp_path, **current)
    for name in GOLD_TABLES:
        assert_matches_sql(
            shuffling_spark.table(f"shuffled.{name}"), JOBS[name], current_source
        )


@pytest.mark.parametrize("shop", ["sparse_shop", "empty_shop"])
def test_publish_handles_nulls_and_empty_tables(spark, request, shop):
    source = request.getfixturevalue(shop)
    publish_gold(
        spark, source, database=shop, as_of=date(2025, 7, 1), apply_feeds=False
    )
    for name in GOLD_TABLES:
        assert_matches_sql(spark.table(f"{shop}.{name}"), JOBS[name], source)


def test_each_nightly_run_reports_published_table_metrics(spark, tmp_path, warehouse):
    timestamps = dict.fromkeys(
        ["created_at", "shipped_at"], parse_timestamp("2025-06-20")
    )
    order = {"order_id": 1, "user_id": 1, "status": "Shipped", **timestamps}
    item = {"id": 1, "order_id": 1, "sale_price": 9.5}
    source = write_shop(
        tmp_path / "raw",
        shop_users=[{"id": 1}, {"id": 2}],
        shop_orders=[order],
        shop_order_items=[item],
        user_updates=[make_update(1, 3, id=2, deleted=True)],
        item_updates=[make_update(1, 4, **item, status="Returned")],
    )
    july, august = date(2025, 7, 1), date(2025, 8, 1)
    expected = [
        (july, "dim_customers_gold", 2, 9.5, 1, 0),
        (august, "dim_customers_gold", 1, 0.0, 0, 0),
    ]
    expected += [
        (run_date, "fct_sales_performance", 0, 0.0, None, None)
        for run_date in (july, august)
    ]
    expected += [
        (july, "fct_sales_orders", 1, 9.5, None, None),
        (august, "fct_sales_orders", 1, 0.0, None, None),
    ]
    assert_rows_equal(gold_nightly_publish(spark, source, warehouse.location), expected)
    assert_rows_equal(warehouse.read("gold_runs"), expected)


def test_revenue_is_attributed_to_location_at_time_of_sale(
    shuffling_spark, messy_shop, current
):
    intervals_by_user = defaultdict(list)
    totals = defaultdict(lambda: (0, 0.0, 0.0))
    history_sql = equivalent_sql(JOBS["customer_location_history"])
    for user_id, _, country, _, start, end, _ in fetch_sql_rows(
        messy_shop, history_sql
    ):
        intervals_by_user[user_id].append(
            (country, start or datetime.min, end or datetime.max)
        )

    def get_country_as_of(user_id, ts):
        return next(
            (
                country
                for country, start, end in intervals_by_user[user_id]
                if start <= ts < end
            ),
            None,
        )

    for row in current["shop_order_items"]:
        if sold_at := row["created_at"]:
            key = sold_at.date().replace(day=1), *(
                get_country_as_of(row["user_id"], ts)
                for ts in (sold_at, parse_timestamp("2999-01-01"))
            )
            price, (count, gross, net) = row["sale_price"] or 0.0, totals[key]
            totals[key] = (
                count + 1,
                gross + price,
                net + price * (row["status"] not in ("Returned", "Cancelled")),
            )
    assert any(
        sale_country != current_country for _, sale_country, current_country in totals
    )
    assert_rows_equal(
        JOBS["revenue_at_sale_location"](shuffling_spark, messy_shop),
        [(*k, *v) for k, v in totals.items()],
    )


def test_spreadsheet_lines_reconcile_with_best_matching_current_record(
    shuffling_spark, tmp_path, warehouse
):
    ana = {"email": "ana@shop.example", "first_name": "Ana", "city": ""}
    lines = [
        "1, ANA@shop.example,ana ,,,,,,,,",
        "2,ana@shop.example,Aná,,,,,,,7,",
        "3,ana@shop.example,Ana,,,,,,,,",
    ]
    lines += [
        "4,,,,,,,,,,",
        "5,,,,,,,,,,",
        "5,,,,,,,,,,",
        "#6,,,,,,,,,,",
        "id,email,first_name",
    ]
    source = write_shop(
        tmp_path / "raw",
        shop_users=[
            *({"id": n, **ana} for n in (1, 2, 3)),
            {"id": 2, "postal_code": "7"},
            {"id": 2},
            {"id": 4},
        ],
        user_updates=[
            make_update(1, 5, id=3, **ana, state="Sul"),
            make_update(2, 5, id=4, deleted=True),
            make_update(3, 1, id=4),
        ],
        user_export_lines=[
            {"line_id": n, "file_name": "a.csv", "line": line}
            for n, line in enumerate(lines)
        ],
    )
    report_df = JOBS["spreadsheet_reconciliation"](
        shuffling_spark, source, warehouse.location
    ).drop("file_name")
    expected = [
        (0, 1, "agrees", ""),
        (1, 2, "differs", "email,first_name"),
        (2, 3, "differs", "state"),
    ]
    assert_rows_equal(
        report_df,
        [
            *expected,
            (3, 4, "closed", None),
            (4, 5, "unknown", None),
            (5, 5, "unknown", None),
        ],
    )
    assert_rows_equal(
        warehouse.read("spreadsheet_reconciliation_files"), [("a.csv", 1, 2, 1, 2, 1)]
    )
