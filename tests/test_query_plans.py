"""Tests for physical plan properties that do not show in query results but affect performance at scale."""

import re
from unittest.mock import patch

import pytest

from tillhouse.jobs import JOBS
from tillhouse.operators import item_base, rollups, skew
from tillhouse.plans.gold import GOLD_TABLES
from tillhouse.sources.raw import read_table
from tillhouse.sources.table import Table


@pytest.fixture
def plan_of(shuffling_spark, sample_shop, capsys):
    def explain(name, source=sample_shop):
        JOBS[name](shuffling_spark, source).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def raw_inputs(monkeypatch):
    """Record which raw tables are scanned to write each output table."""
    inputs, original_stage = {}, Table.stage

    def spy_stage(table, df, *args):
        inputs[table.path.rpartition("/")[2]] = set(
            re.findall(r"/(shop_\w+)\.parquet", " ".join(df.inputFiles()))
        )
        return original_stage(table, df, *args)

    monkeypatch.setattr(Table, "stage", spy_stage)
    return inputs


def parse_scanned_columns(plan):
    return {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("orphan_orders", ["id", "user_id"]),
        ("churn_summary", ["user_id created_at", "user_id status sale_price"]),
        (
            "sla_by_country",
            [
                "id country",
                "order_id user_id created_at shipped_at delivered_at",
                "order_id status sale_price",
            ],
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, scans):
    assert parse_scanned_columns(plan_of(name)) == {
        frozenset(columns.split()) for columns in scans
    }


def test_reporting_date_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(created_at,2025-07-01",
        plan_of("rolling_active_customers"),
    )


def test_not_null_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(shipped_at\)", plan_of("sla_by_country")
    )


def test_customer_metrics_shuffle_once_per_table_and_once_by_customer(plan_of):
    operators = parse_plan_operators(plan_of("customer_metrics"))
    assert operators.count("Exchange") == 3
    assert "Expand" not in operators


def test_tables_bucketed_by_order_are_joined_without_a_shuffle(
    spark, sample_shop, plan_of
):
    spark.sql("CREATE DATABASE bucketed")
    for table in ("shop_orders", "shop_order_items"):
        read_table(spark, sample_shop, table).write.bucketBy(8, "order_id").saveAsTable(
            f"bucketed.{table}"
        )
    assert (
        parse_plan_operators(plan_of("customer_metrics", "catalog:bucketed")).count(
            "Exchange"
        )
        == 1
    )


def test_top_customers_apply_partial_window_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("top_customers_by_country")
    )


def test_guest_account_is_salted_in_users_join(plan_of):
    assert re.search(
        r"hashpartitioning\(user_id#\w+, _left_slice", plan_of("sales_lines")
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles_by_order"),
    [("monthly_growth", 2, 3), ("join_validation", 3, 2)],
)
def test_each_table_is_scanned_once(plan_of, name, scans, shuffles_by_order):
    plan = plan_of(name)
    assert parse_plan_operators(plan).count("Scan") == scans
    assert (
        len(re.findall(r"Arguments: hashpartitioning\(order_id", plan))
        == shuffles_by_order
    )


def test_warehouse_refresh_detects_hot_keys_once_per_table(
    shuffling_spark, sample_shop, monkeypatch
):
    calls = []
    original_find_hot_keys = skew.find_hot_keys_of

    def spy_find_hot_keys(df, *keys):
        calls.append(keys)
        return original_find_hot_keys(df, *keys)

    for module in (skew, item_base):
        monkeypatch.setattr(module, "find_hot_keys_of", spy_find_hot_keys)
    JOBS["warehouse_refresh"](shuffling_spark, sample_shop)
    assert calls == [
        (["user_id"],),
        (["order_id"], ["user_id"]),
        (["order_id"], ["user_id"]),
    ]


def test_warehouse_refresh_aggregates_items_by_order_once(
    shuffling_spark, messy_shop, raw_inputs
):
    with patch.object(
        rollups, "item_totals", wraps=rollups.item_totals
    ) as item_totals_spy:
        JOBS["warehouse_refresh"](shuffling_spark, messy_shop)
    outputs_scanning_items = {
        name for name, tables in raw_inputs.items() if "shop_order_items" in tables
    }
    assert outputs_scanning_items == {
        "audit_broken_user_ids",
        "audit_report",
        "order_items_clean",
    }
    assert item_totals_spy.call_count == 1


def test_publish_gold_aggregates_items_once_and_detects_hot_keys_once_per_table(
    shuffling_spark, messy_shop, raw_inputs
):
    with (
        patch.object(
            skew, "find_hot_keys_of", wraps=skew.find_hot_keys_of
        ) as hot_keys_spy,
        patch.object(
            rollups, "item_totals", wraps=rollups.item_totals
        ) as item_totals_spy,
    ):
        JOBS["publish_gold"](
            shuffling_spark, messy_shop, database="shared", apply_feeds=False
        )
    assert [raw_inputs[name] for name in GOLD_TABLES] == [
        {"shop_users", "shop_orders"}
    ] * 3
    assert (item_totals_spy.call_count, hot_keys_spy.call_count) == (1, 2)


def test_shared_totals_are_joined_without_reshuffling_and_then_unpersisted(
    shuffling_spark, messy_shop
):
    orders_df, items_df = (
        read_table(shuffling_spark, messy_shop, name)
        for name in ("shop_orders", "shop_order_items")
    )
    get_persistent_rdds = shuffling_spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    with rollups.shared_totals(items_df) as shared:
        for totals_df in shared.known.values():
            join_plan = (
                orders_df.join(totals_df, "order_id", "left")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            plan_above_cache, cache_scan, _ = join_plan.partition("InMemoryTableScan")
            assert cache_scan and plan_above_cache.count("Exchange") == 1
    assert set(get_persistent_rdds()) <= initial_rdd_ids
