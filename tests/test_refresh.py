"""Tests for the full warehouse refresh, using a small dataset with hand-calculated results."""

from datetime import date

import pytest

from tests.results import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.shops import parse_timestamp, write_shop
from tillhouse import Rules, Warehouse
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.operators import item_base
from tillhouse.plans.refresh import LAYERS, warehouse_refresh
from tillhouse.sources.warehouse import ValidationError

TOTALS = [
    ("users_clean", "silver", 4, None),
    ("orders_clean_sla", "silver", 4, None),
    ("order_items_clean", "silver", 4, 184.99),
    ("silver_orders_full", "silver", 5, 244.99),
    ("dim_customers_gold", "gold", 5, 144.99),
    ("fct_sales_performance", "gold", 2, 244.99),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write raw tables where user 1 has a return and a cancellation, user 2 is duplicated, and user 3 has no orders."""

    def make_order(order_id, user_id, created_at, shipped_at):
        timestamps = {
            "created_at": parse_timestamp(created_at),
            "shipped_at": shipped_at and parse_timestamp(shipped_at),
        }
        return {
            "order_id": order_id,
            "user_id": user_id,
            "status": "Complete",
            **timestamps,
        }

    def make_item(item_id, order_id, user_id, status, price):
        return {
            "id": item_id,
            "order_id": order_id,
            "user_id": user_id,
            "status": status,
            "sale_price": price,
        }

    return write_shop(
        tmp_path_factory.mktemp("small"),
        shop_users=[
            {"id": 1, "country": " valdoria"},
            *[{"id": 2, "country": "KER"}] * 2,
            {"id": 3},
            {"id": None},
        ],
        shop_orders=[
            make_order(10, 1, "2025-06-01 23:59:00", "2025-06-05 00:01:00"),
            make_order(11, 1, "2025-01-01 12:00:00", None),
            make_order(12, 2, "2025-04-01 00:00:00", "2025-04-04 23:59:00"),
            make_order(13, 99, "2025-06-30 12:00:00", None),
            make_order(14, None, "2025-06-30 12:00:00", None),
        ],
        country_aliases=[{"alias": "KER", "country": "VALDORIA"}],
        shop_order_items=[
            make_item(100, 10, 1, "Complete", 24.989999771118164),
            make_item(101, 10, 1, "Returned", 10.0),
            make_item(102, 10, 1, "Cancelled", 100.0),
            make_item(103, 12, 2, "Complete", 60.0),
            make_item(104, None, 2, "Complete", 7.0),
        ],
    )


@pytest.fixture(scope="module")
def refreshed(spark, shop):
    warehouse = Warehouse(spark)
    assert_rows_equal(
        warehouse_refresh(spark, shop, warehouse.location, database="crm"), TOTALS
    )
    return warehouse


@pytest.mark.parametrize("name", [name for names in LAYERS.values() for name in names])
def test_tables_and_views_match_reference_sql(spark, shop, refreshed, name):
    assert_matches_sql(refreshed.read(name), JOBS[name], shop)
    assert_matches_sql(spark.table(f"crm.{name}"), JOBS[name], shop)


def test_every_account_is_segmented(refreshed):
    columns = [
        "user_id",
        "dias_inativo",
        "receita_liquida",
        "perda_devolucoes",
        "segmento_recencia",
        "segmento_valor",
    ]
    assert_rows_equal(
        refreshed.read("dim_customers_gold").select(*columns),
        [
            (1, 30, 24.99, 110.0, "Ativo", "Baixo valor"),
            *[(2, 91, 60.0, 0.0, "Churn", "Medio valor")] * 2,
            *[
                (user_id, 0, 0.0, 0.0, "Sem compra", "Sem compra")
                for user_id in (3, None)
            ],
        ],
    )


def test_sales_facts_write_off_returns_but_not_cancellations(refreshed):
    assert_rows_equal(
        refreshed.read("fct_sales_performance"),
        [
            ("VALDORIA", 1, 3, 134.99, 124.99, 10.0, 45.0, 4.0, None, 100.0),
            ("KER", 1, 2, 120.0, 120.0, 0.0, 60.0, 3.0, None, 0.0),
        ],
    )


def test_audit_findings_are_stored_without_failing_refresh(refreshed, shop):
    assert_matches_sql(refreshed.read("audit_report"), JOBS["bronze_audit"], shop)
    assert_rows_equal(
        refreshed.read("audit_broken_user_ids"),
        [(2, 2, 1, 2), (99, 0, 1, 0), (None, 1, 1, 0)],
    )
    assert_rows_equal(refreshed.read("audit_most_repeated_user_ids"), [(2, 2)])
    assert refreshed.read("silver_orders_full_checks").first().asDict() == {
        "orders_without_user": 2,
        "clean_items": 4,
        "base_rows": 5,
        "lost_items": 0,
        "rows_added_by_repeats": 1,
    }


@pytest.mark.parametrize("tables", ["messy_shop", "empty_shop"])
def test_audit_and_gold_handle_null_duplicate_and_orphan_order_ids(
    shuffling_spark, warehouse, request, tables
):
    source = request.getfixturevalue(tables)
    warehouse_refresh(shuffling_spark, source, warehouse.location)
    invalid_order_ids_sql = """
        SELECT order_id, count(*) FILTER (is_order) AS orders, count(*) FILTER (NOT is_order)
        FROM (SELECT order_id, true AS is_order FROM shop_orders UNION ALL SELECT order_id, false FROM shop_order_items)
        GROUP BY order_id HAVING order_id IS NULL OR orders != 1
    """
    assert_rows_equal(
        warehouse.read("audit_broken_order_ids"),
        fetch_sql_rows(source, invalid_order_ids_sql),
    )
    assert_matches_sql(warehouse.read("audit_report"), JOBS["bronze_audit"], source)
    for name in LAYERS["gold"]:
        assert_matches_sql(warehouse.read(name), JOBS[name], source)


def test_dropped_item_blocks_gold_layer_until_validation_passes(
    spark, shop, warehouse, monkeypatch
):
    original_join = item_base.join_item_base
    with monkeypatch.context() as patch, pytest.raises(
        ValidationError, match="lost 1 of 4 items"
    ):
        patch.setattr(
            item_base,
            "join_item_base",
            lambda *dfs: original_join(*dfs).filter("item_id != 100"),
        )
        warehouse_refresh(spark, shop, warehouse.location)
    assert not {"silver_orders_full", *LAYERS["gold"]} & set(warehouse.table_names())

    rerun_df = warehouse_refresh(
        spark, shop, warehouse.location, date(2025, 7, 2), Rules(late_after_days=4)
    )
    assert_rows_equal(rerun_df, TOTALS)
    assert_rows_equal(
        warehouse.read("dim_customers_gold")
        .filter("user_id = 1")
        .select("segmento_recencia"),
        [("Em risco",)],
    )
    assert_rows_equal(
        warehouse.read("fct_sales_performance").select("pct_envio_atrasado"),
        [(0.0,), (0.0,)],
    )


def test_merge_countries_applies_aliases_after_audit(spark, shop, warehouse):
    options = [
        "--output",
        warehouse.location,
        "--as-of",
        "2025-07-01",
        "--merge-countries",
    ]
    main(["warehouse_refresh", "--source", shop, *options], spark)
    assert_rows_equal(
        warehouse.read("fct_sales_performance").select("country", "receita_liquida"),
        [("VALDORIA", 244.99)],
    )
    assert "KER" in [
        row.pais_original for row in warehouse.read("audit_country_spellings").collect()
    ]


def test_catalog_view_reflects_later_rebuilds(spark, shop, warehouse):
    JOBS["dim_customers_gold"](spark, shop, warehouse.location, database="nightly")
    JOBS["dim_customers_gold"](spark, shop, warehouse.location, date(2025, 7, 2))
    segments_df = (
        spark.table("nightly.dim_customers_gold")
        .filter("user_id = 1")
        .select("segmento_recencia")
    )
    assert_rows_equal(segments_df, [("Em risco",)])


def test_reads_single_month_partition_of_item_base(refreshed):
    assert_rows_equal(
        refreshed.table("silver_orders_full")
        .read([date(2025, 4, 1)])
        .select("item_id"),
        [(103,), (103,)],
    )
