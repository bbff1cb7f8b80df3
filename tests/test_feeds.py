"""Tests that incremental change feed processing matches a full rebuild, despite reordering, replays and interruptions."""

from datetime import date

import pytest
from pyspark.sql.functions import udf

from tests.results import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.shops import (
    parse_timestamp,
    append_raw_file,
    generate_messy_tables,
    write_shop,
)
from tillhouse.plans.restatements import (
    CustomerMetrics,
    MonthlyRevenue,
    customer_metrics_incremental,
    monthly_revenue_restated,
)
from tillhouse.plans.retention import recency_snapshots
from tillhouse.plans.upserts import (
    customer_location_history,
    orders_upsert,
    users_upsert,
)
from tillhouse.sources.raw import read_table, read_tables

FEEDS = ("user_updates", "order_updates", "item_updates")


def make_update(update_id, day, **row):
    return {
        "update_id": update_id,
        "updated_at": parse_timestamp(f"2025-07-{day:02d}"),
        "deleted": False,
        **row,
    }


@pytest.mark.parametrize(
    "job",
    [
        orders_upsert,
        users_upsert,
        monthly_revenue_restated,
        customer_metrics_incremental,
    ],
)
def test_out_of_order_batches_and_interrupted_runs_match_full_rebuild(
    spark, tmp_path, warehouse, run_with_stops, job
):
    tables = generate_messy_tables(seed=1, size=150)

    def make_batch(update_ids):
        return {
            feed: [row for row in tables[feed] if row["update_id"] in update_ids]
            for feed in FEEDS
        }

    source = write_shop(tmp_path / "raw", **{**tables, **make_batch(range(75, 150, 2))})
    job(spark, source, warehouse.location, batches=1)
    # These update IDs fall below or between those already merged, and some are replays.
    for update_ids in (range(76, 150, 2), range(90)):
        for feed, rows in make_batch(update_ids).items():
            append_raw_file(source, feed, rows)
    assert_matches_sql(
        run_with_stops(job, spark, source, warehouse.location, batches=2), job, source
    )

    versions = {
        name: warehouse.table(name).published().number
        for name in warehouse.table_names()
    }
    job(spark, source, warehouse.location)
    assert versions == {
        name: warehouse.table(name).published().number
        for name in warehouse.table_names()
    }


def test_stale_update_does_not_restore_deleted_user(spark, tmp_path, warehouse):
    feed = [
        make_update(1, 9, id=1, deleted=True),
        make_update(2, 9, id=None),
        make_update(3, 2, id=1, city="Olunor"),
    ]
    source = write_shop(
        tmp_path / "raw", shop_users=[{"id": 1}, {"id": 2}], user_updates=feed
    )
    assert_rows_equal(
        users_upsert(spark, source, warehouse.location).select("user_id"), [(2,)]
    )
    assert_rows_equal(
        warehouse.read("user_updates_quarantine").select("update_id", "reason"),
        [(2, "null_id")],
    )


def test_late_location_update_is_ordered_by_event_time(spark, tmp_path):
    feed = [
        make_update(1, 3, id=1, country=" a"),
        make_update(2, 7, id=1, deleted=True),
        make_update(3, 9, id=1, country="B"),
        make_update(4, 5, id=1, country="B"),
    ]
    source = write_shop(
        tmp_path, shop_users=[{"id": 1, "country": "A"}], user_updates=feed
    )
    assert_rows_equal(
        customer_location_history(spark, source).drop("user_id", "state"),
        [
            (1, "A", None, parse_timestamp("2025-07-05"), False),
            (
                2,
                "B",
                parse_timestamp("2025-07-05"),
                parse_timestamp("2025-07-07"),
                False,
            ),
            (3, "B", parse_timestamp("2025-07-09"), None, True),
        ],
    )


def test_item_update_rewrites_only_affected_month_partitions(
    spark, tmp_path, warehouse
):
    def make_item(item_id, month, price):
        return {
            "id": item_id,
            "order_id": 1,
            "sale_price": price,
            "created_at": parse_timestamp(f"2025-{month:02d}-15"),
        }

    items = [make_item(1, 1, 10.0), make_item(2, 2, 1e15), make_item(3, 2, 0.01)]
    feed = [make_update(1, 1, **make_item(2, 3, 20.0))]
    source = write_shop(tmp_path / "raw", shop_order_items=items, item_updates=feed)
    revenue = MonthlyRevenue(warehouse)
    revenue.start(read_table(spark, source, "shop_order_items"))
    initial_version = revenue.months.published()
    for _ in range(2):
        revenue.apply(read_table(spark, source, "item_updates"))
        assert_rows_equal(
            revenue.months.read().select("month", "old_gross", "gross"),
            [
                (date(2025, 1, 1), 10.0, 10.0),
                (date(2025, 2, 1), 1e15, 0.01),
                (date(2025, 3, 1), 0.0, 20.0),
            ],
        )
    assert set(initial_version.folders) & set(
        revenue.months.published().folders
    ) == set(initial_version.folders_of([date(2025, 1, 1)]))


def test_reassigned_order_recomputes_only_old_and_new_customer(
    spark, tmp_path, warehouse
):
    source = write_shop(
        tmp_path / "raw",
        shop_orders=[
            {"order_id": user_id, "user_id": user_id, "status": "Complete"}
            for user_id in (1, 2, 3)
        ],
        shop_order_items=[
            {"id": order_id, "order_id": order_id, "sale_price": 5.0}
            for order_id in (1, 2, 3)
        ],
        order_updates=[make_update(1, 1, order_id=1, user_id=2, status="Complete")],
    )
    metrics_df = customer_metrics_incremental(spark, source, warehouse.location)
    assert_rows_equal(
        metrics_df.select("user_id", "order_count", "net_revenue"),
        [(2, 2, 10.0), (3, 1, 5.0)],
    )
    version = warehouse.table("customer_metrics_current").published()
    assert_rows_equal(version.read(version.folders[1:]).select("user_id"), [(1,), (2,)])


def test_customer_metrics_read_each_update_once(spark, sparse_shop, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def record_read():
        read_count.add(1)
        return True

    feeds = read_tables(spark, sparse_shop, "order_updates", "item_updates")
    metrics = CustomerMetrics(warehouse)
    metrics.start(*read_tables(spark, sparse_shop, "shop_orders", "shop_order_items"))
    metrics.apply(*[feed.filter(record_read.asNondeterministic()()) for feed in feeds])
    assert read_count.value == sum(feed.count() for feed in feeds)


def test_reassigned_rows_keep_new_customer_in_later_batches(
    shuffling_spark, tmp_path, warehouse
):
    def make_order(order_id, user_id):
        return {"order_id": order_id, "user_id": user_id, "status": "Complete"}

    def make_item(item_id, order_id, price):
        return {"id": item_id, "order_id": order_id, "sale_price": price}

    def refresh_metrics():
        metrics_df = customer_metrics_incremental(
            shuffling_spark, source, warehouse.location
        )
        return metrics_df.select("user_id", "order_count", "net_revenue")

    source = write_shop(
        tmp_path / "raw",
        shop_orders=[
            make_order(1, 1),
            make_order(1, 1),
            make_order(2, 1),
            make_order(3, 2),
            make_order(4, 1),
        ],
        shop_order_items=[
            make_item(None, 1, 1.0),
            *[make_item(1, 1, 2.0)] * 2,
            make_item(2, 1, 8.0),
            make_item(3, 2, 16.0),
        ],
        order_updates=[
            make_update(1, 5, **make_order(2, 2)),
            make_update(2, 5, **make_order(4, None)),
        ],
        item_updates=[
            make_update(1, 5, **make_item(2, 3, 8.0)),
            make_update(2, 5, **make_item(4, None, 32.0)),
        ],
    )
    assert_rows_equal(refresh_metrics(), [(1, 1, 5.0), (2, 2, 24.0)])

    stale_updates = [
        make_update(3, 1, **make_item(2, 1, 64.0)),
        make_update(4, 1, **make_item(4, 1, 64.0)),
    ]
    append_raw_file(
        source,
        "item_updates",
        [
            *stale_updates,
            make_update(5, 9, **make_item(1, 1, 3.0)),
            make_update(6, 9, **make_item(None, 1, 64.0)),
        ],
    )
    assert_rows_equal(refresh_metrics(), [(1, 1, 4.0), (2, 2, 24.0)])


def test_rebuilding_one_snapshot_preserves_other_partitions(
    spark, messy_shop, warehouse
):
    march = date(2025, 3, 1)
    table = warehouse.table("recency_snapshots")
    recency_snapshots(spark, messy_shop, warehouse.location)
    initial_version = table.published()
    transitions_df = recency_snapshots(
        spark, messy_shop, warehouse.location, as_of=march, since=march
    )

    assert set(initial_version.folders) - set(table.published().folders) == set(
        initial_version.folders_of([march])
    )
    assert_matches_sql(transitions_df, recency_snapshots, messy_shop)
    customers_sql = "select distinct user_id from shop_orders where user_id is not null and created_at < '2025-03-01'"
    assert_rows_equal(
        table.read([march]).select("user_id"), fetch_sql_rows(messy_shop, customers_sql)
    )
