"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.results import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.shops import (
    parse_timestamp,
    append_raw_file,
    generate_messy_tables,
    write_shop,
)
from tillhouse.sources.raw import read_table
from tillhouse.streaming import Pace
from tillhouse.streaming.items import stream_daily_revenue, stream_silver_items
from tillhouse.streaming.matching import stream_order_item_match
from tillhouse.streaming.orders import (
    stream_customer_recency,
    stream_feed_quality,
    stream_late_shipments,
)

STREAMED_TABLES = {
    stream_silver_items: ["item_updates"],
    stream_daily_revenue: ["shop_order_items"],
    stream_customer_recency: ["shop_orders"],
    stream_late_shipments: ["order_updates"],
    stream_feed_quality: ["order_updates"],
    stream_order_item_match: ["shop_order_items", "shop_orders"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_batches_and_restarts_do_not_affect_results(
    spark, tmp_path, warehouse, run_with_stops, job
):
    tables = generate_messy_tables(seed=2, size=150)
    for table in STREAMED_TABLES[job]:
        random.Random(0).shuffle(tables[table])
    source = write_shop(
        tmp_path / "raw",
        **{**tables, **{table: tables[table][::3] for table in STREAMED_TABLES[job]}},
    )
    assert_matches_sql(job(spark, source, warehouse.location), job, source)

    for table in STREAMED_TABLES[job]:
        append_raw_file(source, table, tables[table][1::3])
        append_raw_file(source, table, tables[table][2::3])
    result_df = run_with_stops(
        job, spark, source, warehouse.location, pace=Pace(files_per_batch=1)
    )
    assert_matches_sql(result_df, job, source)
    assert {warehouse.table(name).last_batch() for name in warehouse.table_names()} == {
        2
    }


def test_incomplete_item_messages_are_quarantined_once(spark, messy_shop, warehouse):
    stream_silver_items(spark, messy_shop, warehouse.location)
    incomplete_sql = "select distinct * from item_updates where id is null or order_id is null or user_id is null"
    assert_rows_equal(
        warehouse.read("item_updates_quarantine").drop("reason"),
        fetch_sql_rows(messy_shop, incomplete_sql),
    )


def test_order_becomes_overdue_without_updates_and_clears_on_cancellation(
    spark, tmp_path, warehouse
):
    source = str(tmp_path / "raw")

    def get_breaches_after_update(update_id, day, order_id, status):
        timestamps = {
            "updated_at": parse_timestamp(f"2025-07-0{day}"),
            "created_at": parse_timestamp(f"2025-07-0{order_id}"),
        }
        append_raw_file(
            source,
            "order_updates",
            [
                {
                    "update_id": update_id,
                    "order_id": order_id,
                    "status": status,
                    **timestamps,
                }
            ],
        )
        return stream_late_shipments(spark, source, warehouse.location).select(
            "order_id", "days_waited", "breach"
        )

    assert_rows_equal(
        get_breaches_after_update(1, day=4, order_id=1, status="Processing"), []
    )
    assert_rows_equal(
        get_breaches_after_update(2, day=5, order_id=5, status="Processing"),
        [(1, 4, "overdue")],
    )
    assert_rows_equal(
        get_breaches_after_update(3, day=6, order_id=1, status="Cancelled"), []
    )


def test_items_match_late_arriving_order(spark, tmp_path, warehouse):
    timestamps = [
        "2025-01-01 00:00:00",
        "2025-01-04 00:00:00",
        "2025-01-04 00:00:01",
        "2024-12-31 23:59:59",
    ]
    items = [
        {"id": item_id, "order_id": 1, "user_id": 1, "created_at": parse_timestamp(ts)}
        for item_id, ts in enumerate(timestamps)
    ]
    source = write_shop(tmp_path / "raw", shop_order_items=items)

    def get_order_statuses():
        return stream_order_item_match(spark, source, warehouse.location).select(
            "item_id", "order_status"
        )

    assert_rows_equal(
        get_order_statuses(), [(0, None), (1, None), (2, None), (3, None)]
    )
    append_raw_file(
        source,
        "shop_orders",
        [
            {
                "order_id": 1,
                "user_id": 1,
                "status": "Shipped",
                "created_at": parse_timestamp(timestamps[0]),
            }
        ],
    )
    assert_rows_equal(
        get_order_statuses(), [(0, "Shipped"), (1, "Shipped"), (2, None), (3, None)]
    )


def test_stream_reads_partitioned_directory_or_catalog_table(
    spark, messy_shop, tmp_path
):
    spark.sql("CREATE DATABASE feeds")
    writer = read_table(spark, messy_shop, "order_updates").write.partitionBy("status")
    writer.saveAsTable(
        "feeds.order_updates", path=str(tmp_path / "order_updates.parquet")
    )
    for source in (str(tmp_path), "catalog:feeds"):
        assert_matches_sql(
            stream_feed_quality(spark, source), stream_feed_quality, messy_shop
        )


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse):
    source = str(tmp_path / "raw")
    message = {
        "update_id": 1,
        "updated_at": parse_timestamp("2025-07-01 10:59:59"),
        "order_id": 1,
        "status": "Shipped",
    }

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not warehouse.table("feed_quality").has_batch(batch_id):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_raw_file(source, "order_updates", [message])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_feed_quality,
            spark,
            source,
            warehouse.location,
            Pace(every="1 second"),
        )
        try:
            await_batch(0)
            append_raw_file(source, "order_updates", [message])
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows_equal(
        future.result().select("hour_start", "received", "redelivered"),
        [(parse_timestamp("2025-07-01 10:00"), 2, 1)],
    )


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path, warehouse):
    sale = {"order_id": 1, "created_at": parse_timestamp("2025-01-01")}
    source = write_shop(tmp_path / "raw", shop_order_items=[sale])
    stream_daily_revenue(spark, source, warehouse.location)
    os.utime(append_raw_file(source, "shop_order_items", [sale]), (10**9, 10**9))
    assert_rows_equal(
        stream_daily_revenue(spark, source, warehouse.location).select("item_count"),
        [(2,)],
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, empty_shop, warehouse):
    warehouse.table("daily_revenue").replace(spark.range(1), batch_id=5)
    with pytest.raises(FileNotFoundError, match="progress"):
        stream_daily_revenue(spark, empty_shop, warehouse.location)
