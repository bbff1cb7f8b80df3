"""Tests that the bytes read by a small incremental batch do not grow with the size of the history."""

import pytest
from pyspark.sql.functions import expr

from tests.shops import parse_timestamp, append_raw_file
from tillhouse.jobs import JOBS
from tillhouse.sources.schemas import SCHEMAS

HISTORY_ROWS = 600_000
FEED_BY_JOB = {
    "monthly_revenue_restated": "item_updates",
    "customer_metrics_incremental": "item_updates",
    "stream_daily_revenue": "shop_order_items",
    "stream_customer_recency": "shop_orders",
    "stream_order_item_match": "shop_orders",
    "stream_late_shipments": "order_updates",
    "stream_feed_quality": "order_updates",
}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write five years of synthetic orders, each shipped immediately and with its own item and customer."""
    history_dir = tmp_path_factory.mktemp("history")
    timestamp_expr = "timestamp_ntz '2020-01-01' + id * interval 263 seconds"
    column_exprs = {
        **{
            key: f"xxhash64('{key}', id)"
            for key in ("id", "order_id", "user_id", "update_id")
        },
        **dict.fromkeys(["created_at", "shipped_at", "updated_at"], timestamp_expr),
        **{"status": "'Shipped'", "sale_price": "id / 7", "country": "'Valdoria'"},
    }
    for table in ("shop_users", "shop_orders", "shop_order_items", "order_updates"):
        columns = [
            expr(column_exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table]
        ]
        spark.range(HISTORY_ROWS).select(*columns).write.parquet(
            str(history_dir / f"{table}.parquet")
        )
    return history_dir


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_batch_with_one_late_row_reads_less_than_one_history_column(
    spark, history, tmp_path, name
):
    session = spark.newSession()
    source = tmp_path / "raw"
    feed = FEED_BY_JOB[name]
    # Use small Parquet pages so this dataset behaves like a large table.
    session.conf.set("parquet.page.row.count.limit", "500")
    for table in (
        ["order_updates"]
        if feed == "order_updates"
        else ["shop_users", "shop_orders", "shop_order_items"]
    ):
        for path in (history / f"{table}.parquet").glob("*.parquet"):
            (source / path.parent.name).mkdir(parents=True, exist_ok=True)
            (source / path.parent.name / path.name).hardlink_to(path)
    for table in ("order_updates", "item_updates"):
        append_raw_file(source, table, [])

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def run_and_measure_bytes_read():
        bytes_before = get_total_bytes_read()
        JOBS[name](session, str(source), str(tmp_path / "warehouse"))
        return get_total_bytes_read() - bytes_before

    column_bytes = 8 * HISTORY_ROWS
    assert run_and_measure_bytes_read() > column_bytes
    existing_row = (
        spark.read.parquet(str(history / "shop_order_items.parquet")).first().asDict()
    )
    append_raw_file(
        source,
        feed,
        [
            {
                **existing_row,
                "update_id": 1,
                "updated_at": parse_timestamp("2021-06-01"),
                "status": "Returned",
            }
        ],
    )
    bytes_with_batch = run_and_measure_bytes_read()
    bytes_without_batch = run_and_measure_bytes_read()
    assert 0 < bytes_with_batch - bytes_without_batch < 0.75 * column_bytes
