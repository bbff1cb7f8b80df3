"""Tests for raw table reads and warehouse storage guarantees."""

import random
from datetime import UTC, date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, trunc

from tests.results import assert_rows_equal
from tests.shops import parse_timestamp, write_shop
from tillhouse import Warehouse
from tillhouse.operators.changes import batch_to_changes
from tillhouse.scratch import materialize, scratch_scope, get_scratch_root
from tillhouse.session import run_in_parallel
from tillhouse.sources import keyed
from tillhouse.sources.feeds import split_into_batches
from tillhouse.sources.raw import SchemaError, read_table
from tillhouse.sources.warehouse import ValidationError

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def write_order(directory, **overrides):
    timestamp_array = pa.array([parse_timestamp("2025-01-01 23:30:00")])
    timestamps = dict.fromkeys(
        ["created_at", "shipped_at", "delivered_at", "returned_at"], timestamp_array
    )
    columns = {
        "order_id": [1],
        "user_id": [2],
        "status": ["Shipped"],
        **timestamps,
        "num_of_item": [3],
        **overrides,
    }
    included_columns = {
        name: values for name, values in columns.items() if values is not None
    }
    pq.write_table(pa.table(included_columns), directory / "shop_orders.parquet")
    return str(directory)


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tmp_path):
    source = write_order(tmp_path, user_id=["2"], shipped_at=None)
    with pytest.raises(
        SchemaError, match="user_id is string, expected bigint; shipped_at is missing"
    ):
        read_table(spark, source, "shop_orders")


def test_narrower_types_are_widened_and_extra_columns_ignored(
    shuffling_spark, tmp_path
):
    timestamp = parse_timestamp("2025-01-01 23:30:00")
    source = write_order(
        tmp_path,
        user_id=pa.array([2], pa.int32()),
        created_at=[timestamp.replace(tzinfo=UTC)],
        x=[0],
    )
    orders_df = read_table(shuffling_spark, source, "shop_orders")
    assert dict(orders_df.dtypes)["user_id"] == "bigint"
    assert_rows_equal(
        orders_df, [(1, 2, "Shipped", timestamp, timestamp, timestamp, timestamp, 3)]
    )


def test_reads_raw_table_from_catalog(spark, tmp_path):
    orders_df = read_table(spark, write_order(tmp_path), "shop_orders")
    spark.sql("CREATE DATABASE landing")
    orders_df.write.saveAsTable("landing.shop_orders")
    assert_rows_equal(
        read_table(spark, "catalog:landing", "shop_orders"), orders_df.collect()
    )


def test_supports_glob_characters_in_paths(spark, tmp_path):
    source = write_shop(tmp_path / "raw [a] {b}", shop_users=[{"id": 1}])
    warehouse = Warehouse(spark, str(tmp_path / "out [a] {b}"))
    warehouse.replace("ids", read_table(spark, source, "shop_users").select("id"))
    assert_rows_equal(warehouse.read("ids"), [(1,)])
    assert warehouse.table_names() == ["ids"]


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "numbers", spark.range(100).select(expr("1 div (id - 99)").alias("id"))
        )
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(1))
    old_paths = warehouse.table("numbers").published().paths()
    warehouse.replace("numbers", snapshot_df.select(col("id") + 5))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(warehouse.read("numbers"), [(5,)])
    assert warehouse.table("numbers").unused_folders() == old_paths


def test_table_is_not_published_when_validation_fails(spark, warehouse):
    with pytest.raises(ValidationError, match="3 rows"):
        warehouse.replace("numbers", spark.range(3).union(spark.range(3)), unique="id")
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    table = warehouse.table("numbers")
    staged_version = table.stage(spark.range(9))
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        staged_version.publish()
    assert_rows_equal(table.read(), [(0,)])


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("months", partition_by=col("month"))
    table.replace(
        spark.createDataFrame(
            [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], "month date, total long"
        )
    )
    table.replace(
        spark.createDataFrame([(None, 4)], "month date, total long"), [FEBRUARY, None]
    )
    assert_rows_equal(table.read(), [(JANUARY, 1), (None, 4)])
    assert_rows_equal(table.read([None]), [(None, 4)])
    assert_rows_equal(table.read([FEBRUARY]), [])
    warehouse.expose("months", "views")
    assert_rows_equal(spark.table("views.months"), [(JANUARY, 1), (None, 4)])


def test_period_view_prunes_partitions(spark, warehouse):
    table = warehouse.table("sales", partition_by=trunc("day", "month"))
    daily_totals = [
        (JANUARY.replace(day=9), 1),
        (FEBRUARY.replace(day=20), 2),
        (None, 3),
    ]
    version = table.replace(spark.createDataFrame(daily_totals, "day date, total long"))
    warehouse.expose("sales", "views")
    assert_rows_equal(
        spark.table("views.sales_by_period").drop("day"),
        [(1, JANUARY), (2, FEBRUARY), (3, None)],
    )

    # Corrupt February's file so the query fails unless that partition is pruned.
    (february_file,) = Path(*version.paths(version.folders_of([FEBRUARY]))).glob(
        "*.parquet"
    )
    february_file.write_text("not Parquet")
    assert_rows_equal(
        spark.table("views.sales_by_period")
        .filter(col("period") == JANUARY)
        .select("total"),
        [(1,)],
    )

    table.replace(spark.createDataFrame([], "day date, total long"))
    assert_rows_equal(spark.table("views.sales_by_period").select("period"), [])


def test_batch_append_is_idempotent_even_after_compaction(spark, warehouse):
    table = warehouse.table("log")
    for batch_id in (0, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    warehouse.compact("log")
    table.append(spark.range(1, 2), 1)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert len(table.published().folders) == 1


@pytest.mark.parametrize("fold_share", [0.25, 1000])
def test_keyed_table_keeps_latest_changes_regardless_of_arrival_order(
    spark, warehouse, monkeypatch, fold_share
):
    monkeypatch.setattr(keyed, "FOLD_SHARE", fold_share)
    monkeypatch.setattr(keyed, "MAX_PENDING_FOLDERS", 2)
    table = warehouse.keyed_table("stock", "id")
    table.load(
        spark.createDataFrame(
            [(key % 12, -1) for key in range(24)], "id long, batch int"
        )
    )
    arrival_order = random.Random(0).sample(range(5), k=5)
    for batch_id in [*arrival_order, arrival_order[0]]:
        batch_df = spark.range(batch_id, batch_id + 4, numPartitions=1).withColumn(
            "batch", lit(batch_id)
        )
        table.merge(
            batch_to_changes(
                batch_df, batch_id, deleted=(col("id") == 5) & (col("batch") == 4)
            )
        )

    expected = [(key, min(key, 4)) for key in range(8) if key != 5] + [
        (key, -1) for key in range(8, 12)
    ] * 2
    assert len(table.stored.published().folders) <= 3
    assert_rows_equal(table.read(spark.range(4, 6)), [(4, 4)])
    assert_rows_equal(warehouse.read("stock"), expected)
    warehouse.compact("stock")
    warehouse.expose("stock", "views")
    assert_rows_equal(warehouse.read("stock"), expected)
    assert_rows_equal(spark.table("views.stock"), expected)


def test_view_reflects_merges_and_overwrites(spark, warehouse):
    table = warehouse.keyed_table("stock", "id")
    table.load(spark.range(3).union(spark.range(2, 3)).withColumn("units", lit(0)))
    warehouse.expose("stock", "views")
    for units in (1, 2):
        table.put(
            spark.range(2).withColumn("units", lit(units)),
            batch_id=units,
            deleted=col("id") == 0,
        )
    assert_rows_equal(spark.table("views.stock"), [(1, 2), (2, 0), (2, 0)])

    warehouse.replace("numbers", spark.range(2), partition_by=col("id"))
    warehouse.expose("numbers", "views")
    warehouse.replace("numbers", spark.range(0), partition_by=col("id"))
    assert_rows_equal(spark.table("views.numbers").select("id"), [])


def test_auto_compaction_limits_folder_count_without_rewriting_large_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.table.MAX_APPENDED_FOLDERS", 4)
    table = warehouse.table("log")
    table.append(spark.range(-50_000, 0, numPartitions=1))
    (large_folder,) = table.published().folders
    for batch_id in range(18):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        version = table.published()
        assert (
            version.number == batch_id + 2
            and len(version.folders) <= 4
            and version.folders[0] == large_folder
        )
    assert_rows_equal(
        table.read().filter("id >= -1"), [(number,) for number in range(-1, 18)]
    )


def test_batches_include_each_message_exactly_once(spark):
    feed_df = spark.createDataFrame(
        [(-9,), (1,), (2,), (2,), (2**63 - 1,)], "update_id long"
    )
    assert_rows_equal(
        [
            row
            for batch_df in split_into_batches(feed_df, 3)
            for row in batch_df.collect()
        ],
        feed_df.collect(),
    )
    assert split_into_batches(feed_df.limit(0), 3) == []


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope(spark) as retain:
        retained_dir = get_data_dir(retain(spark.range(3)))
        (scoped_dir,) = map(
            get_data_dir, run_in_parallel(spark, lambda: materialize(spark.range(3)))
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and retained_dir.exists() and not scoped_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
