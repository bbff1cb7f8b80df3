"""Tests that holdout groups are unbiased and reproducible, and audience exports are readable by other tools."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, when

from tests.results import assert_rows_equal, fetch_sql_rows
from tests.shops import append_raw_file, write_shop
from tillhouse.jobs import JOBS, equivalent_sql
from tillhouse.operators.campaigns import flag_stratified_sample
from tillhouse.plans.customers import activation_audience, campaign_holdout_sample


@pytest.mark.parametrize("shop", ["sample_shop", "messy_shop", "empty_shop"])
def test_holds_out_ten_percent_of_each_segment(request, spark, shop):
    source = request.getfixturevalue(shop)
    accounts = campaign_holdout_sample(spark, source).collect()
    dimension_sql = equivalent_sql(JOBS["dim_customers_gold"])
    segments_sql = f"select distinct user_id, segmento_recencia from ({dimension_sql}) where user_id is not null"
    assert_rows_equal(
        [row[:2] for row in accounts], fetch_sql_rows(source, segments_sql)
    )

    assert all(row.holdout in (True, False) for row in accounts)
    holdout_counts = Counter(row.segmento_recencia for row in accounts if row.holdout)
    for segment, size in Counter(row.segmento_recencia for row in accounts).items():
        assert abs(holdout_counts[segment] - size / 10) < 1


def test_sample_depends_on_seed_not_partitioning_or_id_range(spark):
    df = spark.range(20_000).withColumn("stratum", when(col("id") % 3 > 0, 1))

    def get_sampled_ids(df, seed):
        return {
            row.id
            for row in flag_stratified_sample(df, "id", "stratum", 0.1, seed, "marked")
            .filter("marked")
            .collect()
        }

    sample = get_sampled_ids(df, seed=1)
    assert (
        get_sampled_ids(df.repartition(3).sortWithinPartitions(desc("id")), seed=1)
        == sample
    )
    assert len(sample & get_sampled_ids(df, seed=2)) == pytest.approx(200, abs=60)
    assert list(Counter(key // 2000 for key in sample).values()) == pytest.approx(
        [200] * 10, abs=60
    )


def read_exported_rows(warehouse):
    rows = []
    for path in Path(warehouse.location, "activation_audience_export").rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += [
                (row["email"], int(row["user_id"])) for row in csv.DictReader(csv_file)
            ]
    return rows


def test_audience_is_exported_as_csv_with_headers(spark, messy_shop, warehouse):
    audience_df = activation_audience(spark, messy_shop, warehouse.location)
    assert read_exported_rows(warehouse)
    assert_rows_equal(
        audience_df.select("email", "user_id"), read_exported_rows(warehouse)
    )


def test_next_export_excludes_users_who_have_purchased(spark, tmp_path, warehouse):
    # The email addresses are synthetic.
    users = [{"id": 1, "email": "a@shop.example"}, {"id": 2, "email": "b@shop.example"}]
    source = write_shop(tmp_path / "raw", shop_users=users)
    activation_audience(spark, source, warehouse.location)
    append_raw_file(
        source, "shop_orders", [{"order_id": 1, "user_id": 1, "status": "Complete"}]
    )
    activation_audience(spark, source, warehouse.location)
    assert read_exported_rows(warehouse) == [("b@shop.example", 2)]
