"""Tests that approximate aggregations stay within their documented error bounds."""

import math

import pytest

from tests.results import fetch_sql_rows
from tillhouse.plans import estimates
from tillhouse.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS


@pytest.fixture(params=["sample_shop", "messy_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_profile_has_exact_null_counts_and_approx_distinct_counts(spark, shop):
    expected = {}
    for table in (USERS, ORDERS, ITEMS):
        for column in SCHEMAS[table].names:
            counts_sql = f"select count(), count({column}), count(distinct {column}) from {table}"
            ((row_count, non_null_count, distinct_count),) = fetch_sql_rows(
                shop, counts_sql
            )
            expected[table, column] = (
                row_count,
                row_count - non_null_count,
                approx_count(distinct_count),
            )
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_column_profile(spark, shop).collect()
    } == expected


def test_active_customers_are_deduplicated_at_each_grain(spark, shop):
    periods_sql = """
        select grain, if(grain = 'all', null, date_trunc(grain, created_at)::date), count(), count(distinct user_id)
        from (select *, unnest(['month', 'quarter', 'year', 'all']) as grain from shop_orders)
        where user_id is not null and created_at is not null
        group by all
    """
    expected = {
        (grain, start): (order_count, approx_count(customer_count))
        for grain, start, order_count, customer_count in fetch_sql_rows(
            shop, periods_sql
        )
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_active_customers(spark, shop).collect()
    } == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, shop):
    orders_sql = """
        select date_trunc('month', min(created_at))::date as month, round(fsum(sale_price), 2) as value
        from shop_order_items
        where order_id is not null and sale_price is not null and created_at is not null
          and ifnull(status, '') not in ('Returned', 'Cancelled')
        group by order_id
    """
    values_by_month = dict(
        fetch_sql_rows(
            shop,
            f"select month, list(value order by value) from ({orders_sql}) group by month",
        )
    )
    actual = estimates.approx_order_value_quantiles(spark, shop).collect()
    assert {row.month: row.order_count for row in actual} == {
        month: len(values) for month, values in values_by_month.items()
    }
    for month, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count + 1)
            assert (
                values_by_month[month][max(min_rank, 1) - 1]
                <= estimate
                <= values_by_month[month][min(max_rank, count) - 1]
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, shop):
    keys_sql = "unpivot (select user_id, order_id, product_id from shop_order_items) on columns(*)"
    exact_counts = {
        row[:2]: row[2]
        for row in fetch_sql_rows(
            shop, f"select name, value, count() from ({keys_sql}) group by all"
        )
    }
    ((total_rows,),) = fetch_sql_rows(shop, "select count() from shop_order_items")
    actual = estimates.approx_heavy_keys(spark, shop).collect()
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    }
    for row in actual:
        assert exact_counts[row[:2]] >= 0.005 * total_rows
        assert abs(row.approx_rows - exact_counts[row[:2]]) <= 0.002 * total_rows
        assert row.total_rows == total_rows
