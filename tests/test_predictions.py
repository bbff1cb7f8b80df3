"""Tests that models match or beat baselines on an out-of-time holdout, avoid leakage, and can be saved and reloaded."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.results import assert_rows_equal, fetch_sql_rows
from tests.shops import parse_timestamp, generate_messy_tables, write_shop
from tillhouse.models import buying, clusters, risk
from tillhouse.models.logistic import Logistic
from tillhouse.models.recommender import Recommender
from tillhouse.plans import predictions
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import read_table

NET_PRICE_SQL = "if(status in ('Returned', 'Cancelled'), 0, ifnull(sale_price, 0))"
COUNTRY_SQL = (
    "(select min(upper(trim(country, ' '))) from shop_users u where u.id = user_id)"
)
SETTLED_ITEMS_SQL = """
    select id, product_id, status = 'Returned'
    from shop_order_items where id is not null and status in ('Complete', 'Returned') and created_at {} '2025-01-01'
"""
SHIPPED_ORDERS_SQL = f"""
    select order_id, {COUNTRY_SQL}, shipped_at::date - created_at::date > 3
    from (select order_id, min(columns(['user_id', 'created_at', 'shipped_at'])) from shop_orders group by all)
    where shipped_at is not null and created_at {{}} '2025-01-01'
"""

# Reference SQL for each job's output, excluding the prediction in the last column.
FACTS_SQL_BY_JOB = {
    predictions.churn_prediction: """
        select user_id, date '2025-04-02' - (max(created_at) filter (created_at < '2025-04-02'))::date as silence,
               count() filter (created_at >= '2025-04-02' and created_at < '2025-07-01') = 0
        from shop_orders where user_id is not null group by user_id having silence is not null
    """,
    predictions.customer_value_forecast: f"""
        select user_id,
               fsum(if(created_at >= '2024-07-01' and created_at < '2025-01-01', {NET_PRICE_SQL}, 0)),
               fsum(if(created_at >= '2025-01-01' and created_at < '2025-07-01', {NET_PRICE_SQL}, 0))
        from shop_order_items where user_id is not null group by user_id having min(created_at) < '2025-01-01'
    """,
    predictions.customer_clusters: f"""
        select user_id, date '2025-07-01' - max(created_at)::date, count(distinct order_id), fsum({NET_PRICE_SQL})
        from shop_order_items
        where user_id is not null and order_id is not null and created_at < '2025-07-01' group by user_id
    """,
    predictions.revenue_forecast: f"""
        select country, target, fsum(if(month = target, price, 0)), fsum(if(month = target - interval 1 year, price, 0))
        from (
            select {COUNTRY_SQL} as country, date_trunc('month', created_at) as month, ifnull(sale_price, 0) as price,
                   make_date(2025, unnest(range(1, 7)), 1) as target
            from shop_order_items where order_id is not null
        )
        group by all having min(month) < '2025-01-01'
    """,
    predictions.return_risk: SETTLED_ITEMS_SQL.format(">="),
    predictions.late_shipment_risk: SHIPPED_ORDERS_SQL.format(">="),
}


def run_and_check_facts(job, spark, source, warehouse):
    result_df = job(spark, source, warehouse.location)
    assert_rows_equal(
        result_df.select(result_df.columns[:-1]),
        fetch_sql_rows(source, FACTS_SQL_BY_JOB[job]),
    )
    return result_df


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_quality_metric(warehouse, job, metric):
    return dict(
        warehouse.read(f"{job.__name__}_quality").select("scorer", metric).collect()
    )


def assert_auc_scores(warehouse, job, labels, model_scores, baseline_scores, slack):
    """Assert that model AUC is at least baseline AUC minus ``slack``, and that both match the stored quality report."""
    aucs = {
        "model": area_under_roc(labels, model_scores),
        "baseline": area_under_roc(labels, baseline_scores),
    }
    assert aucs["model"] >= aucs["baseline"] - slack
    assert read_quality_metric(warehouse, job, "area_under_roc") == pytest.approx(
        aucs, abs=0.002
    )


@pytest.mark.parametrize("job", FACTS_SQL_BY_JOB)
def test_every_row_of_messy_data_gets_a_prediction(spark, messy_shop, warehouse, job):
    assert all(
        row[-1] >= 0
        for row in run_and_check_facts(job, spark, messy_shop, warehouse).collect()
    )


def test_churn_prediction_auc_and_calibration(spark, sample_shop, warehouse):
    job = predictions.churn_prediction
    scored_df = run_and_check_facts(job, spark, sample_shop, warehouse)
    pdf = to_pandas(scored_df)
    assert_auc_scores(
        warehouse,
        job,
        pdf.churned,
        pdf.churn_probability,
        pdf.days_inactive,
        slack=0.01,
    )
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.05)

    histories_df = buying.build_churn_histories(
        read_table(spark, sample_shop, "shop_orders"), [date(2025, 4, 2)], 90
    )
    assert_rows_equal(
        buying.ChurnModel.load(warehouse, "churn_prediction_model").score(histories_df),
        scored_df.collect(),
    )


def test_customer_value_forecast_beats_previous_half_year_baseline(
    spark, sample_shop, warehouse
):
    job = predictions.customer_value_forecast
    scored_df = run_and_check_facts(job, spark, sample_shop, warehouse)
    pdf = to_pandas(scored_df)
    assert_auc_scores(
        warehouse, job, pdf.actual_net > 0, pdf.predicted_net, pdf.previous_net, slack=0
    )
    assert (pdf.predicted_net - pdf.actual_net).abs().mean() < (
        pdf.previous_net - pdf.actual_net
    ).abs().mean()

    histories_df = buying.build_spend_histories(
        read_table(spark, sample_shop, "shop_order_items"), [date(2025, 1, 1)], 6
    )
    assert_rows_equal(
        buying.ValueModel.load(warehouse, "customer_value_forecast_model").score(
            histories_df
        ),
        scored_df.collect(),
    )


def test_return_risk_auc_and_calibration(spark, sample_shop, warehouse):
    job = predictions.return_risk
    scored_df = run_and_check_facts(job, spark, sample_shop, warehouse)
    train = fetch_sql_rows(sample_shop, SETTLED_ITEMS_SQL.format("<"))
    train = pd.DataFrame(train, columns=["item_id", "product_id", "returned"])
    pdf = to_pandas(scored_df)
    baseline = pdf.product_id.map(train.groupby("product_id").returned.mean()).fillna(
        train.returned.mean()
    )
    assert_auc_scores(
        warehouse, job, pdf.returned, pdf.return_probability, baseline, slack=0.02
    )
    assert pdf.return_probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.05)

    model = risk.RiskModel.load(warehouse, "return_risk_model", risk.ITEM_RETURN)
    unseen_df = spark.createDataFrame(
        [(-1, None, None)], "product_id long, user_id long, sale_price double"
    )
    assert 0 < model.score(unseen_df).first().probability < 1


def test_late_shipment_risk_auc(spark, sample_shop, warehouse):
    job = predictions.late_shipment_risk
    scored_df = run_and_check_facts(job, spark, sample_shop, warehouse)
    train = pd.DataFrame(
        fetch_sql_rows(sample_shop, SHIPPED_ORDERS_SQL.format("<")),
        columns=["order_id", "country", "late"],
    )
    pdf = to_pandas(scored_df)
    baseline = pdf.country.map(train.groupby("country").late.mean()).fillna(
        train.late.mean()
    )
    assert_auc_scores(
        warehouse, job, pdf.late, pdf.late_probability, baseline, slack=0.02
    )


def test_clusters_are_compact_converged_and_reproducible(spark, sample_shop, warehouse):
    clustered_df = run_and_check_facts(
        predictions.customer_clusters, spark, sample_shop, warehouse
    )
    pdf = to_pandas(clustered_df)
    log_features = np.log1p(pdf[list(clusters.MEASURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(pdf.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.cluster_id].sum()
        <= 0.35 * (points**2).to_numpy().sum()
    )

    refitted_model = clusters.Clustering.fit(
        clustered_df.drop("cluster_id").repartition(5), groups=5, seed=0
    )
    assert refitted_model == clusters.Clustering.load(
        warehouse, "customer_clusters_model"
    )


def test_revenue_forecast_beats_previous_year_baseline(spark, sample_shop, warehouse):
    job = predictions.revenue_forecast
    forecasts_df = run_and_check_facts(job, spark, sample_shop, warehouse)
    totals = to_pandas(forecasts_df).groupby("month").sum(numeric_only=True)
    errors = {
        "model": sum(abs(totals.forecast - totals.actual)),
        "baseline": sum(abs(totals.last_year - totals.actual)),
    }
    assert errors["model"] < errors["baseline"]
    assert read_quality_metric(
        warehouse, job, "absolute_error_of_shop"
    ) == pytest.approx(errors)


@pytest.mark.parametrize("shop", ["sample_shop", "messy_shop"])
def test_recommendations_are_top_k_unpurchased_products(
    request, spark, warehouse, shop
):
    job = predictions.product_recommendations
    source = request.getfixturevalue(shop)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_sql = """
        select user_id, product_id, min(created_at) < '2025-01-01' from shop_order_items
        where user_id is not null and product_id is not null and created_at is not null group by all
    """
    for user_id, product_id, is_before_cutoff in fetch_sql_rows(source, purchases_sql):
        (train_purchases if is_before_cutoff else holdout_purchases)[user_id].add(
            product_id
        )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in job(spark, source, warehouse.location).orderBy("list_rank").collect():
        recommendations[row.user_id].append(row)

    assert recommendations.keys() <= train_purchases.keys()
    hits = Counter(model=0, baseline=0)
    for user_id, products in train_purchases.items():
        recommended_ids = {row.product_id for row in recommendations[user_id]}
        scores = [row.score for row in recommendations[user_id]]
        baseline = [
            product
            for product in best_sellers[: len(products) + 10]
            if product not in products
        ][:10]
        assert [row.list_rank for row in recommendations[user_id]] == list(
            range(1, len(baseline) + 1)
        )
        assert (
            len(recommended_ids - products) == len(baseline)
            and recommended_ids <= buyer_counts.keys()
        )
        assert scores == sorted(scores, reverse=True)
        hits["model"] += not holdout_purchases[user_id].isdisjoint(recommended_ids)
        hits["baseline"] += not holdout_purchases[user_id].isdisjoint(baseline)
    assert read_quality_metric(warehouse, job, "hits") == hits
    if shop == "sample_shop":
        assert hits["model"] > 1.1 * hits["baseline"]


def test_recommender_learns_separate_preferences_for_many_audiences(spark):
    # In each of 70 niches, 20 customers bought the best seller and 19 of them also bought its companion product.
    niches_df = spark.range(70 * 39).selectExpr("id div 39 AS niche", "id % 39 AS n")
    purchases_df = niches_df.selectExpr(
        "niche * 20 + n % 20 AS user_id", "niche + n div 20 * 1000 AS product_id"
    )
    recommendations_df = Recommender.fit(
        purchases_df, length=1, audiences=70, max_influence=20
    ).recommend(purchases_df)
    expected = [(niche * 20 + 19, niche + 1000) for niche in range(70)]
    assert_rows_equal(
        recommendations_df.where("user_id % 20 = 19").select("user_id", "product_id"),
        expected,
    )


@pytest.mark.parametrize("pooling_step", [0, 0.25])
def test_logistic_regression_learns_from_single_positive_example(spark, pooling_step):
    model = Logistic.fit(
        spark.range(20), {"size": col("id") / 10}, col("id") == 19, pooling_step
    )
    assert model.weights[0] > 0.5


PREDICTED_COLUMNS = {
    predictions.churn_prediction: ["user_id", "churn_probability"],
    predictions.customer_value_forecast: ["user_id", "predicted_net"],
    predictions.return_risk: ["item_id", "product_id", "return_probability"],
    predictions.late_shipment_risk: ["order_id", "late_probability"],
    predictions.revenue_forecast: ["country", "month", "forecast"],
    predictions.product_recommendations: [
        "user_id",
        "list_rank",
        "product_id",
        "score",
    ],
}


def perturb_future_data(tables, job):
    """Return a copy of ``tables``, altering or removing the post-cutoff data that must not leak into ``job``."""
    cutoff = parse_timestamp(
        "2025-04-02" if job is predictions.churn_prediction else "2025-01-01"
    )
    orders, items = tables["shop_orders"], tables["shop_order_items"]

    def is_before_cutoff(row):
        return row["created_at"] is not None and row["created_at"] < cutoff

    if job is predictions.return_risk:
        flipped_status = {"Complete": "Returned", "Returned": "Complete"}
        items = [
            (
                row
                if is_before_cutoff(row)
                else {**row, "status": flipped_status.get(row["status"])}
            )
            for row in items
        ]
    elif job is predictions.late_shipment_risk:
        train_order_ids = {row["order_id"] for row in orders if is_before_cutoff(row)}
        overrides = {"shipped_at": parse_timestamp("2030-01-01"), "status": "Returned"}
        orders = [
            (
                {**row, **overrides}
                if row["shipped_at"] and row["order_id"] not in train_order_ids
                else row
            )
            for row in orders
        ]
    else:
        orders, items = list(filter(is_before_cutoff, orders)), list(
            filter(is_before_cutoff, items)
        )
    return {**tables, "shop_orders": orders, "shop_order_items": items}


@pytest.mark.parametrize("job", PREDICTED_COLUMNS)
def test_post_cutoff_data_does_not_leak_into_predictions(
    shuffling_spark, messy_shop, tmp_path, job
):
    perturbed_shop = write_shop(
        tmp_path, **perturb_future_data(generate_messy_tables(), job)
    )
    *key_cols, prediction_col = PREDICTED_COLUMNS[job]

    def predict(source):
        return (
            job(shuffling_spark, source)
            .select(*key_cols, F.round(prediction_col, 7))
            .collect()
        )

    original, perturbed = run_in_parallel(
        shuffling_spark, lambda: predict(messy_shop), lambda: predict(perturbed_shop)
    )
    assert original and all(
        0 <= row[-1] <= (1 if prediction_col.endswith("probability") else 1e9)
        for row in original
    )
    assert_rows_equal(original, perturbed)


@pytest.mark.parametrize("job", [*PREDICTED_COLUMNS, predictions.customer_clusters])
def test_prediction_jobs_handle_empty_and_minimal_history(
    spark, empty_shop, tmp_path, job
):
    sales = [
        {"id": i, "order_id": i, "user_id": 1, "product_id": i, "status": "Complete"}
        | dict.fromkeys(["created_at", "shipped_at"], parse_timestamp(day))
        for i, day in enumerate(["2024-12-31", "2025-02-01"])
    ]
    minimal_shop = write_shop(tmp_path, shop_orders=sales, shop_order_items=sales)
    empty_df, minimal_df = run_in_parallel(
        spark, lambda: job(spark, empty_shop), lambda: job(spark, minimal_shop)
    )
    assert empty_df.dtypes == minimal_df.dtypes and empty_df.isEmpty()
    expected_count = {
        predictions.revenue_forecast: 6,
        predictions.product_recommendations: 0,
    }.get(job, 1)
    assert [row[-1] >= 0 for row in minimal_df.collect()] == [True] * expected_count
