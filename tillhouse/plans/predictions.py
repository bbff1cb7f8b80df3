"""Jobs that train a model on data available before a cutoff and backtest it on later data.

Each job writes its predictions to a table of the same name, the fitted model to ``<name>_model`` if
it can score new rows, and evaluation metrics for the model and a simple baseline to ``<name>_quality``.
The reported ROC AUC treats scores within about one part in 2,000 as tied.

The logistic models are fitted exactly on all examples. On very large tables, a ``pooling_step`` of
about 0.25 reduces training cost by first averaging examples whose features match to within that step.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import day_of, is_before
from tillhouse.models import buying, clusters, forecast, recommender, risk
from tillhouse.models.evaluation import evaluate_scores
from tillhouse.operators.growth import compute_monthly_country_revenue
from tillhouse.operators.joins import skew_join
from tillhouse.rules import BACKTEST_START, DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.raw import read_table, read_tables
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS
from tillhouse.sources.warehouse import Warehouse


def churn_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
    pooling_step: float = 0.0,
) -> DataFrame:
    """Predict the probability that a customer is inactive for a full churn period, backtested on the latest period.

    Customers are scored on their features as of one churn period before ``as_of``; ``churned`` is
    the observed label. The baseline ranks customers by days of inactivity only.
    """
    warehouse = Warehouse(spark, output)
    cutoff = as_of - timedelta(rules.churn_days)
    cutoffs = [*buying.ChurnModel.training_cutoffs(cutoff, rules.churn_days), cutoff]
    with scratch_scope(spark):
        histories = materialize(
            buying.build_churn_histories(
                read_table(spark, source, ORDERS), cutoffs, rules.churn_days
            )
        )
        model = buying.ChurnModel.fit(
            histories.filter(~_matches_cutoff(cutoff)), pooling_step
        )
        model.save(warehouse, "churn_prediction_model")
        predictions = model.score(histories.filter(_matches_cutoff(cutoff)))
        metrics = evaluate_scores(
            predictions, "churned", model="churn_probability", baseline="days_inactive"
        )
        return _publish(
            warehouse,
            "churn_prediction",
            predictions,
            metrics.drop("mean_absolute_error"),
        )


def customer_value_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = BACKTEST_START,
    months: int = 6,
    pooling_step: float = 0.0,
) -> DataFrame:
    """Forecast each existing customer's net revenue for ``months`` months starting at the cutoff.

    The baseline is the customer's spend over the same number of months before the cutoff.
    """
    warehouse = Warehouse(spark, output)
    cutoffs = [*buying.ValueModel.training_cutoffs(cutoff, months), cutoff]
    with scratch_scope(spark):
        histories = materialize(
            buying.build_spend_histories(
                read_table(spark, source, ITEMS), cutoffs, months
            )
        )
        model = buying.ValueModel.fit(
            histories.filter(~_matches_cutoff(cutoff)), pooling_step
        )
        model.save(warehouse, "customer_value_forecast_model")
        predictions = model.score(histories.filter(_matches_cutoff(cutoff)))
        metrics = evaluate_scores(
            predictions, "actual_net", model="predicted_net", baseline="previous_net"
        )
        return _publish(warehouse, "customer_value_forecast", predictions, metrics)


def return_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = BACKTEST_START,
    pooling_step: float = 0.0,
) -> DataFrame:
    """Predict each item's return probability at the time of sale.

    The model is trained on price and on product and buyer return rates before the cutoff. It
    scores later items with a known outcome (kept or returned). The baseline is the product's
    return rate.
    """
    warehouse = Warehouse(spark, output)
    items = risk.build_item_return_examples(read_table(spark, source, ITEMS))
    output_columns = "item_id", "product_id"
    predictions = _backtest_risk(
        warehouse,
        "return_risk",
        items,
        risk.ITEM_RETURN,
        cutoff,
        pooling_step,
        *output_columns,
    )
    return predictions.withColumnRenamed("probability", "return_probability")


def late_shipment_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = BACKTEST_START,
    rules: Rules = DEFAULT_RULES,
    pooling_step: float = 0.0,
) -> DataFrame:
    """Predict each order's late shipment probability at the time it is placed.

    The model is trained on the country, weekday, hour, season and size of orders placed before the
    cutoff. It scores later orders that have shipped. The baseline is the country's late shipment rate.
    """
    warehouse = Warehouse(spark, output)
    name = "late_shipment_risk"
    with scratch_scope(spark):
        orders = materialize(
            risk.build_late_shipment_examples(
                *read_tables(spark, source, ORDERS, USERS), rules
            )
        )
        output_columns = "order_id", "country"
        predictions = _backtest_risk(
            warehouse,
            name,
            orders,
            risk.LATE_SHIPMENT,
            cutoff,
            pooling_step,
            *output_columns,
        )
        return predictions.withColumnRenamed("probability", "late_probability")


def customer_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    groups: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value instead of using fixed thresholds.

    Runs k-means on the log-transformed, standardised features. Clusters are numbered by recency,
    most recent buyers first. Results are deterministic for a given seed.
    """
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        customers = materialize(
            clusters.compute_customer_rfm(read_table(spark, source, ITEMS), as_of)
        )
        model = clusters.Clustering.fit(customers, groups, seed)
        model.save(warehouse, "customer_clusters_model")
        return warehouse.replace("customer_clusters", model.assign(customers))


def revenue_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = BACKTEST_START,
    months: int = 6,
    trend_months: int = 24,
) -> DataFrame:
    """Forecast monthly gross revenue per country starting at the cutoff, using trend and seasonality.

    Seasonality is estimated from the full history. The linear trend is fitted to the last ``trend_months``
    because growth is only locally linear. The baseline is seasonal naive: the same month a year earlier.
    """
    with scratch_scope(spark):
        history = materialize(
            compute_monthly_country_revenue(*read_tables(spark, source, ITEMS, USERS))
        )
        forecasts = materialize(
            forecast.forecast_revenue(history, cutoff, months, trend_months)
        )
        return _publish(
            Warehouse(spark, output),
            "revenue_forecast",
            forecasts,
            forecast.compute_forecast_errors(forecasts),
        )


def product_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = BACKTEST_START,
    length: int = 10,
    audiences: int = 96,
    max_influence: int = 20,
) -> DataFrame:
    """Recommend products that each customer has not yet bought, based on purchases by similar customers.

    The buyers of each of the top ``audiences`` products define a preference profile, and each customer is
    assigned the best match. An account's total purchase weight in a profile is capped at ``max_influence``.

    A recommendation list is a hit if the customer bought one of its products on or after the cutoff.
    The baseline recommends the best sellers that the customer has not bought.
    """
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        purchases = materialize(
            recommender.get_first_purchases(read_table(spark, source, ITEMS), cutoff)
        )
        train_df, test_df = (
            purchases.filter(condition).drop("known")
            for condition in (col("known"), ~col("known"))
        )
        model = recommender.Recommender.fit(train_df, length, audiences, max_influence)
        recommendations = warehouse.replace(
            "product_recommendations", model.recommend(train_df)
        )

        eval_df = materialize(skew_join(test_df, model.members, "user_id", "left_semi"))
        metrics = recommender.compute_hit_rates(
            eval_df,
            model=recommendations,
            baseline=model.baseline(eval_df).recommend(train_df),
        )
        warehouse.replace("product_recommendations_quality", metrics)
        return recommendations


def _matches_cutoff(cutoff: date) -> Column:
    return col("cutoff") == day_of(cutoff)


def _publish(
    warehouse: Warehouse, name: str, predictions: DataFrame, quality: DataFrame
) -> DataFrame:
    stored_df, _ = warehouse.replace_all(
        {name: predictions, f"{name}_quality": quality}
    )
    return stored_df


def _backtest_risk(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    kind: risk.RiskSpec,
    cutoff: date,
    pooling_step: float,
    *output_columns: str,
) -> DataFrame:
    is_train = is_before("created_at", cutoff)
    model = risk.RiskModel.fit_and_save(
        df.filter(is_train), kind, warehouse, f"{name}_model", pooling_step
    )
    predictions = model.score(df.filter(~is_train)).select(
        *output_columns, kind.outcome, "probability", "baseline"
    )
    predictions = warehouse.replace(name, predictions)
    warehouse.replace(
        f"{name}_quality",
        evaluate_scores(
            predictions, kind.outcome, model="probability", baseline="baseline"
        ),
    )
    return predictions.drop("baseline")
