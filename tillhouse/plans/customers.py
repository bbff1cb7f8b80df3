"""Customer value reports and the campaign audiences derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import campaigns, customers, rollups
from tillhouse.rules import DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.sources.raw import read_shop, read_table, read_tables
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS
from tillhouse.sources.warehouse import Warehouse


def customer_metrics(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute order counts, dates and amounts for every customer with an order, registered or not.

    Items are attributed to the user on their order and counted again for each duplicate order row. Net
    revenue excludes returns and cancellations; ``ticket_medio`` is the mean item price.
    """
    return customers.compute_purchase_metrics(
        *read_tables(spark, source, ORDERS, ITEMS), as_of
    )


def rfm_segments(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return metrics and recency, frequency and monetary (RFM) segments for every customer with an order."""
    return customers.with_segments(customer_metrics(spark, source, as_of), rules)


def rfm_segment_matrix(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate account counts and net revenue by segment combination, for sizing campaigns.

    Unlike in ``dim_customers_gold``, user and order rows are deduplicated.
    """
    return customers.build_segment_matrix(*read_shop(spark, source), as_of, rules)


def rfm_quintile_scores(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute RFM scores from 1 to 5 using quintiles over all customers instead of fixed thresholds.

    Ties get the same score, so quintiles can be uneven: all one-time buyers share a score.
    """
    return customers.compute_rfm_scores(
        *read_tables(spark, source, ORDERS, ITEMS), as_of
    )


def churn_base(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute days of inactivity and order row count per customer, the inputs to churn classification."""
    return customers.compute_order_activity(read_table(spark, source, ORDERS), as_of)


def net_revenue_by_user(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue per buyer, excluding returned and cancelled items."""
    return rollups.compute_net_revenue_by_user(read_table(spark, source, ITEMS))


def customer_status(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each customer with an order as churned, new or returning.

    A customer is churned after a full churn period without an order. Otherwise they are new with one
    order row and returning with more. Revenue is attributed to the user id on the item rows.
    """
    return customers.assign_lifecycle_status(
        *read_tables(spark, source, ORDERS, ITEMS), as_of, rules
    )


def churn_summary(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise customer counts and revenue by status: churned, new or returning."""
    return customers.summarise_status(customer_status(spark, source, as_of, rules))


def top_customers_by_country(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return the customers with the highest net revenue in each country.

    Buyers with an unknown country are ranked as one group. Ties are broken by ascending id.
    """
    return customers.get_top_customers_by_country(
        *read_tables(spark, source, ITEMS, USERS), limit
    )


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers by net revenue to show how concentrated it is among the top customers.

    Only customers with positive net revenue are included. Ties are broken by ascending id.
    """
    return customers.compute_revenue_concentration(read_table(spark, source, ITEMS))


def activation_audience(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Write and export the registered users who never ordered, deduplicated by email address.

    An address is excluded if any of its accounts has an order of any status. Campaign tools read
    the CSV files in the ``activation_audience_export`` directory, which contains only the latest run.
    """
    warehouse = Warehouse(spark, output)
    audience = campaigns.find_non_purchasers(
        *read_tables(spark, source, USERS, ORDERS), as_of
    )
    stored_df = warehouse.replace("activation_audience", audience)
    warehouse.export("activation_audience_export", stored_df)
    return stored_df


def campaign_holdout_sample(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    share: float = 0.1,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a deterministic campaign control group, stratified by recency segment.

    Returns one row per account. ``holdout`` flags a fraction ``share`` of each segment, to within one
    account. The same seed selects the same accounts regardless of the raw file layout.
    """
    return campaigns.assign_control_group(
        *read_tables(spark, source, USERS, ORDERS), as_of, share, seed, rules
    )
