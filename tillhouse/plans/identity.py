"""Identity resolution jobs that link accounts belonging to the same person."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models import linkage
from tillhouse.operators.customers import segment_customers
from tillhouse.operators.identity import (
    map_orders_to_customers,
    resolve_customers,
    find_similar_names,
)
from tillhouse.rules import DEFAULT_RULES, EXTRACT_DATE, Rules
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.raw import read_shop, read_table
from tillhouse.sources.schemas import USERS
from tillhouse.sources.warehouse import Warehouse


def customer_identity_clusters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the account-to-customer mapping, linking accounts transitively.

    Accounts match on email, or on name and postal code, using trimmed, case-insensitive
    comparison. The customer id is the smallest account id in the cluster.
    """
    with scratch_scope(spark):
        customers = resolve_customers(read_table(spark, source, USERS))
        return Warehouse(spark, output).replace("customer_identity_clusters", customers)


def resolved_customer_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write order counts, net revenue and RFM segments per resolved customer instead of per account.

    Someone who returns with a second account appears as one churned and one new customer in
    ``dim_customers_gold``. This job aggregates all accounts of each ``customer_identity_clusters`` customer.
    """
    users, orders, items = read_shop(spark, source)
    with scratch_scope(spark):
        accounts = materialize(resolve_customers(users))
        canonical_accounts = accounts.filter(col("user_id") == col("customer_id")).drop(
            "customer_id"
        )
        mapped_orders = materialize(
            map_orders_to_customers(
                orders.select("order_id", "user_id", "status", "created_at"), accounts
            )
        )
        segments = segment_customers(
            canonical_accounts, mapped_orders, items, as_of, rules
        )
        segments = segments.withColumnRenamed("user_id", "customer_id")
        return Warehouse(spark, output).replace("resolved_customer_segments", segments)


def similar_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match account names within each postal code to find pairs that exact matching misses.

    Returns every pair whose full names have an edit distance of at most two, with that ``distance``.
    """
    with scratch_scope(spark) as persist_result:
        return persist_result(find_similar_names(read_table(spark, source, USERS)))


def probable_same_person(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write candidate account pairs with their match probability, for review before merging.

    Each pair records why it is a candidate, and whether each field is the same, close or different.
    All rows of a duplicate id are considered. Accounts connected by likely matches share a ``group_id``,
    so large groups do not need a row for every pair. The weights are learned from the accounts by
    unsupervised training and saved as ``probable_same_person_model``.
    """
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        profiles = materialize(
            linkage.build_account_profiles(read_table(spark, source, USERS), rules)
        )
        candidates = materialize(linkage.generate_candidate_pairs(profiles))
        model = linkage.LinkageModel.fit(
            candidates, linkage.sample_random_pairs(profiles)
        )
        model.save(warehouse, "probable_same_person_model")
        scored_pairs = candidates.withColumn("match_probability", model.probability())
        scored_pairs = linkage.assign_match_groups(
            materialize(linkage.select_best_match_per_pair(scored_pairs))
        )
        scored_pairs = scored_pairs.withColumnsRenamed(
            {field: f"{field}_match" for field in linkage.COMPARISON_FIELDS}
        )
        return warehouse.replace("probable_same_person", scored_pairs)
