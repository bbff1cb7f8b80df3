"""Identity resolution: exact and fuzzy matching of accounts that may belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    lower,
    trim,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.text import composite_key, match_key
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rollups import get_account_ids
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.scratch import materialize


def link_accounts_by_key(account_keys: DataFrame) -> DataFrame:
    """Link each ``user_id`` to ``first_id``, the smallest ID with the same ``key``, omitting self-links.

    One edge per member is enough to connect a group of any size.
    """
    account_keys = account_keys.filter(all_not_null("key", "user_id"))
    groups = account_keys.groupBy("key").agg(
        F.min("user_id").alias("first_id"), F.max("user_id").alias("last_id")
    )
    shared_keys = groups.filter(col("first_id") < col("last_id")).drop("last_id")
    return skew_join(account_keys, shared_keys, "key", "inner").filter(
        col("user_id") != col("first_id")
    )


def resolve_customers(users: DataFrame) -> DataFrame:
    """Map each account to the smallest ID transitively linked to it by email or by name and postal code."""
    name_postal_key = composite_key(
        *map(match_key, ("first_name", "last_name", "postal_code"))
    )
    keys = explode(array(composite_key(match_key("email")), name_postal_key))
    edges = link_accounts_by_key(
        users.select(col("id").alias("user_id"), keys.alias("key"))
    )
    components = connected_components(
        edges.select("user_id", "first_id")
    ).withColumnRenamed("node", "user_id")
    return (
        get_account_ids(users)
        .join(components, "user_id", "left")
        .select(
            "user_id",
            coalesce("component", "user_id").alias("customer_id"),
            coalesce("size", lit(1)).alias("accounts"),
        )
    )


def map_orders_to_customers(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return registered users' orders, replacing ``user_id`` with the customer ID from ``resolve_customers``."""
    matched_orders = skew_join(
        orders, accounts.select("user_id", "customer_id"), "user_id", "inner"
    )
    return matched_orders.drop("user_id").withColumnRenamed("customer_id", "user_id")


def find_similar_names(users: DataFrame) -> DataFrame:
    """Find all account pairs with the same postal code and names within an edit distance of two.

    Names are deduplicated before comparison, and only matches are joined back to their accounts.
    """
    first_name, last_name, postal_code = map(
        trim, ("first_name", "last_name", "postal_code")
    )
    full_name = lower(concat(first_name, lit(" "), last_name))
    join_keys = ["block", "text"]
    valid_users = users.filter(
        all_not_null("id")
        & (first_name != "")
        & (last_name != "")
        & (postal_code != "")
    )
    account_names = valid_users.select(
        postal_code.alias("block"), full_name.alias("text"), "id"
    )
    distinct_names = materialize(
        account_names.groupBy(*join_keys).agg(
            (F.min("id") < F.max("id")).alias("shared")
        )
    )
    exact_matches = distinct_names.filter("shared").select(
        *join_keys, col("text").alias("other"), lit(0).alias("distance")
    )
    matches = materialize(find_similar_texts(distinct_names).unionByName(exact_matches))

    matched_names = matches.select(
        "block", explode(array("text", "other")).alias("text")
    )
    matched_accounts = materialize(
        skew_join(account_names, matched_names, join_keys, "left_semi").distinct()
    )
    left_accounts = skew_join(matched_accounts, matches, join_keys, "inner").select(
        "block", "other", "id", "distance"
    )
    right_accounts = matched_accounts.withColumnsRenamed(
        {"text": "other", "id": "other_id"}
    )
    return (
        skew_join(
            left_accounts,
            right_accounts,
            ["block", "other"],
            "inner",
            right_repeats=True,
        )
        .filter(col("id") != col("other_id"))
        .groupBy(
            least("id", "other_id").alias("user_id_a"),
            greatest("id", "other_id").alias("user_id_b"),
        )
        .agg(F.min("distance").cast("long").alias("distance"))
    )
