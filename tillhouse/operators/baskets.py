"""Market basket analysis: association rules for products ordered together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize


def mine_association_rules(
    items: DataFrame, min_baskets: int, support_denominator: int
) -> DataFrame:
    """Return one association rule per product in each frequent itemset, with that product as the consequent.

    An itemset is frequent if it appears in at least ``min_baskets`` orders and has a support of at
    least ``1 / support_denominator``. Parallel FP-growth mines itemsets of any size without
    enumerating basket subsets. Products are deduplicated, so basket size is bounded by the catalogue.
    """
    valid_items = items.filter(all_not_null("order_id", "product_id"))
    baskets = materialize(
        valid_items.groupBy("order_id")
        .agg(collect_set("product_id").alias("items"))
        .drop("order_id")
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(basket_count / support_denominator), 1)
    # FP-growth rounds minSupport up to a count; subtract 0.5 so floating-point error cannot raise the threshold.
    raw_itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / basket_count, 1.0))
        .fit(baskets)
        .freqItemsets
    )
    itemsets = materialize(
        raw_itemsets.filter(col("freq") >= min_count).select(
            sort_array("items").alias("members"), "freq"
        )
    )

    members = col("members")
    consequents = (
        itemsets.filter(size(members) == 1)
        .select(members[0], "freq")
        .toDF("consequent", "with_consequent")
    )
    antecedents = itemsets.select(_format_product_list(members), "freq").toDF(
        "antecedent", "with_antecedent"
    )
    rules = itemsets.filter(size(members) > 1).withColumn(
        "consequent", explode(members)
    )
    rules = rules.withColumn(
        "antecedent", _format_product_list(array_remove(members, col("consequent")))
    )
    confidence = col("freq") / col("with_antecedent")
    return skew_join(
        skew_join(rules, antecedents, "antecedent"),
        consequents,
        "consequent",
        left_keys=rules,
    ).select(
        "antecedent",
        "consequent",
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("with_consequent") / basket_count)).alias("lift"),
    )


def _format_product_list(products: Column) -> Column:
    return array_join(products.cast("array<string>"), ",")
