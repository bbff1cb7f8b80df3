"""Tests for association rules, compared with brute-force itemset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.results import assert_rows_equal
from tests.shops import write_shop
from tillhouse.plans.sales import products_bought_together


@pytest.mark.parametrize(
    ("orders", "one_in", "needed"),
    [(200, 10_000, 3), (200, 30, 7), (2, 10, 3), (0, 10, 3)],
)
def test_rules_match_brute_force(spark, tmp_path, orders, one_in, needed):
    rng = random.Random(0)
    baskets = [
        rng.choices([-1, 2, 3, 9, 10, 11, 100], k=rng.randint(1, 7))
        for _ in range(orders)
    ]
    items = [
        {"order_id": order_id, "product_id": product}
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    source = write_shop(
        tmp_path, shop_order_items=[*items, {"order_id": -1}, {"product_id": 2}]
    )

    transactions = [sorted(set(basket)) for basket in baskets]
    itemset_counts = Counter(
        itemset
        for products in transactions
        for size in range(1, 8)
        for itemset in combinations(products, size)
    )
    expected = []
    for itemset, count in itemset_counts.items():
        for consequent in itemset if count >= needed and len(itemset) > 1 else ():
            antecedent_items = tuple(
                product for product in itemset if product != consequent
            )
            confidence = count / itemset_counts[antecedent_items]
            consequent_support = itemset_counts[consequent,] / orders
            antecedent = ",".join(map(str, antecedent_items))
            expected.append(
                (
                    antecedent,
                    consequent,
                    count,
                    count / orders,
                    confidence,
                    confidence / consequent_support,
                )
            )
    assert_rows_equal(products_bought_together(spark, source, one_in=one_in), expected)
