"""Co-occurrence counts against a brute-force count, with a basket far
larger than the others, and the basket jobs against SQL."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from marketlens import jobs
from marketlens.operators import cooccurrence
from marketlens.operators.cooccurrence import cooccurring_pairs
from marketlens.plans import basket
from tests.conftest import assert_matches_sql, assert_same_rows


def _brute(rows, min_count):
    baskets = {}
    for b, item in rows:
        if item is not None:
            baskets.setdefault(b, set()).add(item)
    counts = Counter()
    for items in baskets.values():
        for a, c in combinations(sorted(items), 2):
            counts[(a, c)] += 1
    return [(a, c, n) for (a, c), n in counts.items() if n >= min_count]


@pytest.mark.parametrize("block_items", [1, 3, 256])
@pytest.mark.parametrize("min_count", [1, 2, 3, 5])
def test_pairs_match_brute_force(spark, monkeypatch, block_items, min_count):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", block_items)
    rng = random.Random(block_items * 10 + min_count)
    rows = []
    for b in range(60):
        size = rng.choice([1, 2, 2, 3, 4, 6])
        rows += [(f"o{b}", f"p{rng.randrange(12)}") for _ in range(size)]
    # One basket holding a third of all rows, a repeated line and a NULL item.
    rows += [("hot", f"p{i % 15}") for i in range(len(rows) // 2)]
    rows += [(f"hot{b}", f"p{i}") for b in range(3) for i in range(b, 15)]
    rows += [("o1", None), rows[0]]
    df = spark.createDataFrame(rows, "basket string, item string")
    got = cooccurring_pairs(df, "basket", "item", min_count=min_count)
    assert_same_rows([tuple(r) for r in got.collect()], _brute(rows, min_count))


def test_copurchase_pairs_match_sql(spark, sf001):
    assert_matches_sql(jobs.product_copurchase_pairs(spark, sf001), sf001,
                       basket.PRODUCT_COPURCHASE_PAIRS_SQL)


def test_category_rules_match_sql(spark, sf001):
    assert_matches_sql(jobs.category_association_rules(spark, sf001), sf001,
                       basket.CATEGORY_ASSOCIATION_RULES_SQL)
