"""Market-basket mining against a plain Python enumeration."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cartwise.operators import baskets


def python_itemsets(lines, share):
    by_order = {}
    for order_id, product_id in lines:
        by_order.setdefault(order_id, set())
        if product_id is not None:
            by_order[order_id].add(product_id)
    n = len(by_order)
    least = baskets.min_count(n, share)
    found = {}
    level = {frozenset([p]) for b in by_order.values() for p in b}
    size = 1
    while level:
        counts = Counter()
        for b in by_order.values():
            for cand in level:
                if cand <= b:
                    counts[cand] += 1
        keep = {s: c for s, c in counts.items() if c >= least}
        found.update(keep)
        size += 1
        items = sorted({p for s in keep for p in s})
        level = {
            frozenset(c) for c in combinations(items, size)
            if all(frozenset(sub) in keep for sub in combinations(c, size - 1))
        }
    return n, found


def _lines_df(spark, lines):
    return spark.createDataFrame(lines, "order_id bigint, product_id bigint")


# Made-up baskets: a repeated line, a NULL product, an order with only a NULL product.
SMALL = [
    (1, 10), (1, 20), (1, 30), (1, 30),
    (2, 10), (2, 20),
    (3, 10), (3, 20), (3, 30),
    (4, 20), (4, None),
    (5, None),
    (6, 10), (6, 30), (6, 40),
]


def test_min_count_is_exact():
    assert baskets.min_count(1000, Fraction(2, 1000)) == 2
    assert baskets.min_count(1001, Fraction(2, 1000)) == 3
    assert baskets.min_count(0, Fraction(1, 1000)) == 0


@pytest.mark.parametrize("share", [Fraction(1, 3), Fraction(1, 2)])
def test_itemsets_small(spark, share):
    n, want = python_itemsets(SMALL, share)
    got = baskets.frequent_itemsets(_lines_df(spark, SMALL), share).collect()
    assert {frozenset(r["items"]): r["order_count"] for r in got} == want
    for r in got:
        assert r["items"] == sorted(r["items"]) and r["size"] == len(r["items"])
        assert r["support"] == r["order_count"] / n


def test_pairs_and_rules_small(spark):
    share = Fraction(1, 3)
    n, sets = python_itemsets(SMALL, share)
    df = _lines_df(spark, SMALL)
    pairs = {(r["product_a"], r["product_b"]): r for r in baskets.pair_cooccurrence(df, share).collect()}
    want_pairs = {tuple(sorted(s)): c for s, c in sets.items() if len(s) == 2}
    assert {k: r["pair_orders"] for k, r in pairs.items()} == want_pairs
    for (a, b), r in pairs.items():
        sa, sb = sets[frozenset([a])] / n, sets[frozenset([b])] / n
        assert r["lift"] == pytest.approx((r["pair_orders"] / n) / (sa * sb))
    rules = baskets.association_rules(baskets.frequent_itemsets(df, share)).collect()
    want = set()
    for s, c in sets.items():
        if len(s) < 2:
            continue
        for x in s:
            conf = c / sets[s - {x}]
            if conf >= 0.2:
                want.add((tuple(sorted(s - {x})), x))
    assert {(tuple(r["antecedent"]), r["consequent"]) for r in rules} == want


def test_itemsets_on_prior_lines(spark, data_root):
    path = f"{data_root}/sf0.001/order_products_prior.parquet"
    t = pq.read_table(path, columns=["order_id", "product_id"]).to_pylist()
    lines = [(r["order_id"], r["product_id"]) for r in t]
    share = Fraction(2, 100)
    _, want = python_itemsets(lines, share)
    got = baskets.frequent_itemsets(spark.read.parquet(path), share).collect()
    assert {frozenset(r["items"]): r["order_count"] for r in got} == want


def test_rule_exactly_at_the_threshold_stays(spark):
    # Made-up baskets: product 2 is in exactly one of the five baskets that hold product 1, of 50 in all.
    lines = [(i, 1) for i in range(5)] + [(0, 2)] + [(i, 3) for i in range(5, 50)]
    df = spark.createDataFrame(lines, "order_id long, product_id long")
    rules = baskets.association_rules(baskets.frequent_itemsets(df, Fraction(1, 50))).collect()
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == {((1,), 2), ((2,), 1)}
