"""Features as of an order, nearly equal names, line files and the effect of bad rows, on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

from cartwise.operators import rules, similar_names
from cartwise.plans import validation
from tests.test_golden import ORDERS, PRIOR, TRAIN, make_sources


def features(events, lines):
    """What each user's latest order could know, looked up event by event."""
    placed = {}
    for _, order, user, at, *_ in events:
        placed[order] = min(placed.get(order, (at, user)), (at, user))
    users, bought = defaultdict(list), defaultdict(set)
    for order, (at, user) in placed.items():
        users[user].append((at, order))
    for order, product, *_ in lines:
        if order in placed:
            bought[order].add(product)
    sold, out = [], set()
    for own in users.values():
        before = set()
        for at, order in sorted(own):
            sold += [(at, product, product in before) for product in bought[order]]
            before |= bought[order]
    for user, own in users.items():
        own.sort()
        at, target = own[-1]
        for product in {p for _, order in own[:-1] for p in bought[order]}:
            held = [i for i, (_, order) in enumerate(own[:-1]) if product in bought[order]]
            known = [again for moment, p, again in sold if p == product and moment < at]
            rate = sum(known) / len(known) if known else None
            out.add((target, user, product, len(held), len(own) - 1 - held[-1], len(known), sum(known), rate, product in bought[target] if bought[target] else None))
    return out


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(1)
    words = "milk oat whole soft bar 100g 500g pell dane é".split()
    names = {" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(150)} | {"ab", "a", "abc", "abcd"}
    pieces = {n: {n[i : i + 3] for i in range(max(1, len(n) - 2))} for n in names}
    for least in (Fraction(7, 10), Fraction(1, 2)):
        want = {(a, b): len(p & pieces[b]) / len(p | pieces[b]) for a, p in pieces.items() for b in names if a < b and Fraction(len(p & pieces[b]), len(p | pieces[b])) >= least}
        got = similar_names.similar_names(spark.createDataFrame([(n,) for n in names], "name string"), least).collect()
        assert len(want) > 5 and {(r.a, r.b): r.similarity for r in got} == want and len(got) == len(want)


def test_names_that_share_one_rare_word_are_not_compared(spark):
    # Made-up names: fewer of them share a first word than share the rest, so the first word is rarer.
    words = ["kumquat", "brioche", "wasabi", "fennel", "pretzel", "oolong", "hummus", "tapioca"]
    rest = ["smoked salmon", "unsalted butter", "ginger cookies"]
    names = [f"{word} {x}" for word in words for x in rest] + ["kumquat ginger cookie"]
    pairs = similar_names.candidate_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert ("kumquat ginger cookie", "kumquat ginger cookies") in {tuple(p) for p in pairs}
    assert not [p for p in pairs if p.a.split()[1] != p.b.split()[1]]


def test_products_with_one_name_are_paired(spark):
    products = [(1, "Oat Milk", "oat milk"), (2, "OAT MILK", "oat milk"), (3, "Oat milk", "oat milk"), (4, None, None), (5, "Oat Milks", "oat milks")]
    got = similar_names.near_duplicate_products(spark.createDataFrame(products, "product_id long, product_name string, name_key string")).collect()
    assert {(r.product_a, r.product_b): r.similarity for r in got} == {(1, 2): 1.0, (1, 3): 1.0, (2, 3): 1.0, (1, 5): 6 / 7, (2, 5): 6 / 7, (3, 5): 6 / 7}


def test_line_files(spark):
    issues = lambda **tables: sorted(map(tuple, rules.line_file_issues(*(getattr(make_sources(spark, **tables), t) for t in ("orders", "prior", "train"))).collect()))
    assert issues() == []
    orders = ORDERS + [(8, 3, "prior", 1, 0, 9, None), (9, 3, "Train", 2, 0, 9, 1.0), (10, 3, None, 3, 0, 9, 1.0)]
    assert issues(orders=orders, prior=PRIOR + [(4, 1, 1, 0), (7, 1, 1, 0)], train=TRAIN + [(9, 1, 1, 0)]) == [
        (4, "both_files", 1, 2), (4, "wrong_file", 1, 2), (7, "unknown_order", 1, 0), (8, "no_lines", 0, 0), (9, "wrong_file", 0, 1),
    ]


def test_impact_of_bad_rows(spark, tmp_path):
    impact = lambda s, name: {(r.model_name, r.column_name): tuple(r)[2:] for r in validation.bad_row_impact(s, str(tmp_path / name)).collect()}
    clean = impact(make_sources(spark), "clean")
    assert len(clean) == 10 + 8 + 6 and all(n == valid and not changed for n, valid, changed in clean.values())
    # A repeated line of order 1 adds to its size, and to its product and user.
    repeated = impact(make_sources(spark, prior=PRIOR + PRIOR[:1]), "repeated")
    assert {k for k, v in repeated.items() if v[2]} == {
        ("fct_orders", "order_size"), ("dim_products", "total_orders"), ("dim_products", "reorder_rate"), ("dim_users", "avg_order_size"),
    }
    assert repeated["fct_orders", "order_size"] == (6, 6, 1)
