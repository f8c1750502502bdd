"""Hand-worked rows: the models, reports and checks give the values worked out by hand.

All rows here are made up for the test.  Each fault case changes one thing
and checks that the right checks fail and the right metrics move.
"""

import pytest

from cartwise.operators import checks, suites
from cartwise.plans import models, reports
from cartwise.sources.tables import SCHEMAS, Sources

ORDERS = [
    (1, 1, "prior", 1, 0, 9, None),
    (2, 1, "prior", 2, 2, 10, 30.0),
    (3, 1, "prior", 3, 2, 18, 0.0),
    (4, 1, "train", 4, 2, 8, 7.0),
    (5, 2, "prior", 1, 6, 12, None),
    (6, 2, "test", 2, 1, 23, 30.0),
]
PRODUCTS = [
    (100, "Whole Milk", 10, 1),
    (200, "Apple", 20, 2),
    (300, 'Pear 2", ripe', 20, 2),
    (400, "Cat Bites", 30, 3),
    (500, "Oat Milk", 10, 1),
]
PRIOR = [(1, 100, 1, 0), (1, 200, 2, 0), (2, 100, 1, 1), (2, 200, 2, 1), (2, 300, 3, 0), (3, 100, 1, 1), (5, 200, 1, 0)]
TRAIN = [(4, 100, 1, 1), (4, 400, 2, 0)]
AISLES = [(10, "milk"), (20, "fruit"), (30, "cat food")]
DEPARTMENTS = [(1, "dairy"), (2, "produce"), (3, "pets")]


def make_sources(spark, orders=ORDERS, products=PRODUCTS, prior=PRIOR, train=TRAIN, aisles=AISLES, departments=DEPARTMENTS):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Sources(
        orders=df("user_orders", orders), products=df("products", products),
        prior=df("order_products_prior", prior), train=df("order_products_train", train),
        aisles=df("aisles", aisles), departments=df("departments", departments),
    )


def marts(sources):
    joined = models.joined_lines(sources)
    fct = models.fct_orders(models.stg_orders(sources.orders), joined)
    return joined, fct, models.dim_products(joined), models.dim_users(fct)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def suite_failures(sources):
    joined, fct, dimp, dimu = marts(sources)
    report = suites.run_suite(models.staging(sources), suites.STAGING_CHECKS).unionByName(
        suites.run_suite({"fct_orders": fct, "dim_products": dimp, "dim_users": dimu}, suites.MART_CHECKS, 100)
    )
    return {(r.model, r.column_name, r.check_name): r.failures for r in report.collect() if r.failures}


def test_marts(spark):
    s = make_sources(spark)
    joined, fct, dimp, dimu = marts(s)
    assert joined.count() == 9
    assert rows(fct, "order_id", "is_days_since_prior_capped", "order_size", "reordered_items", "reorder_ratio") == [
        (1, False, 2, 0, 0.0), (2, True, 3, 2, 0.667), (3, False, 1, 1, 1.0),
        (4, False, 2, 1, 0.5), (5, False, 1, 0, 0.0), (6, True, None, None, None),
    ]
    assert rows(dimp, "product_id", "total_orders", "total_reorders", "reorder_rate") == [
        (100, 3, 2, 0.667), (200, 3, 1, 0.333), (300, 1, 0, 0.0),
    ]
    assert rows(dimu, "user_id", "total_prior_orders", "max_order_number", "avg_order_size",
                "avg_reorder_ratio", "has_capped_order", "is_train_user") == [
        (1, 3, 4, 2.0, 0.556, 1, True), (2, 1, 2, 1.0, 0.0, 0, False),
    ]


def test_reports(spark):
    s = make_sources(spark)
    _, _, _, dimu = marts(s)
    assert rows(reports.table_row_counts(s), "table_name", "row_count") == sorted([
        ("orders", 6), ("products", 5), ("order_products_prior", 7), ("order_products_train", 2),
        ("aisles", 3), ("departments", 3),
    ])
    assert rows(reports.eval_set_split(s.orders), "eval_set", "order_count", "user_count", "orders_per_user") == [
        ("prior", 4, 2, 2.0), ("test", 1, 1, 1.0), ("train", 1, 1, 1.0),
    ]
    hist = [tuple(r) for r in reports.order_gap_histogram(s.orders).collect()]
    assert hist == [(None, 2), (0.0, 1), (7.0, 1), (30.0, 2)]
    assert rows(reports.gap_null_profile(s.orders), "order_number", "null_count", "total_orders", "null_pct") == [
        (1, 2, 2, 100.0), (2, 0, 2, 0.0), (3, 0, 1, 0.0), (4, 0, 1, 0.0),
    ]
    assert rows(reports.department_reorder_rate(s.prior, s.products, s.departments),
                "department", "total_order_lines", "reorders", "reorder_rate") == [
        ("dairy", 3, 2, 0.667), ("produce", 4, 1, 0.25),
    ]
    assert [tuple(r) for r in reports.user_segment_reorder(dimu).collect()] == [
        ("1. New (1-3 orders)", 2, 0.278, 1.5, 50.0),
    ]


def test_segments_bounds_and_ties(spark):
    counts = [0, 1, 3, 4, 9, 10, 19, 20]
    dim = spark.createDataFrame(
        [(i, c, c, 1.0, 0.5, 0, False) for i, c in enumerate(counts)],
        "user_id long, total_prior_orders long, max_order_number long, avg_order_size double, "
        "avg_reorder_ratio double, has_capped_order long, is_train_user boolean",
    )
    got = {r.user_segment: r.user_count for r in reports.user_segment_reorder(dim).collect()}
    # 0 is dropped; the bounds are inclusive, so only 20 reaches the open-ended last segment.
    assert got == dict(zip([label for label, _, _ in reports.SEGMENTS], [2, 2, 2, 1]))
    ratios = spark.createDataFrame([(1, 16), (201, 400)], "n long, d long")
    from cartwise.functions import round_ratio, rounded_avg

    assert [r[0] for r in ratios.select(round_ratio("n", "d", 3)).collect()] == [0.063, 0.503]
    mean = spark.createDataFrame([(0.0,), (0.667,)], "x double").agg(rounded_avg("x", 3, unit_places=3))
    assert mean.collect()[0][0] == 0.334


def test_clean_suites_pass(spark):
    assert suite_failures(make_sources(spark)) == {}


def test_null_product_name(spark):
    products = [(100, None, 10, 1)] + PRODUCTS[1:]
    s = make_sources(spark, products=products)
    assert suite_failures(s) == {
        ("stg_products", "product_name", "not_null"): 1, ("dim_products", "product_name", "not_null"): 1,
    }
    assert checks.not_null(s.products, "product_name").count() == 1


def test_repeated_product(spark):
    s = make_sources(spark, products=PRODUCTS + [PRODUCTS[1]])
    fails = suite_failures(s)
    assert fails == {("stg_products", "product_id", "unique"): 1}
    joined, fct, _, _ = marts(s)
    order2 = [r for r in fct.collect() if r.order_id == 2][0]
    assert (order2.order_size, order2.reorder_ratio) == (4, 0.75)
    assert checks.composite_grain(joined, ["order_id", "product_id"]).count() == 3
    changed = checks.row_count_changes(models.stg_order_products(s.prior, s.train), joined,
                                       ["order_id", "product_id", "source_label"])
    assert changed.count() == 3


def test_later_gap_missing(spark):
    orders = [o if o[0] != 3 else (3, 1, "prior", 3, 2, 18, None) for o in ORDERS]
    s = make_sources(spark, orders=orders)
    assert suite_failures(s) == {
        ("stg_orders", "days_since_prior_order", "not_null"): 1,
        ("fct_orders", "days_since_prior_order", "not_null"): 1,
    }
    scoped = checks.scoped(checks.not_null, "order_number > 1")(s.orders, "days_since_prior_order")
    assert [r.order_id for r in scoped.collect()] == [3]


def test_unknown_eval_set(spark):
    orders = [o if o[0] != 6 else (6, 2, "holdout", 2, 1, 23, 30.0) for o in ORDERS]
    fails = suite_failures(make_sources(spark, orders=orders))
    assert fails == {
        ("stg_orders", "eval_set", "accepted_values"): 1,
        ("fct_orders", "eval_set", "accepted_values"): 1,
        ("fct_orders", "order_size", "not_null"): 1,
        ("fct_orders", "reordered_items", "not_null"): 1,
        ("fct_orders", "reorder_ratio", "not_null"): 1,
    }


def test_bad_reorder_flag(spark):
    prior = [p if p[0] != 3 else (3, 100, 1, 2) for p in PRIOR]
    s = make_sources(spark, prior=prior)
    assert suite_failures(s) == {("stg_order_products", "reordered", "accepted_values"): 1}
    _, fct, _, _ = marts(s)
    assert [r.reorder_ratio for r in fct.collect() if r.order_id == 3] == [0.0]
    assert checks.accepted_range(s.prior, "reordered", 0, 1).count() == 1


def test_orphan_line(spark):
    s = make_sources(spark, prior=PRIOR + [(1, 999, 3, 0)])
    assert suite_failures(s) == {}
    assert [tuple(r) for r in checks.relationships(s.prior, "product_id", s.products, "product_id").collect()] == [(999, 1)]
    changed = checks.row_count_changes(models.stg_order_products(s.prior, s.train), models.joined_lines(s),
                                       ["order_id", "product_id", "source_label"])
    assert [tuple(r) for r in changed.collect()] == [(1, 999, "prior", 1, 0)]


def test_missing_aisle(spark):
    s = make_sources(spark, aisles=[a for a in AISLES if a[0] != 20])
    joined, fct, _, _ = marts(s)
    assert joined.count() == 5
    assert [(r.order_size, r.reorder_ratio) for r in fct.collect() if r.order_id == 5] == [(None, None)]
    assert rows(reports.department_reorder_rate(s.prior, s.products, s.departments), "department", "total_order_lines") == [
        ("dairy", 3), ("produce", 4),
    ]


@pytest.mark.parametrize("value,reported", [(1.2, True), (0.0, False), (1.0, False)])
def test_range_check_bounds(spark, value, reported):
    df = spark.createDataFrame([(1, "prior", value)], "order_id long, eval_set string, reorder_ratio double")
    assert checks.accepted_range(df, "reorder_ratio", 0, 1, "eval_set <> 'test'").count() == (1 if reported else 0)
