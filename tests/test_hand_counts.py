"""Reports over six made-up orders, with every expected row counted by hand."""

import pytest

from cartwise.operators import rules
from cartwise.plans import profiling, reports
from tests.test_golden import ORDERS, PRIOR, TRAIN, make_sources, marts


@pytest.fixture(scope="module")
def sources(spark):
    return make_sources(spark)


@pytest.fixture(scope="module")
def built(sources):
    return marts(sources)


def listed(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_size_by_weekday(built):
    # Order 6 has no lines, so Monday is missing.
    assert listed(reports.order_size_by_dow(built[1])) == [(0, 1, 2.0), (2, 3, 2.0), (6, 1, 1.0)]


def test_top_reordered_products(spark, built):
    top = reports.top_reordered_products(built[2], k=2, min_orders=2)
    assert listed(top) == [(1, 100, "Whole Milk", 3, 0.667), (2, 200, "Apple", 3, 0.333)]
    # Product 300 was bought once; with equal rates the smaller id comes first.
    assert [r.product_id for r in reports.top_reordered_products(built[2], min_orders=1).collect()] == [100, 200, 300]
    even = make_sources(spark, prior=[(1, 200, 1, 1), (1, 100, 2, 1), (2, 300, 1, 0)])
    assert [r.product_id for r in reports.top_reordered_products(marts(even)[2], k=2, min_orders=1).collect()] == [100, 200]


def test_reliable_training_users(built):
    # User 1 has three prior orders of 2, 3 and 1 lines with ratios 0, 0.667 and 1; user 2 has no train order.
    assert listed(reports.reliable_training_users(built[3], threshold=3)) == [(1, 3, 2.0, 0.556)]
    assert listed(reports.reliable_training_users(built[3], threshold=4)) == []
    assert listed(reports.reliable_training_users(built[3])) == []


def test_reorder_rates(sources, built):
    joined = built[0]
    assert listed(reports.aisle_reorder_rate(joined)) == [(10, "milk", 3, 2, 0.667), (20, "fruit", 4, 1, 0.25)]
    assert listed(reports.reorder_rate_by_hour(joined, sources.orders)) == [(10, 3, 2, 0.667), (12, 1, 0, 0.0), (18, 1, 1, 1.0), (9, 2, 0, 0.0)]
    assert listed(reports.reorder_rate_by_cart_position(sources.prior)) == [(1, 4, 2, 0.5), (2, 2, 1, 0.5), (3, 1, 0, 0.0)]


def test_carts_and_baskets(sources, built):
    assert listed(reports.product_cart_position(sources.prior)) == [(100, 3, 3, 1.0), (200, 3, 1, 1.67), (300, 1, 0, 3.0)]
    assert listed(reports.basket_size_histogram(built[1])) == [(1, 2), (2, 2), (3, 1)]
    assert listed(reports.products_never_bought(sources.products, sources.prior, sources.train)) == [(500, "Oat Milk", 10, 1)]
    top = reports.top_products_per_department(built[0], sources.products, sources.departments, k=1)
    assert listed(top) == [(1, 1, "dairy", 100, "Whole Milk", 3), (2, 1, "produce", 200, "Apple", 3)]


def test_when_users_order(spark, sources):
    twice = make_sources(spark, orders=ORDERS + ORDERS[:3]).orders
    assert listed(reports.order_dow_hour_counts(twice)) == [(0, 9, 1), (1, 23, 1), (2, 10, 1), (2, 18, 1), (2, 8, 1), (6, 12, 1)]
    # User 1 has gaps of 30 (capped), 0 and 7 days.
    assert listed(reports.user_order_cadence(twice)) == [(1, 4, 2, 1, 3.5), (2, 2, 0, 1, None)]


def test_cleaning(spark):
    lines = make_sources(spark, prior=PRIOR[:2] + [PRIOR[0], (1, 100, 1, None), (1, 100, 1, None)], train=TRAIN[:1] * 2)
    assert listed(profiling.dedupe_order_lines(lines.prior, lines.train)) == [
        (1, 100, 1, 0, "prior"), (1, 100, 1, None, "prior"), (1, 200, 2, 0, "prior"), (4, 100, 1, 1, "train"),
    ]
    names = [(1, "  Crème\tBrûlée ", 1, 1), (1, "  Crème\tBrûlée ", 1, 1), (2, " \t", None, 1), (3, None, 1, 1), (4, "Éclair", 1, 1)]
    assert listed(profiling.clean_products(make_sources(spark, products=names).products)) == [
        (1, "Crème Brûlée", "crème brûlée", 1, 1), (2, None, None, None, 1), (3, None, None, 1, 1), (4, "Éclair", "éclair", 1, 1),
    ]


def test_reorder_flags(spark, sources):
    assert listed(rules.reorder_flag_mismatches(sources.orders, sources.prior, sources.train)) == []
    wrong = make_sources(spark, prior=[(1, 100, 1, 1), (2, 100, 1, None), (3, 100, 1, 1)], train=[(4, 100, 1, 0)])
    assert listed(rules.reorder_flag_mismatches(wrong.orders, wrong.prior, wrong.train)) == [
        (1, 100, "prior", 1, 0), (2, 100, "prior", None, 1), (4, 100, "train", 0, 1),
    ]
