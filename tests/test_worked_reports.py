"""More hand-worked rows: purchase histories, domain rules, and what is derived from the event feed.

All rows here are made up for the test.
"""

import datetime as dt
from functools import partial

import pytest

from cartwise.operators import rules
from cartwise.plans import reports, validation
from cartwise.sources.tables import SCHEMAS
from tests.test_golden import AISLES, ORDERS, make_sources, marts, rows

at = partial(dt.datetime, 2024)
# (event_id, order_id, user_id, placed_at, received_at, channel); order 12 is delivered twice.
EVENTS = [
    (1, 11, 1, at(3, 3, 9, 30), at(3, 3, 9, 31), "app"),
    (2, 21, 2, at(3, 4), at(3, 6), "web"),  # exactly 48 hours late: still counted
    (3, 12, 1, at(3, 5, 8), at(3, 5, 8), "app"),
    (4, 12, 1, at(3, 5, 8), at(3, 5, 9), None),
    (5, 13, 1, at(5, 1), at(5, 3, 0, 0, 1), "app"),  # a second too late
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(EVENTS, SCHEMAS["order_feed"])


def test_purchase_histories(spark):
    s = make_sources(spark)
    joined, _, _, users = marts(s)
    assert sorted(map(tuple, reports.user_product_history(s.orders, s.prior).collect())) == [
        (1, 100, 3, 1, 3, 3), (1, 200, 2, 1, 2, 3), (1, 300, 1, 2, 2, 3), (2, 200, 1, 1, 1, 1),
    ]
    intervals = reports.product_repurchase_interval(s.orders, s.prior)
    assert rows(intervals, "product_id", "repeat_buyer_share", "repurchases", "mean_orders_between_purchases") == [
        (100, 1.0, 2, 1.0), (200, 0.5, 1, 1.0), (300, 0.0, 0, None),
    ]
    segments = reports.department_reorder_by_segment(joined, s.orders, users)
    assert rows(segments, "user_segment", "department", "total_order_lines", "reorder_rate") == [
        ("1. New (1-3 orders)", "dairy", 3, 0.667), ("1. New (1-3 orders)", "produce", 4, 0.25),
    ]
    assert rows(reports.first_reorder_aisle(joined, s.orders, s.aisles), "aisle_id", "aisle", "user_count") == [(10, AISLES[0][1], 1)]


def test_order_sequence_rules(spark):
    assert rules.order_sequence_violations(make_sources(spark).orders).count() == 0
    # User 7 skips number 2, has a gap on the first order and none on the last, which is not a train or test order.
    broken = [(70, 7, "prior", 1, 0, 9, 5.0), (71, 7, "prior", 3, 0, 9, None)]
    found = rules.order_sequence_violations(make_sources(spark, orders=ORDERS + broken).orders)
    assert sorted(map(tuple, found.collect())) == [(7, "final_set", 1), (7, "first_gap", 1), (7, "later_gap", 1), (7, "numbering", 0)]


def test_mart_totals(spark):
    s = make_sources(spark)
    joined, fct, products, users = marts(s)
    names = ("check_name", "left_value", "right_value", "passed")
    assert rows(rules.mart_reconciliation(s.orders, joined, fct, products, users), *names) == [
        ("order_lines", 9, 9, True), ("orders", 6, 6, True), ("prior_lines", 7, 7, True), ("users", 2, 2, True),
    ]
    short = fct.where("order_id <> 2")
    assert rows(rules.mart_reconciliation(s.orders, joined, short, products, users), *names)[:2] == [
        ("order_lines", 6, 9, False), ("orders", 5, 6, False),
    ]


def test_only_passing_marts_are_published(spark, tmp_path):
    publish = lambda s: rows(validation.publish_validated_marts(s, str(tmp_path), "validated_test"), "model_name", "row_count", "failed_checks", "published")
    copies = make_sources(spark, orders=ORDERS + ORDERS[:2])
    assert publish(copies) == [("dim_products", 3, 0, True), ("dim_users", 2, 0, True), ("fct_orders", 6, 0, True)]
    # A prior order without lines has no basket size, which the order mart's checks refuse.
    report = publish(make_sources(spark, orders=ORDERS + [(8, 3, "prior", 1, 0, 9, None)]))
    assert [(name, shown) for name, _, _, shown in report] == [("dim_products", True), ("dim_users", False), ("fct_orders", False)]
    assert spark.table("validated_test.fct_orders").count() == 6
