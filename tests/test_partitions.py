"""Shuffles of order lines get more partitions for more lines."""

import re
from datetime import datetime, timedelta

import pytest

from cartwise.functions import partitions
from cartwise.plans import demand, reports

ORDERS = "order_id long, user_id long, order_number long"


@pytest.fixture
def two_rows_each(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 2)


def _tables(spark):
    orders = spark.createDataFrame([(o, o % 7, o // 7 + 1) for o in range(20)], ORDERS)
    return orders, spark.createDataFrame([(o, p) for o in range(20) for p in (1, 2, o)], "order_id long, product_id long")


def test_repurchase_lines_grow_in_partitions(spark, two_rows_each):
    orders, lines = _tables(spark)
    dealt = reports.lines_by_user(lines, orders, partitions.partitions_for(lines))
    assert dealt.rdd.getNumPartitions() == 30


def test_purchase_history_grows_in_partitions(spark, two_rows_each):
    history = reports.user_product_history(*_tables(spark))
    assert history.rdd.getNumPartitions() == 30


def test_orders_whose_rows_disagree_are_dropped(spark):
    rows = [(1, 5, 1), (1, 5, 1), (2, 5, 2), (2, 6, 2), (3, 5, None), (3, 5, 3), (4, None, 4), (4, None, 4), (None, 5, 5)]
    kept = reports.unambiguous_orders(spark.createDataFrame(rows, ORDERS))
    assert sorted(map(tuple, kept.collect())) == [(1, 5, 1), (4, None, 4)]


def _feed(spark):
    placed = [(o, o % 7, datetime(2024, 1, 1) + timedelta(days=o)) for o in range(20)]
    return spark.createDataFrame(placed, "order_id long, user_id long, placed_at timestamp")


def _files(spark):
    lines = spark.createDataFrame([(o, p, 1, 0) for o in range(20) for p in (1, 2, 3)], "order_id long, product_id long, add_to_cart_order long, reordered long")
    return lines, lines.limit(0)


def test_demand_joins_lines_in_more_partitions(spark, two_rows_each, capsys):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    demand.forecast_product_demand(_feed(spark), *_files(spark), products).explain()
    assert re.search(r"hashpartitioning\(order_id#\d+L?, 30\)", capsys.readouterr().out)
