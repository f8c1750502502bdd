import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwise.plans.demand import HALF_LIFE_WEEKS, forecast_product_demand
from cartwise.sources.tables import SCHEMAS, load_sources, read_feed

MONDAY = dt.date(2024, 4, 1)


def _tables(spark, orders, lines, products):
    """Made-up orders (id, days after a Monday) and lines (order, product)."""
    start = dt.datetime.combine(MONDAY, dt.time())
    feed = [(i, o, 1, start + dt.timedelta(days=d), start + dt.timedelta(days=d), "app") for i, (o, d) in enumerate(orders)]
    prior = [(o, p, 1, 0) for o, p in lines]
    return (
        spark.createDataFrame(feed, SCHEMAS["order_feed"]),
        spark.createDataFrame(prior, SCHEMAS["order_products_prior"]),
        spark.createDataFrame([], SCHEMAS["order_products_train"]),
        spark.createDataFrame([(p,) for p in products], "product_id bigint"),
    )


def test_forecasts_by_hand(spark):
    # Week 0 sells A and B, week 1 A only (one line is repeated), week 2 nothing, week 3 has B.
    # Product 9 is not in the catalog and 3 never sells; the catalog lists 1 twice.
    orders = [(1, 0), (2, 6), (3, 7), (3, 7), (4, 21)]
    lines = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 1), (3, 9), (4, 2), (77, 1)]
    got = {
        (r["product_id"], (r["week_start"] - MONDAY).days // 7): (r["demand"], r["forecast"])
        for r in forecast_product_demand(*_tables(spark, orders, lines, [1, 1, 2, 3])).collect()
    }
    g = 2 ** (1 / HALF_LIFE_WEEKS)
    want = {
        (1, 1): (1, 2.0), (2, 1): (0, 1.0),
        (1, 2): (0, (2 + g) / (3 + g)), (2, 2): (0, 1 / (3 + g)),
        (1, 3): (0, 0.0), (2, 3): (1, 0.0),
        (1, 4): (None, (2 + g) / (3 + g + g**3)), (2, 4): (None, (1 + g**3) / (3 + g + g**3)),
    }
    assert got.keys() == want.keys()
    for key, (demand, forecast) in want.items():
        assert got[key] == (demand, pytest.approx(forecast)), key


def test_no_orders(spark):
    assert forecast_product_demand(*_tables(spark, [], [], [1])).collect() == []


@pytest.fixture(scope="module")
def forecasts(spark, data_root):
    s, feed = load_sources(spark, f"{data_root}/sf0.01"), read_feed(spark, f"{data_root}/sf0.01")
    run = lambda events: forecast_product_demand(events, s.prior, s.train, s.products).collect()
    return run(feed), run(feed.where(F.col("placed_at") < "2024-07-01")), s


def test_better_than_repeating_last_week(forecasts):
    rows = [r for r in forecasts[0] if r["demand"] is not None]
    demand = {(r["product_id"], r["week_start"]): r["demand"] for r in rows}
    assert sum(r["forecast"] for r in rows) == pytest.approx(sum(demand.values()), rel=0.05)
    ours, repeated = Counter(), Counter()
    for r in rows:
        before = demand.get((r["product_id"], r["week_start"] - dt.timedelta(days=7)))
        if before is not None:
            ours[r["product_id"]] += (r["forecast"] - r["demand"]) ** 2
            repeated[r["product_id"]] += (before - r["demand"]) ** 2
    assert sum(ours[p] <= repeated[p] for p in ours) >= 0.95 * len(ours)


def test_later_orders_do_not_change_a_forecast(forecasts):
    full = {(r["product_id"], r["week_start"]): r["forecast"] for r in forecasts[0]}
    cut = {(r["product_id"], r["week_start"]): r["forecast"] for r in forecasts[1]}
    assert max(week for _, week in cut) == dt.date(2024, 7, 1)
    assert cut == {key: full[key] for key in cut}
