"""Approximate queries stay within their error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.plans import profiling, sampling
from cartwise.sources.tables import load_sources


def _close(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_bounds(spark, data_root, folder):
    tables = load_sources(spark, f"{data_root}/{folder}").by_file_name()
    exact = {(r.table_name, r.column_name): r for r in profiling.column_profile(tables).collect()}
    approx = profiling.approx_column_profile(tables).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.row_count, r.null_count) == (e.row_count, e.null_count)
        assert _close(r.approx_distinct, e.distinct_count), (r, e)


def test_approx_buyers_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    s = load_sources(spark, folder)
    exact = (
        s.prior.where(F.col("product_id").isNotNull())
        .join(s.orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id"), "order_id")
        .groupBy("product_id").agg(F.count_distinct("user_id").alias("n"))
    )
    got = {r.product_id: r.approx_buyers for r in jobs.approx_distinct_buyers_by_product(spark, folder).collect()}
    want = {r.product_id: r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    assert all(_close(got[k], want[k]) for k in want)


def test_quantiles_rank_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.eval_set: r for r in jobs.approx_order_size_quantiles(spark, folder).collect()}
    sizes = {}
    for r in jobs.fct_orders(spark, folder).where("order_size IS NOT NULL").collect():
        sizes.setdefault(r.eval_set, []).append(r.order_size)
    assert got.keys() == sizes.keys()
    for key, values in sizes.items():
        values.sort()
        n = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(got[key], name)
            # Some rank holding v lies within 0.01 n of q n, give or take the one rank
            # that whole ranks need in small groups (n = 6 has no rank near 5.4).
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = 0.01 * n + 1
            assert lo - slack <= q * n <= hi + slack


def test_heavy_hitters_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prior = load_sources(spark, folder).prior
    total = prior.count()
    exact = {r.product_id: r["count"] for r in prior.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in jobs.heavy_hitter_products(spark, folder).collect()}
    for k, c in exact.items():
        if c > 0.01 * total:
            assert k in got
        if c < 0.009 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total


def test_sample_is_repeatable_and_whole(spark, data_root):
    folder = f"{data_root}/sf0.1"
    s = load_sources(spark, folder)
    orders, prior, train = sampling.sample_users(s.orders, s.prior, s.train)
    users = {r.user_id for r in orders.select("user_id").distinct().collect()}
    all_users = s.orders.select("user_id").distinct().count()
    share = len(users) / all_users
    assert abs(share - 0.01) <= 3 * math.sqrt(0.0099 / all_users)
    # Whole histories: every order row of a sampled user is kept.
    full = s.orders.where(F.col("user_id").isin(list(users))).count()
    assert orders.count() == full
    # The decision depends on the id alone: the same users from a smaller table.
    small = load_sources(spark, f"{data_root}/sf0.01").orders
    again = {r.user_id for r in small.where(sampling.user_in_sample(F.col("user_id"), 0.01)).select("user_id").distinct().collect()}
    small_users = {r.user_id for r in small.select("user_id").distinct().collect()}
    assert again == users & small_users
    kept_ids = {r.order_id for r in orders.select("order_id").collect()}
    assert {r.order_id for r in prior.select("order_id").distinct().collect()} <= kept_ids
