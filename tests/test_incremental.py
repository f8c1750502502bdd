"""Merging batches into a stored table: newest rows win, and a merge can be repeated."""

from cartwise.plans import incremental
from tests.test_golden import ORDERS, PRIOR, TRAIN, make_sources, marts


def test_newest_batch_wins_and_reruns_change_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    batches = [[(1, "a"), (2, "b"), (9, "z")], [(2, "B"), (3, None)], [(3, "c")]]
    write = lambda i: incremental.write_batch(spark.createDataFrame(batches[i], "id long, v string"), table, i)
    for i in (0, 1, 1, 2, 0):
        write(i)
    assert sorted(map(tuple, incremental.read_merged(spark, table, "id").collect())) == [(1, "a"), (2, "B"), (3, "c"), (9, "z")]


def test_a_repeated_merge_replaces_what_a_stopped_one_left(spark, tmp_path):
    table = tmp_path / "t"
    incremental.write_batch(spark.range(40).selectExpr("id", "'old' AS v"), str(table), 0)
    incremental.write_batch(spark.range(5, 7).selectExpr("id", "'half' AS v"), str(table), 1)
    incremental.write_batch(spark.range(6, 8).selectExpr("id", "'new' AS v"), str(table), 1)
    got = {r.id: r.v for r in incremental.read_merged(spark, str(table), "id").collect()}
    assert got == {i: "new" if i in (6, 7) else "old" for i in range(40)}


def test_merged_marts_equal_a_full_build(spark, tmp_path):
    """User 1's orders arrive in two batches; one order row is repeated, and one order comes again unchanged."""
    fct, dim = str(tmp_path / "fct"), str(tmp_path / "dim")
    for i, ids in enumerate([{1, 2, 5}, {2, 3, 4, 6}]):
        own = lambda rows: [r for r in rows if r[0] in ids]
        batch = make_sources(spark, orders=own(ORDERS) + own(ORDERS)[:1], prior=own(PRIOR), train=own(TRAIN))
        incremental.merge_orders(batch, fct, i)
        incremental.merge_users(batch.orders, fct, dim, i)
    _, full_fct, _, full_dim = marts(make_sources(spark))
    merged = lambda table, key: sorted(map(tuple, incremental.read_merged(spark, table, key).collect()))
    assert merged(fct, "order_id") == sorted(map(tuple, full_fct.collect()))
    assert merged(dim, "user_id") == sorted(map(tuple, full_dim.collect()))
