"""Marts, checks and baskets stay within the memory of their tasks as the tables grow."""

import pytest

from cartwise.functions import partitions
from cartwise.operators import baskets, checks, suites
from cartwise.operators.quarantine import SOURCE_RULES, classify_rows
from cartwise.plans import models, pipeline, validation
from cartwise.sources.tables import SCHEMAS, Sources


@pytest.fixture
def two_rows_each(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 2)


@pytest.fixture
def sources(spark):
    rows = {
        "user_orders": [(o, o % 7, "train" if o > 32 else "prior", o // 7 + 1, 1, 9, 3.0 if o > 6 else None) for o in range(40)],
        "products": [(p, f"product {p}", p % 2, p % 2) for p in range(6)],
        "order_products_prior": [(o, p, p + 1, o % 2) for o in range(33) for p in range(3)],
        "order_products_train": [(o, p, p + 1, 1) for o in range(33, 40) for p in range(2)],
        "aisles": [(0, "fruit"), (1, "bread")],
        "departments": [(0, "fresh"), (1, "bakery")],
    }
    return Sources.from_frames({name: spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()})


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lines_are_enriched_without_sorting(sources, monkeypatch, spark, capsys):
    monkeypatch.setitem(models.__dict__, "BROADCAST_PRODUCTS", 6)
    few = models.joined_lines(sources)
    assert "BroadcastHashJoin [product_id" in _plan(few, capsys)
    monkeypatch.setitem(models.__dict__, "BROADCAST_PRODUCTS", 5)
    many = models.joined_lines(sources)
    assert "ShuffledHashJoin [product_id" in _plan(many, capsys)
    assert sorted(few.collect()) == sorted(many.collect())
    assert few.count() == 113


def test_order_mart_grows_in_partitions(sources, two_rows_each):
    orders = models.fct_orders(models.stg_orders(sources.orders), models.joined_lines(sources))
    assert orders.rdd.getNumPartitions() == 20
    assert {(r["order_size"], r["reordered_items"]) for r in orders.collect()} == {(3, 0), (3, 3), (2, 2)}


def test_stored_user_mart_grows_in_partitions(sources, two_rows_each, tmp_path, monkeypatch):
    seen = {}
    monkeypatch.setattr(pipeline, "write_table", lambda df, path: seen.setdefault(path.rsplit("/", 1)[-1], df))
    pipeline.build_marts(sources, str(tmp_path), ("dim_users",), expose_staging=False)
    assert seen["dim_users"].rdd.getNumPartitions() == 20


def test_uniqueness_check_grows_in_partitions(sources, two_rows_each, capsys):
    check = suites.Check("stg_orders", "order_id", "unique")
    report = suites.run_suite({"stg_orders": sources.orders}, [check])
    assert "hashpartitioning(order_id" in (plan := _plan(report, capsys)) and ", 20)" in plan
    assert report.first()["failures"] == 0


def test_validation_deals_rows_once(sources, two_rows_each, capsys):
    verdicts = classify_rows(sources.prior, SOURCE_RULES["order_products_prior"])
    assert _plan(verdicts, capsys).count("Exchange") == 1
    assert verdicts.rdd.getNumPartitions() == 50
    assert verdicts.where("reason IS NULL").count() == 99


def test_mart_comparison_grows_in_partitions(sources, two_rows_each, capsys):
    mart = models.fct_orders(models.stg_orders(sources.orders), models.joined_lines(sources)).localCheckpoint()
    changes = validation.changed_values("fct_orders", mart, mart)
    assert "hashpartitioning(order_id" in (plan := _plan(changes, capsys)) and ", 20)" in plan
    assert {(r["keys_all"], r["keys_valid"], r["changed_keys"]) for r in changes.collect()} == {(40, 40, 0)}


def test_row_counts_are_compared_in_one_shuffle(spark, capsys):
    lines = lambda *rows: spark.createDataFrame(rows, "order_id long, product_id long")
    before = lines((1, 1), (1, 2), (1, 2), (None, 3), (None, 3), (4, None), (None, None))
    after = lines((1, 2), (1, 2), (1, 1), (1, 1), (None, 3), (None, None), (5, 5))
    changes = checks.row_count_changes(before, after, ["order_id", "product_id"])
    assert _plan(changes, capsys).count("Exchange") == 1
    assert set(map(tuple, changes.collect())) == {(1, 1, 1, 2), (None, 3, 2, 1), (4, None, 1, 0), (5, 5, 0, 1)}
    assert dict(changes.dtypes)["rows_after"] == "bigint"
    assert checks.row_count_changes(before.limit(0), after.limit(0), ["order_id"]).count() == 0


def test_baskets_are_mined_in_more_partitions(sources, two_rows_each, monkeypatch):
    mined = []
    fit = baskets.FPGrowth.fit
    monkeypatch.setattr(baskets.FPGrowth, "fit", lambda self, df: mined.append((self.getNumPartitions(), df.rdd.getNumPartitions())) or fit(self, df))
    assert baskets.frequent_itemsets(sources.prior).count() == 7
    assert mined == [(17, 17)]
