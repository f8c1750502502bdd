"""Row rules name the first failing reason; one copy of a repeated valid row stays valid."""

from collections import Counter

from cartwise.operators.quarantine import SOURCE_RULES, split_valid
from cartwise.sources.tables import SCHEMAS


def test_reasons_on_order_rows(spark):
    # Made-up order rows covering each rule once, plus NULL gaps that are allowed on first orders.
    rows = [
        (1, 1, "prior", 1, 0, 9, None),       # valid: first order may lack a gap
        (2, 1, "prior", 2, 0, 9, 3.0),        # valid, repeated three times
        (2, 1, "prior", 2, 0, 9, 3.0),
        (2, 1, "prior", 2, 0, 9, 3.0),
        (3, 1, "prior", 3, 0, 9, None),       # null: later order without a gap
        (4, 2, "PRIOR", 1, 0, 9, None),       # bad_value: eval_set not exact
        (5, 2, "prior", 2, 0, 9, 1.0),        # key_conflict: order 5 twice, differing hour
        (5, 2, "prior", 2, 0, 10, 1.0),
        (6, None, "prior", 1, 0, 9, None),    # null: user missing
    ]
    df = spark.createDataFrame(rows, SCHEMAS["user_orders"])
    valid, quarantined = split_valid(df, SOURCE_RULES["user_orders"])
    assert sorted(r.order_id for r in valid.collect()) == [1, 2]
    reasons = Counter((r.order_id, r.reason) for r in quarantined.collect())
    assert reasons == Counter({
        (2, "repeat"): 2, (3, "null"): 1, (4, "bad_value"): 1, (5, "key_conflict"): 2, (6, "null"): 1,
    })
    assert valid.count() + quarantined.count() == len(rows)


def test_line_rules(spark):
    # Made-up lines: reordered out of range, NULL cart position, conflicting and identical repeats.
    rows = [(1, 10, 1, 0), (1, 11, 2, 2), (1, 12, None, 1), (2, 10, 1, 0), (2, 10, 2, 0), (3, 10, 1, 1), (3, 10, 1, 1)]
    df = spark.createDataFrame(rows, SCHEMAS["order_products_prior"])
    valid, quarantined = split_valid(df, SOURCE_RULES["order_products_prior"])
    assert sorted(tuple(r) for r in valid.collect()) == [(1, 10, 1, 0), (3, 10, 1, 1)]
    assert Counter(r.reason for r in quarantined.collect()) == Counter(
        {"bad_value": 1, "null": 1, "key_conflict": 2, "repeat": 1}
    )
