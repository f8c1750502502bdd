"""Domain-rule checks over order histories, reorder flags and mart totals.

Per-user rules are aggregated per user and joined back where a row needs its
user's maximum, rather than evaluated in a window: an aggregate splits across
map tasks before the shuffle, and adaptive execution can split the join
partition of a user with very many orders, which a window partition cannot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.plans.models import labeled_lines, LINE_COLUMNS
from cartwise.plans.reports import unambiguous_orders


def order_sequence_violations(orders: DataFrame) -> DataFrame:
    """(user_id, rule, n_rows) for each user breaking a history rule.

    numbering: distinct order numbers are not exactly 1..max (n_rows 0).
    first_gap: a first order carries a gap.  later_gap: a later order has none.
    final_set: an order below the last is not 'prior', or the last is neither
    'train' nor 'test'.
    """
    gap = F.col("days_since_prior_order")
    number = F.col("order_number")
    per_user = orders.groupBy("user_id").agg(
        F.min(number).alias("lo"),
        F.max(number).alias("hi"),
        F.count_distinct(number).alias("n_numbers"),
        F.count_if((number == 1) & gap.isNotNull()).alias("first_gap"),
        F.count_if((number > 1) & gap.isNull()).alias("later_gap"),
    )
    eval_set = F.col("eval_set")
    final_set = (
        orders.select("user_id", "order_number", "eval_set")
        .join(per_user.select("user_id", "hi"), "user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(
                ((number < F.col("hi")) & ~F.coalesce(eval_set == "prior", F.lit(False)))
                | ((number == F.col("hi")) & ~F.coalesce(eval_set.isin("train", "test"), F.lit(False)))
            ).alias("final_set")
        )
    )
    numbering = per_user.where(
        F.col("hi").isNotNull() & ((F.col("lo") != 1) | (F.col("n_numbers") != F.col("hi")))
    ).select("user_id", F.lit("numbering").alias("rule"), F.lit(0).cast("long").alias("n_rows"))
    gaps = per_user.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.lit("first_gap").alias("rule"), F.col("first_gap").alias("n_rows")),
                F.struct(F.lit("later_gap").alias("rule"), F.col("later_gap").alias("n_rows")),
            )
        ).alias("r"),
    ).select("user_id", "r.rule", "r.n_rows")
    finals = final_set.select("user_id", F.lit("final_set").alias("rule"), F.col("final_set").alias("n_rows"))
    return reduce(
        DataFrame.unionByName,
        [numbering, gaps.where(F.col("n_rows") > 0), finals.where(F.col("n_rows") > 0)],
    )


def reorder_flag_mismatches(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Lines whose ``reordered`` is NULL or disagrees with the user's purchase history."""
    lines = labeled_lines(prior.select(*LINE_COLUMNS), train.select(*LINE_COLUMNS)).join(
        unambiguous_orders(orders), "order_id"
    )
    first_bought = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.min("order_number").alias("first_number"))
    )
    expected = (
        F.when(F.col("order_number") > F.col("first_number"), 1).otherwise(0).cast("long")
    )
    return (
        lines.join(first_bought, ["user_id", "product_id"], "left")
        .withColumn("expected_reordered", expected)
        .where(F.col("reordered").isNull() | (F.col("reordered") != F.col("expected_reordered")))
        .select("order_id", "product_id", "source_label", "reordered", "expected_reordered")
    )


def line_file_issues(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Orders whose lines are not in the file that their evaluation set calls for.

    One row per order and ``issue``: ``both_files`` hold lines of the order, it is
    an ``unknown_order``, its lines are in a ``wrong_file``, or it has ``no_lines``
    though its set calls for some.  Evaluation sets are compared exactly.  Both
    sides are counted per order before they meet.
    """
    in_file = lambda lines, p, t: lines.select("order_id", F.lit(p).alias("p"), F.lit(t).alias("t"))
    lines = in_file(prior, 1, 0).union(in_file(train, 0, 1)).groupBy("order_id").agg(
        F.sum("p").alias("prior_lines"), F.sum("t").alias("train_lines")
    )
    has = lambda name: F.coalesce(F.bool_or(F.col("eval_set") == name), F.lit(False))
    sets = orders.groupBy("order_id").agg(has("prior").alias("is_prior"), has("train").alias("is_train"))
    p, t, known = F.col("prior_lines") > 0, F.col("train_lines") > 0, F.col("is_prior").isNotNull()
    issues = F.array_compact(F.array(
        F.when(p & t, "both_files"),
        F.when(~known, "unknown_order"),
        F.when(known & (p & ~F.col("is_prior") | t & ~F.col("is_train")), "wrong_file"),
        F.when(known & (F.col("is_prior") | F.col("is_train")) & ~p & ~t, "no_lines"),
    ))
    return lines.join(sets, "order_id", "full").fillna(0, ["prior_lines", "train_lines"]).select(
        "order_id", F.explode(issues).alias("issue"), "prior_lines", "train_lines"
    )


def mart_reconciliation(
    orders: DataFrame, joined: DataFrame, fct: DataFrame, dim_products: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Mart totals against their inputs: (check_name, left_value, right_value, passed)."""
    known_orders = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()

    def one(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.select(F.lit(name).alias("check_name"), F.col("l").cast("long").alias("v"),
                           F.lit("l").alias("side")).unionByName(
            right.select(F.lit(name).alias("check_name"), F.col("r").cast("long").alias("v"),
                         F.lit("r").alias("side")))

    parts = [
        one("orders", fct.agg(F.count(F.lit(1)).alias("l")), orders.agg(F.count(F.lit(1)).alias("r"))),
        one(
            "order_lines",
            fct.agg(F.coalesce(F.sum("order_size"), F.lit(0)).alias("l")),
            joined.join(known_orders, "order_id", "left_semi").agg(F.count(F.lit(1)).alias("r")),
        ),
        one(
            "prior_lines",
            dim_products.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("l")),
            joined.where(F.col("source_label") == "prior").agg(F.count(F.lit(1)).alias("r")),
        ),
        one(
            "users",
            dim_users.agg(F.count(F.lit(1)).alias("l")),
            orders.agg(F.count_distinct("user_id").alias("r")),
        ),
    ]
    sides = reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "l", F.col("v"))).alias("left_value"),
        F.max(F.when(F.col("side") == "r", F.col("v"))).alias("right_value"),
    )
    return sides.withColumn("passed", F.col("left_value") == F.col("right_value"))
