"""Split a source table into valid rows and quarantined rows with a reason.

Rules, the first failing one naming the reason:

* ``null``: a column is NULL (some columns may be allowed NULL under a condition);
* ``bad_value``: a value outside its accepted set;
* ``key_conflict``: another, different row has the same key;
* ``repeat``: each extra copy of an identical row; one copy stays valid.

The rules are decided once per distinct row version (all columns, NULLs equal).
Rows are dealt once by the first key column, in partitions that follow their
number, so versions are counted and compared where they are.  Copies are
identical, so each version is then written out as often as it occurred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import partitions_for


@dataclass(frozen=True)
class RowRules:
    key: tuple[str, ...]
    null_allowed: dict[str, str]  # column -> SQL condition under which NULL is allowed
    bad_value: str | None  # SQL condition that is true for a bad value


# Validation rules of each source table, by file name.
SOURCE_RULES: dict[str, RowRules] = {
    "user_orders": RowRules(
        ("order_id",),
        {"days_since_prior_order": "order_number = 1"},
        "eval_set NOT IN ('prior', 'train', 'test')",
    ),
    "products": RowRules(("product_id",), {}, None),
    "order_products_prior": RowRules(("order_id", "product_id"), {}, "reordered NOT IN (0, 1)"),
    "order_products_train": RowRules(("order_id", "product_id"), {}, "reordered NOT IN (0, 1)"),
    "aisles": RowRules(("aisle_id",), {}, None),
    "departments": RowRules(("department_id",), {}, None),
}


def _has_null(columns: list[str], rules: RowRules) -> Column:
    conds = []
    for c in columns:
        cond = F.col(c).isNull()
        if c in rules.null_allowed:
            cond = cond & ~F.coalesce(F.expr(rules.null_allowed[c]), F.lit(False))
        conds.append(cond)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def classify_rows(df: DataFrame, rules: RowRules) -> DataFrame:
    """Every input row with ``reason`` (NULL for a valid row)."""
    columns = df.columns
    dealt = df.repartition(partitions_for(df), rules.key[0])
    versions = dealt.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    bad = F.coalesce(F.expr(rules.bad_value), F.lit(False)) if rules.bad_value else F.lit(False)
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*rules.key))
    judged = versions.withColumn("_versions", per_key).withColumn(
        "_reason",
        F.when(_has_null(columns, rules), "null")
        .when(bad, "bad_value")
        .when(F.col("_versions") > 1, "key_conflict"),
    )
    copies = judged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.select(*columns, F.coalesce("_reason", F.when(F.col("_copy") > 1, F.lit("repeat"))).alias("reason"))


def split_valid(df: DataFrame, rules: RowRules) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``)."""
    classified = classify_rows(df, rules)
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    quarantined = classified.where(F.col("reason").isNotNull())
    return valid, quarantined
