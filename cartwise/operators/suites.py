"""The declared check suites of the staging models and the marts.

Each declaration names a model, a column, a check kind and its arguments.  A
suite is evaluated with one aggregate per model for all of its row-level
checks (not-NULL, accepted values, ranges), plus one grouped aggregate per
uniqueness check, in partitions that follow the model's rows so that no task
holds ever more keys, and reported as one row per declaration:
``(model, column_name, check_name, failures, passed)``.

``failures`` counts rows in scope for not-NULL and range checks, and distinct
offending values for uniqueness and accepted-values checks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import partitions_for

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | accepted_values | accepted_range
    scope: str | None = None
    values: tuple = ()
    minimum: float | None = None
    maximum: float | None = None


def _not_null(model: str, columns: list[str], scopes: dict[str, str] | None = None) -> list[Check]:
    scopes = scopes or {}
    return [Check(model, c, "not_null", scope=scopes.get(c)) for c in columns]


_ORDER_COLUMNS = [
    "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
    "days_since_prior_order",
]
_EVAL_SETS = ("prior", "train", "test")
_LATER_ORDER = "order_number > 1"
_NOT_TEST = "eval_set <> 'test'"

STAGING_CHECKS: list[Check] = [
    *_not_null("stg_orders", _ORDER_COLUMNS, {"days_since_prior_order": _LATER_ORDER}),
    Check("stg_orders", "order_id", "unique"),
    Check("stg_orders", "eval_set", "accepted_values", values=_EVAL_SETS),
    *_not_null("stg_products", ["product_id", "aisle_id", "department_id", "product_name"]),
    Check("stg_products", "product_id", "unique"),
    *_not_null(
        "stg_order_products",
        ["order_id", "product_id", "add_to_cart_order", "reordered", "source_label"],
    ),
    Check("stg_order_products", "reordered", "accepted_values", values=(0, 1)),
    Check("stg_order_products", "source_label", "accepted_values", values=("prior", "train")),
    *_not_null("stg_aisles", ["aisle_id", "aisle"]),
    Check("stg_aisles", "aisle_id", "unique"),
    *_not_null("stg_departments", ["department_id", "department"]),
    Check("stg_departments", "department_id", "unique"),
]

MART_CHECKS: list[Check] = [
    *_not_null(
        "fct_orders",
        [*_ORDER_COLUMNS, "is_days_since_prior_capped", "order_size", "reordered_items", "reorder_ratio"],
        {
            "days_since_prior_order": _LATER_ORDER,
            "order_size": _NOT_TEST,
            "reordered_items": _NOT_TEST,
            "reorder_ratio": _NOT_TEST,
        },
    ),
    Check("fct_orders", "order_id", "unique"),
    Check("fct_orders", "eval_set", "accepted_values", values=_EVAL_SETS),
    Check("fct_orders", "reorder_ratio", "accepted_range", scope=_NOT_TEST, minimum=0, maximum=1),
    *_not_null(
        "dim_products",
        ["product_id", "product_name", "aisle_id", "aisle", "department_id", "department",
         "total_orders", "total_reorders", "reorder_rate"],
    ),
    Check("dim_products", "product_id", "unique"),
    Check("dim_products", "reorder_rate", "accepted_range", minimum=0, maximum=1),
    *_not_null(
        "dim_users",
        ["user_id", "total_prior_orders", "max_order_number", "avg_order_size",
         "avg_reorder_ratio", "has_capped_order", "is_train_user"],
    ),
    Check("dim_users", "user_id", "unique"),
    Check("dim_users", "avg_reorder_ratio", "accepted_range", minimum=0, maximum=1),
]


def _in_scope(check: Check):
    return F.lit(True) if check.scope is None else F.coalesce(F.expr(check.scope), F.lit(False))


def _row_level_failures(check: Check):
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(_in_scope(check) & c.isNull())
    if check.kind == "accepted_range":
        outside = c.isNotNull() & ((c < check.minimum) | (c > check.maximum))
        return F.count_if(_in_scope(check) & outside)
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(check.values)), c))
    raise ValueError(check.kind)


def _report_row(ordinal: int, check: Check, failures) -> "F.Column":
    return F.struct(
        F.lit(ordinal).alias("ordinal"),
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def run_suite(tables: dict[str, DataFrame], checks: list[Check], first_ordinal: int = 0) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` (by model name); one report row per check."""
    parts: list[DataFrame] = []
    numbered = list(enumerate(checks, start=first_ordinal))
    for model in dict.fromkeys(c.model for _, c in numbered):
        df = tables[model]
        row_level = [(i, c) for i, c in numbered if c.model == model and c.kind != "unique"]
        if row_level:
            aggs = [_row_level_failures(c).alias(f"f{i}") for i, c in row_level]
            one = df.agg(*aggs)
            parts.append(
                one.select(F.explode(F.array(*[_report_row(i, c, F.col(f"f{i}")) for i, c in row_level])).alias("r"))
            )
        for i, c in numbered:
            if c.model == model and c.kind == "unique":
                repeated = (
                    df.where(F.col(c.column).isNotNull())
                    .repartition(partitions_for(df), c.column)
                    .groupBy(c.column)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1)
                    .agg(F.count(F.lit(1)).alias("failures"))
                )
                parts.append(repeated.select(_report_row(i, c, F.col("failures")).alias("r")))
    report = reduce(DataFrame.unionByName, parts)
    return report.select("r.*").withColumn("passed", F.col("failures") == 0)


def ordered_report(report: DataFrame) -> DataFrame:
    """The report in declaration order, without its ordinal."""
    return report.orderBy("ordinal").select(*REPORT_COLUMNS)
