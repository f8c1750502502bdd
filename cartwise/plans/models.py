"""Staging views, the enriched line table and the order, product and user marts.

Layering: staging passes source columns through untouched; the enriched line
table stacks prior and train lines and attaches product, aisle and department;
the marts roll lines up to orders and products, and orders up to users.

Partitioning: the marts shuffle once on their grain (``order_id``,
the product columns, ``user_id``).  Line counts are aggregated before the
order join, in partitions that follow the number of orders, and partial
aggregation collapses the hot product's lines on the map side, so no task
receives a tenth of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import partitions_for, round_mean, round_ratio, to_units
from cartwise.sources.tables import Sources

ORDER_COLUMNS = [
    "order_id", "user_id", "eval_set", "order_number", "order_dow",
    "order_hour_of_day", "days_since_prior_order",
]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
JOINED_COLUMNS = [
    "order_id", "product_id", "product_name", "aisle_id", "aisle", "department_id",
    "department", "add_to_cart_order", "reordered", "source_label",
]
# The gap is censored: this value means "this many days or more".
GAP_CAP_DAYS = 30.0
# A catalog of at most this many products is sent to every task (some 100 MB).
BROADCAST_PRODUCTS = 1_000_000


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDER_COLUMNS)


def stg_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "aisle_id", "department_id", "product_name")


def stg_aisles(aisles: DataFrame) -> DataFrame:
    return aisles.select("aisle_id", "aisle")


def stg_departments(departments: DataFrame) -> DataFrame:
    return departments.select("department_id", "department")


def labeled_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Every prior and train line, all input columns kept, labelled with its file."""
    return prior.withColumn("source_label", F.lit("prior")).unionByName(
        train.withColumn("source_label", F.lit("train"))
    )


def stg_order_products(prior: DataFrame, train: DataFrame) -> DataFrame:
    return labeled_lines(prior.select(*LINE_COLUMNS), train.select(*LINE_COLUMNS)).select(
        *LINE_COLUMNS, "source_label"
    )


def int_order_products_joined(
    lines: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Lines with product name, aisle and department; unmatched lines drop out.

    Inner joins on single keys.  A product listed twice doubles its lines, as
    the catalog says it should; NULL keys never match.  Each lookup is joined to
    the lines by itself: Spark knows the size of a stored table, but guesses
    that of a join of tables far too high to broadcast it.  Products are looked
    up in memory, in every task or dealt by id: sorting the lines for a merge
    join would spill them to disk.
    """
    few = products.count() <= BROADCAST_PRODUCTS
    return (
        lines.join(products.hint("broadcast" if few else "shuffle_hash"), "product_id")
        .join(aisles, "aisle_id")
        .join(departments, "department_id")
        .select(*JOINED_COLUMNS)
    )


def fct_orders(orders: DataFrame, joined: DataFrame) -> DataFrame:
    """One row per order row, with basket size, reordered items and reorder ratio.

    Orders without lines keep NULL metrics; the capped flag is false, not
    NULL, when the gap is NULL.
    """
    parts = partitions_for(orders)
    baskets = joined.repartition(parts, "order_id").groupBy("order_id").agg(
        F.count("product_id").alias("order_size"),
        F.count_if(F.col("reordered") == 1).alias("reordered_items"),
    )
    return (
        orders.select(*ORDER_COLUMNS)
        .repartition(parts, "order_id")
        .join(baskets, "order_id", "left")
        .select(
            *ORDER_COLUMNS,
            F.coalesce(F.col("days_since_prior_order") == GAP_CAP_DAYS, F.lit(False)).alias(
                "is_days_since_prior_capped"
            ),
            "order_size",
            F.when(F.col("order_size").isNotNull(), F.col("reordered_items"))
            .cast("long")
            .alias("reordered_items"),
            round_ratio("reordered_items", "order_size", 3).alias("reorder_ratio"),
        )
    )


def dim_products(joined: DataFrame) -> DataFrame:
    """One row per product bought in a prior order, with its line and reorder counts."""
    keys = ["product_id", "product_name", "aisle_id", "aisle", "department_id", "department"]
    return (
        joined.where(F.col("source_label") == "prior")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("reordered") == 1).alias("total_reorders"),
        )
        .withColumn("reorder_rate", round_ratio("total_reorders", "total_orders", 3))
    )


def dim_users(fct: DataFrame) -> DataFrame:
    """One row per user: prior order count, habits over prior orders, train membership."""
    prior = F.col("eval_set") == "prior"
    prior_size = F.when(prior, F.col("order_size"))
    prior_ratio = to_units(F.when(prior, F.col("reorder_ratio")), 3)
    return fct.groupBy("user_id").agg(
        F.count_if(prior).alias("total_prior_orders"),
        F.max("order_number").alias("max_order_number"),
        round_mean(F.sum(prior_size), F.count(prior_size), 1).alias("avg_order_size"),
        round_mean(F.sum(prior_ratio), F.count(prior_ratio), 3, unit_places=3).alias(
            "avg_reorder_ratio"
        ),
        F.max(F.when(prior & (F.col("days_since_prior_order") == GAP_CAP_DAYS), 1).otherwise(0))
        .cast("long")
        .alias("has_capped_order"),
        (F.max(F.when(F.col("eval_set") == "train", 1).otherwise(0)) == 1).alias("is_train_user"),
    )


def staging(sources: Sources) -> dict[str, DataFrame]:
    """The five staging models, by name."""
    return {
        "stg_orders": stg_orders(sources.orders),
        "stg_products": stg_products(sources.products),
        "stg_aisles": stg_aisles(sources.aisles),
        "stg_departments": stg_departments(sources.departments),
        "stg_order_products": stg_order_products(sources.prior, sources.train),
    }


def joined_lines(sources: Sources) -> DataFrame:
    """The enriched line table computed from the sources (not stored)."""
    return int_order_products_joined(
        stg_order_products(sources.prior, sources.train),
        stg_products(sources.products),
        stg_aisles(sources.aisles),
        stg_departments(sources.departments),
    )
