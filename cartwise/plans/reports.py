"""Reports over the raw tables and the marts.

Discovery reports read the raw tables as delivered (row counts, the eval-set
split, the gap distribution); reorder reports read the enriched lines and the
marts.  Each is a single aggregation, so each costs one shuffle of partial
aggregates whose size is bounded by the number of groups, not by the data.
Sorting is only for presentation of small results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import partitions_for, round_mean, round_ratio, rounded_avg, scaled_rounded_avg
from cartwise.sources.tables import REPORT_NAMES, Sources

# Tenure segments by number of prior orders: (label, lowest, highest or None), inclusive.
SEGMENTS = [
    ("1. New (1-3 orders)", 1, 3),
    ("2. Growing (4-9 orders)", 4, 9),
    ("3. Established (10-19 orders)", 10, 19),
    ("4. Veteran (20+ orders)", 20, None),
]


def _reorder_counts(lines: DataFrame, *keys: str) -> DataFrame:
    return (
        lines.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_order_lines"),
            F.count_if(F.col("reordered") == 1).alias("reorders"),
        )
        .withColumn("reorder_rate", round_ratio("reorders", "total_order_lines", 3))
    )


def _prior(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("source_label") == "prior")


def table_row_counts(sources: Sources) -> DataFrame:
    """Row count of each raw table; an empty table still gets its row."""
    frames = sources.by_file_name()
    parts = [
        frames[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for name, label in REPORT_NAMES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def eval_set_split(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("eval_set")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn("orders_per_user", round_ratio("order_count", "user_count", 1))
        .orderBy(F.desc("order_count"), F.asc_nulls_first("eval_set"))
    )


def order_gap_histogram(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("days_since_prior_order")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_first("days_since_prior_order"))
    )


def gap_null_profile(orders: DataFrame, lowest: int = 10) -> DataFrame:
    """NULL gaps for the ``lowest`` smallest order numbers (a top-k report)."""
    return (
        orders.groupBy("order_number")
        .agg(
            F.count_if(F.col("days_since_prior_order").isNull()).alias("null_count"),
            F.count(F.lit(1)).alias("total_orders"),
        )
        .where(F.col("order_number").isNotNull())
        .orderBy("order_number")
        .limit(lowest)
        .withColumn("null_pct", round_mean(F.col("null_count") * 100, F.col("total_orders"), 1))
    )


def department_reorder_rate(prior: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Reorder rate per department name, straight from the raw tables (no aisle join)."""
    lines = (
        prior.select("product_id", "reordered")
        .join(products.select("product_id", "department_id"), "product_id")
        .join(departments.select("department_id", "department"), "department_id")
    )
    return _reorder_counts(lines, "department").orderBy(F.desc("reorder_rate"), "department")


def segment_of(total_prior_orders: str = "total_prior_orders"):
    c = F.col(total_prior_orders)
    expr = None
    for label, lo, hi in SEGMENTS:
        cond = c >= lo if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def user_segments(dim_users: DataFrame) -> DataFrame:
    return dim_users.where(F.col("total_prior_orders") > 0).withColumn(
        "user_segment", segment_of()
    )


def user_segment_reorder(dim_users: DataFrame) -> DataFrame:
    """Reorder ratio, basket size and capped-gap share per tenure segment."""
    return (
        user_segments(dim_users)
        .where(F.col("user_segment").isNotNull())
        .groupBy("user_segment")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            rounded_avg("avg_reorder_ratio", 3, unit_places=3).alias("avg_reorder_ratio"),
            rounded_avg("avg_order_size", 1, unit_places=1).alias("avg_order_size"),
            scaled_rounded_avg("has_capped_order", 100, 1).alias("pct_with_capped_order"),
        )
        .orderBy("user_segment")
    )


def aisle_reorder_rate(joined: DataFrame) -> DataFrame:
    return _reorder_counts(_prior(joined), "aisle_id", "aisle")


def order_dow_hour_counts(orders: DataFrame) -> DataFrame:
    return (
        orders.select("order_dow", "order_hour_of_day", "order_id")
        .distinct()
        .groupBy("order_dow", "order_hour_of_day")
        .agg(F.count("order_id").alias("order_count"))
    )


def reorder_rate_by_hour(joined: DataFrame, orders: DataFrame) -> DataFrame:
    placed = orders.select("order_id", "user_id", "order_number", "order_hour_of_day").distinct()
    lines = _prior(joined).select("order_id", "reordered").join(placed, "order_id")
    return _reorder_counts(lines, "order_hour_of_day")


def reorder_rate_by_cart_position(prior: DataFrame) -> DataFrame:
    return _reorder_counts(prior, "add_to_cart_order")


def product_cart_position(prior: DataFrame) -> DataFrame:
    pos = F.col("add_to_cart_order")
    return (
        prior.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_order_lines"),
            F.count_if(pos == 1).alias("first_in_cart"),
            round_mean(F.sum(pos), F.count(pos), 2).alias("avg_cart_position"),
        )
    )


def unambiguous_orders(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, user_id, order_number); order ids with several such triples are dropped.

    One aggregate per order id: all its rows agree on a column when none or all
    are NULL there and the lowest value is also the highest.
    """
    rows = F.count(F.lit(1))
    agrees = lambda c: (F.count(c) == 0) | ((F.count(c) == rows) & (F.min(c) == F.max(c)))
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("user_id").alias("user_id"), F.min("order_number").alias("order_number"),
            (agrees("user_id") & agrees("order_number")).alias("_agree"),
        )
        .where("_agree")
        .select("order_id", "user_id", "order_number")
    )


def lines_by_user(lines: DataFrame, orders: DataFrame, parts: int) -> DataFrame:
    """``lines`` in unambiguous orders with their user and order number, each user's in one of ``parts`` partitions.

    Whatever is then grouped by user, or by user and something else, needs no further shuffle.
    """
    owners = unambiguous_orders(orders.repartition(parts, "order_id"))  # the join deals the lines alike
    return lines.join(owners, "order_id").repartition(parts, "user_id")


def _prior_purchases(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id, order_id, order_number) of prior lines in unambiguous orders."""
    lines = prior.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return (
        lines_by_user(lines, orders, partitions_for(prior))
        .select("user_id", "product_id", "order_id", "order_number")
        .distinct()
    )


def _purchases_per_user_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times_bought"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
    )


def user_product_history(orders: DataFrame, prior: DataFrame) -> DataFrame:
    lines = _prior_purchases(orders, prior)
    per_product = _purchases_per_user_product(lines)
    per_user = (
        lines.select("user_id", "order_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("user_prior_orders"))
    )
    return per_product.join(per_user, "user_id").select(
        "user_id", "product_id", "times_bought", "first_order_number", "last_order_number",
        "user_prior_orders",
    )


def product_repurchase_interval(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """How often each product is bought again by the same user, and how many orders apart.

    For one user and product bought in orders numbered n1 < ... < nk, the
    gaps between consecutive purchases sum to nk - n1, so the mean gap over
    all repurchases of a product is sum(last - first) / sum(times - 1) over
    its buyers.  Both sums are plain aggregates of the per-pair summary: no
    window over a user's history, and a popular product is combined map-side.
    """
    pairs = _purchases_per_user_product(_prior_purchases(orders, prior))
    times = F.col("times_bought")
    span = F.col("last_order_number") - F.col("first_order_number")
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(times >= 2).alias("repeat_buyers"),
        round_ratio(F.count_if(times >= 2), F.count(F.lit(1)), 3).alias("repeat_buyer_share"),
        F.sum(times - 1).alias("repurchases"),
        round_mean(F.sum(span), F.sum(times - 1), 2).alias("mean_orders_between_purchases"),
    )


def department_reorder_by_segment(joined: DataFrame, orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    segments = user_segments(dim_users).where(F.col("user_segment").isNotNull())
    owners = orders.select("order_id", "user_id").distinct()
    lines = (
        _prior(joined)
        .select("order_id", "department_id", "department", "reordered")
        .join(owners, "order_id")
        .join(segments.select("user_id", "user_segment"), "user_id")
    )
    return _reorder_counts(lines, "user_segment", "department_id", "department")


def user_order_cadence(orders: DataFrame) -> DataFrame:
    gap = F.col("days_since_prior_order")
    exact = F.when(gap < 30, gap)
    return (
        orders.distinct()
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_if(gap < 30).alias("exact_gaps"),
            F.count_if(gap == 30).alias("capped_gaps"),
            round_mean(F.sum(F.round(exact).cast("long")), F.count(exact), 1).alias("mean_exact_gap"),
        )
    )


def basket_size_histogram(fct: DataFrame) -> DataFrame:
    return (
        fct.where(F.col("order_size").isNotNull())
        .select("order_size", "order_id")
        .distinct()
        .groupBy("order_size")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def products_never_bought(products: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    bought = prior.select("product_id").union(train.select("product_id")).distinct()
    return (
        products.dropDuplicates(["product_id"])
        .join(bought, "product_id", "left_anti")
        .select("product_id", "product_name", "aisle_id", "department_id")
    )


def order_size_by_dow(fct: DataFrame) -> DataFrame:
    size = F.col("order_size")
    return (
        fct.where(size.isNotNull())
        .groupBy("order_dow")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            round_mean(F.sum(size), F.count(size), 1).alias("avg_order_size"),
        )
    )


def top_reordered_products(dim_products: DataFrame, k: int = 10, min_orders: int = 100) -> DataFrame:
    """The ``k`` highest reorder rates among products with at least ``min_orders`` prior lines."""
    top = (
        dim_products.where(F.col("total_orders") >= min_orders)
        .orderBy(F.desc("reorder_rate"), F.asc("product_id"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("reorder_rate"), F.asc("product_id")))
    return top.select(
        rank.alias("rank"), "product_id", "product_name", "total_orders", "reorder_rate"
    )


def first_reorder_aisle(joined: DataFrame, orders: DataFrame, aisles: DataFrame) -> DataFrame:
    """Aisle of each user's first reordered line, counted over users.

    The per-user minimum runs over numeric fields only; aisle names are
    attached after the count from the aisle lookup the lines were enriched with.
    """
    pos = F.col("add_to_cart_order")
    lines = (
        _prior(joined)
        .where(F.col("reordered") == 1)
        .select("order_id", "product_id", "add_to_cart_order", "aisle_id")
        .join(unambiguous_orders(orders), "order_id")
    )
    first = lines.groupBy("user_id").agg(
        F.min(
            F.struct(
                F.col("order_number"), pos.isNull().alias("_pos_missing"), pos,
                F.col("product_id"), F.col("aisle_id"),
            )
        ).alias("first")
    )
    per_aisle = first.groupBy(F.col("first.aisle_id").alias("aisle_id")).agg(
        F.count(F.lit(1)).alias("user_count")
    )
    names = aisles.select("aisle_id", "aisle")
    return per_aisle.join(names, "aisle_id").select("aisle_id", "aisle", "user_count")


def reliable_training_users(dim_users: DataFrame, threshold: int = 10) -> DataFrame:
    return dim_users.where(
        F.col("is_train_user") & (F.col("total_prior_orders") >= threshold)
    ).select("user_id", "total_prior_orders", "avg_order_size", "avg_reorder_ratio")


def top_products_per_department(
    joined: DataFrame, products: DataFrame, departments: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` products with most prior lines in each department.

    Counting and ranking use ids only; Spark keeps just the top ``k`` per
    department in each task before the shuffle.  Names come from the catalog
    and the department lookup after ranking.
    """
    counts = _prior(joined).groupBy("department_id", "product_id").agg(F.count(F.lit(1)).alias("line_count"))
    w = Window.partitionBy("department_id").orderBy(F.desc("line_count"), F.asc("product_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    product_names = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return (
        top.join(product_names, "product_id")
        .join(departments.select("department_id", "department"), "department_id")
        .select("department_id", "rank", "department", "product_id", "product_name", "line_count")
    )
