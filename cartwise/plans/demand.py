"""Weekly demand for each product, and forecasts of it for restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import partitions_for
from cartwise.plans.history import placed_orders, utc_week_start
from cartwise.plans.models import labeled_lines

# Weeks after which a sale counts half as much towards a product's share of all sales.
HALF_LIFE_WEEKS = 26


def forecast_product_demand(feed: DataFrame, prior: DataFrame, train: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of each catalog product in each week, beside the forecast made for that week.

    All products together are expected to sell what they sold the week before.
    That total is divided by the products' shares of all earlier sales, recent
    ones weighing more, so a product's few sales do not swing its own forecast
    while growth of the whole shop reaches every product at once.

    Weeks start on Monday, in UTC, and run from the second week with orders to the
    one after the last, whose demand is not known yet (NULL).  A forecast uses
    earlier weeks only.
    """
    placed = placed_orders(feed).select("order_id", utc_week_start(F.col("placed_at")).alias("week_start"))
    first, after_last = placed.agg(F.min("week_start")).scalar(), F.date_add(placed.agg(F.max("week_start")).scalar(), 7)
    every_week = F.explode(F.sequence(first, after_last, F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    lines = labeled_lines(prior.select("order_id", "product_id"), train.select("order_id", "product_id"))
    sold = (
        lines.join(placed.repartition(partitions_for(prior, train), "order_id"), "order_id")  # deals the lines alike
        .groupBy("order_id", "product_id", "week_start").agg(F.lit(1).alias("one"))
        .groupBy("product_id", "week_start").agg(F.count(F.lit(1)).alias("demand"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    # The weight doubles every half-life instead of older sales losing theirs: shares come out the same.
    weight = F.pow(F.lit(2.0), F.datediff("week_start", first) / (7 * HALF_LIFE_WEEKS))
    demand = (
        sold.select("product_id").distinct().select("product_id", every_week)
        .join(sold, ["product_id", "week_start"], "left").na.fill(0, ["demand"])
        .withColumn("weighted", F.col("demand") * weight)
    )
    in_order = Window.orderBy("week_start")  # one row per calendar week
    totals = (
        demand.groupBy("week_start").agg(F.sum("demand").alias("total"))
        .select(
            "week_start", F.lag("total").over(in_order).alias("last_total"),
            F.sum(F.col("total") * weight).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("all_before"),
        )
    )
    earlier = Window.partitionBy("product_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        demand.withColumn("sold_before", F.sum("weighted").over(earlier))
        .join(totals, "week_start")
        .where(F.col("week_start") > first)
        .select(
            "product_id", "week_start",
            F.when(F.col("week_start") < after_last, F.col("demand")).alias("demand"),
            F.coalesce(F.try_divide(F.col("sold_before"), F.col("all_before")) * F.col("last_total"), F.lit(0.0)).alias("forecast"),
        )
    )
