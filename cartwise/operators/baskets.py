"""Market-basket mining: co-occurring pairs, frequent itemsets and rules.

A basket is the set of distinct non-NULL products of one order; ``N`` counts
every order, including one whose products are all NULL.  Support thresholds
are compared exactly in integers (``count * denominator >= numerator * N``),
never through a rounded floating-point product.

Pairs use one round of Apriori: products below the threshold cannot be in a
frequent pair, so only frequent products are paired within each basket, and
the pair counts are combined on the map side before the shuffle.  Itemsets of
every size come from Spark's parallel FP-growth, which drops infrequent products
before it shuffles, and rules are derived from the itemsets by joins.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import partitions_for
from cartwise.sources.sinks import write_table


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with a non-NULL product, hash-partitioned by order.

    Repeated lines are rare, so nothing is lost by removing them after the
    shuffle; partitioning by ``order_id`` (a basket is small, so no order is a
    hot key) lets the pairing self-join reuse this one shuffle for both sides.
    """
    return (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .repartition("order_id")
        .distinct()
    )


def basket_count(lines: DataFrame) -> int:
    return lines.select("order_id").distinct().count()


def min_count(n_baskets: int, share: Fraction) -> int:
    """Smallest whole count that is at least ``share * n_baskets``."""
    need = share * n_baskets
    return -((-need.numerator) // need.denominator)


def frequent_products(items: DataFrame, least: int) -> DataFrame:
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= least)
    )


def pair_cooccurrence(lines: DataFrame, share: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Product pairs in at least ``share`` of baskets, with support and lift (unrounded)."""
    n = basket_count(lines)
    least = min_count(n, share)
    items = basket_items(lines)
    frequent = frequent_products(items, least)
    kept = items.join(frequent.select("product_id"), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= least)
    )
    singles = frequent.select("product_id", (F.col("order_count") / F.lit(float(n))).alias("s"))
    sa = singles.select(F.col("product_id").alias("product_a"), F.col("s").alias("support_a"))
    sb = singles.select(F.col("product_id").alias("product_b"), F.col("s").alias("support_b"))
    support = F.col("pair_orders") / F.lit(float(n))
    return (
        pairs.join(sa, "product_a")
        .join(sb, "product_b")
        .select(
            "product_a", "product_b", "pair_orders", support.alias("support"),
            (support / (F.col("support_a") * F.col("support_b"))).alias("lift"),
        )
    )


def frequent_itemsets(
    lines: DataFrame, share: Fraction = Fraction(2, 1000), partitions: int | None = None, stored_at: str | None = None
) -> DataFrame:
    """Every product set in at least ``share`` of baskets: items (ascending), size, count, support.

    Every order is one FP-growth transaction, also one without products, so the
    transaction count is ``N`` itself.  Mining passes over the baskets several
    times: with a path in ``stored_at`` they are written there first, so the lines
    are read and shuffled once.  Without a number of ``partitions``, it follows
    the number of baskets, so that no task reads ever more of them.
    """
    spark = lines.sparkSession
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items")
    if stored_at:
        baskets = write_table(baskets, stored_at)
    n = baskets.count()
    least = min_count(n, share)
    if n == 0:
        return spark.createDataFrame([], "items array<bigint>, size int, order_count bigint, support double")
    # FP-growth keeps sets with count >= ceil(minSupport * N); aim just below the exact bound.
    fp = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=1.0)
    partitions = partitions or partitions_for(baskets)
    found = fp.setNumPartitions(partitions).fit(baskets.repartition(partitions)).freqItemsets
    return found.where(F.col("freq") >= least).select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("long").alias("order_count"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_confidence: Fraction = Fraction(1, 5)) -> DataFrame:
    """Rules A -> c for each frequent S (size >= 2) and c in S, with A = S without c.

    Confidence is compared in whole basket counts, so a rule exactly at the threshold stays.
    """
    candidates = itemsets.where(F.col("size") >= 2).select(
        F.col("items").alias("s_items"), F.col("support").alias("s_support"), F.col("order_count").alias("s_count"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_remove("s_items", F.col("consequent")))
    antecedents = itemsets.select(
        F.col("items").alias("antecedent"), F.col("support").alias("a_support"), F.col("order_count").alias("a_count")
    )
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("c_support")
    )
    confidence = F.col("s_support") / F.col("a_support")
    return (
        candidates.join(antecedents, "antecedent")
        .join(singles, "consequent")
        .where(F.col("s_count") * min_confidence.denominator >= F.col("a_count") * min_confidence.numerator)
        .select(
            "antecedent", "consequent", F.col("s_support").alias("support"),
            confidence.alias("confidence"), (confidence / F.col("c_support")).alias("lift"),
        )
    )
