"""Pairs of nearly equal names, without comparing every name with every other.

A name is the set of its runs of three characters.  Two sets that overlap by at
least a given share must have one of their rarest pieces in common: as many of
them as would leave too few others for the overlap.  So only these pieces are
joined on, rarest first, and a common piece such as a pack size proposes no
pairs.

Most names that share a rare piece have little else in common.  So pieces also
fall into a few groups by their hash, and each name counts its pieces in every
group: of a group, two names share at most the smaller count.  Only pairs that
may still overlap enough leave the join, to be compared in full.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST = Fraction(7, 10)
# More groups rule out more pairs, but widen the joined rows.
PIECE_GROUPS = 24


def name_pieces(name: Column, length: int = 3) -> Column:
    """Distinct runs of ``length`` characters; a shorter name is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - (length - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(length))))


def candidate_pairs(names: DataFrame, least: Fraction = LEAST) -> DataFrame:
    """Pairs ``a`` < ``b`` of names whose pieces may overlap by ``least`` or more; none that do is missing."""
    pieces = names.select("name", F.explode(name_pieces(F.col("name"))).alias("piece"))
    spread = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    of_name, group = Window.partitionBy("name"), F.pmod(F.hash("piece"), F.lit(PIECE_GROUPS))
    groups = [f"group_{i}" for i in range(PIECE_GROUPS)]
    ranked = pieces.join(spread, "piece").withColumn("rank", F.row_number().over(of_name.orderBy("names", "piece"))).select(
        "piece", "name", "rank", F.count(F.lit(1)).over(of_name).alias("n"),
        *(F.count_if(group == i).over(of_name).alias(c) for i, c in enumerate(groups)),
    )
    # A partner shares at least n * least pieces, so one of them is among the rarest n - n * least + 1.
    enough = F.ceil(F.col("n") * F.lit(least.numerator) / F.lit(least.denominator))
    rare = ranked.where(F.col("rank") <= F.col("n") - enough + 1)
    a, b = rare.alias("a"), rare.alias("b")
    total = F.col("a.n") + F.col("b.n")
    suffices = lambda shared: shared * (least.numerator + least.denominator) >= total * least.numerator
    fits = lambda x, y: F.col(f"{x}.n") * least.denominator >= F.col(f"{y}.n") * least.numerator
    # From the first piece that two names share on, the rest of both must suffice for the overlap.
    rest = 1 + F.least(F.col("a.n") - F.col("a.rank"), F.col("b.n") - F.col("b.rank"))
    shared_at_most = reduce(Column.__add__, (F.least(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in groups))
    return (
        a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.name") < F.col("b.name")) & fits("a", "b") & fits("b", "a") & suffices(rest) & suffices(shared_at_most))
        .select(F.col("a.name").alias("a"), F.col("b.name").alias("b")).distinct()
    )


def similar_names(names: DataFrame, least: Fraction = LEAST) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct names whose pieces overlap by ``least`` or more, with their ``similarity``.

    ``names`` has one column, ``name``, without NULLs or repeats.
    """
    pairs = candidate_pairs(names, least)
    own = names.select("name", name_pieces(F.col("name")).alias("pieces"))
    for side in ("a", "b"):
        pairs = pairs.join(own.toDF(side, f"{side}_pieces"), side)
    both = F.size(F.array_intersect("a_pieces", "b_pieces"))
    either = F.size("a_pieces") + F.size("b_pieces") - both
    return pairs.where(both * (least.numerator + least.denominator) >= (F.size("a_pieces") + F.size("b_pieces")) * least.numerator).select(
        "a", "b", (both / either).alias("similarity")
    )


def near_duplicate_products(products: DataFrame, least: Fraction = LEAST) -> DataFrame:
    """Pairs of products whose names are nearly equal.

    ``products`` has one row per ``product_id`` with its ``product_name`` and the
    ``name_key`` that is compared; products without a key are left out.  Each
    distinct key is compared once, however many products carry it.
    """
    keyed = products.where("name_key IS NOT NULL").select("product_id", "product_name", "name_key")
    names = keyed.select(F.col("name_key").alias("name")).distinct()
    same = names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity"))
    close = similar_names(names, least)
    linked = same.union(close).union(close.select("b", "a", "similarity"))
    side = lambda s, key: keyed.select(
        F.col("name_key").alias(key), F.col("product_id").alias(f"product_{s}"), F.col("product_name").alias(f"name_{s}")
    )
    return (
        linked.join(side("a", "a"), "a").join(side("b", "b"), "b").where("product_a < product_b")
        .select("product_a", "product_b", "name_a", "name_b", "similarity")
    )
