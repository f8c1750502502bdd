"""Repeatable development samples of whole user histories.

A user is in the sample when a 64-bit hash of ``user_id`` falls in the lowest
``fraction`` of the hash range.  The decision depends on the id alone, so the
same users are drawn in every run, at every data size and on every
partitioning, and a user's orders and lines are always kept together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets; the sample keeps round(fraction * BUCKETS) of them.
BUCKETS = 1_000_000


def user_in_sample(user_id: Column, fraction: float) -> Column:
    keep = int(round(fraction * BUCKETS))
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)) < keep


def sample_users(
    orders: DataFrame, prior: DataFrame, train: DataFrame, fraction: float = 0.01
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sampled orders, their prior lines, their train lines)."""
    sampled = orders.where(user_in_sample(F.col("user_id"), fraction))
    ids = sampled.select("order_id").distinct()
    return (
        sampled,
        prior.join(ids, "order_id", "left_semi"),
        train.join(ids, "order_id", "left_semi"),
    )
