"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are mergeable summaries, so each map task summarises its own rows
and only the summaries are shuffled: HyperLogLog sketches for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, and plain
counts per key for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of a full sketch's size: the standard error is about 0.8%.
# A sketch of few values stays small.
DISTINCT_LOG_SIZE = 14
# Rank accuracy of percentile_approx is 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, out: str, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``key``."""
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, log_size)).alias(out))


def approx_quantiles(
    df: DataFrame, key: str, value: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per ``key``, the approximate quantiles of ``value`` named by ``quantiles``."""
    qs = list(quantiles.values())
    agg = df.groupBy(key).agg(F.percentile_approx(value, qs, accuracy).alias("_q"))
    return agg.select(key, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts.

    A key's rows are counted with partial aggregation (each map task emits one
    count per key it saw), so a key holding a large part of the data costs one
    row per task in the shuffle.  The threshold is applied after the global
    total is known; the counts are exact, which is within any error bound.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_lines"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_lines") > total * F.lit(share)).select(key, "est_lines")
