"""Publish the user-segment report as a persistent catalog view over the published user mart.

The user mart is itself a view of its newest version, so a rebuild changes what
the report returns in every session, without defining it anew.  The report is SQL
text because Spark keeps persistent views as SQL; it applies the same segments
and the same exact half-up rounding as
:func:`cartwise.plans.reports.user_segment_reorder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans.reports import SEGMENTS
from cartwise.sources.sinks import publish_view

VIEW_NAME = "vw_user_segment_reorder"


def _segment_case() -> str:
    arms = []
    for label, lo, hi in SEGMENTS:
        cond = f"total_prior_orders >= {lo}" if hi is None else f"total_prior_orders BETWEEN {lo} AND {hi}"
        arms.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(arms) + " END"


def segment_report_sql(dim_users_table: str) -> str:
    """Spark SQL of the segment report over a stored user mart."""
    return f"""
WITH seg AS (
  SELECT {_segment_case()} AS user_segment, avg_reorder_ratio, avg_order_size, has_capped_order
  FROM {dim_users_table} WHERE total_prior_orders > 0
), g AS (
  SELECT user_segment, count(*) AS user_count,
         sum(CAST(round(avg_reorder_ratio * 1000) AS BIGINT)) AS r_sum, count(avg_reorder_ratio) AS r_n,
         sum(CAST(round(avg_order_size * 10) AS BIGINT)) AS s_sum, count(avg_order_size) AS s_n,
         sum(CAST(has_capped_order AS BIGINT)) AS c_sum, count(has_capped_order) AS c_n
  FROM seg WHERE user_segment IS NOT NULL GROUP BY user_segment
)
SELECT user_segment, user_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n) div (2 * r_n)) / 1000D END AS avg_reorder_ratio,
       CASE WHEN s_n > 0 THEN ((2 * s_sum + s_n) div (2 * s_n)) / 10D END AS avg_order_size,
       CASE WHEN c_n > 0 THEN ((2000 * c_sum + c_n) div (2 * c_n)) / 10D END AS pct_with_capped_order
FROM g"""


def publish_segment_report(spark: SparkSession, namespace: str) -> DataFrame:
    """(Re)create the report over ``namespace.dim_users`` and return its rows."""
    return publish_view(spark, f"{namespace}.{VIEW_NAME}", segment_report_sql(f"{namespace}.dim_users"))
