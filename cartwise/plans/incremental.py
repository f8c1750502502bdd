"""Keep the order fact and user dimension current by merging batches.

A merged table has one partition per batch.  Merging a batch writes its rows as
that partition; merging it again replaces the partition whole, so a merge that
was stopped is simply run once more.  Readers take each key's row from the
newest batch that holds it.

The user dimension is recomputed only for users that appear in a batch, from
all of their orders in the stored fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.plans import models
from cartwise.sources.tables import Sources

BATCH = "batch"


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Make ``rows`` the contents of one batch; later batches have higher numbers."""
    rows.withColumn(BATCH, F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        BATCH
    ).parquet(table)


def read_merged(spark: SparkSession, table: str, key: str) -> DataFrame:
    """One row per ``key``: that of the newest batch."""
    rows = spark.read.parquet(table)
    columns = [c for c in rows.columns if c != BATCH]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), BATCH).alias("newest")).select("newest.*")


def one_row_per_order(orders: DataFrame) -> DataFrame:
    """Repeated order rows once; of differing rows for one order, the smallest is kept."""
    cols = orders.columns
    return orders.groupBy("order_id").agg(F.min(F.struct(*cols)).alias("o")).select("o.*")


def merge_orders(orders_and_lines: Sources, fct_table: str, batch: int) -> None:
    """Merge a batch of orders with their lines; the catalog must be complete."""
    orders = one_row_per_order(models.stg_orders(orders_and_lines.orders))
    write_batch(models.fct_orders(orders, models.joined_lines(orders_and_lines)), fct_table, batch)


def merge_users(users: DataFrame, fct_table: str, dim_table: str, batch: int) -> None:
    """Recompute the dimension rows of the batch's ``users`` from all of their merged orders."""
    facts = read_merged(users.sparkSession, fct_table, "order_id")
    touched = users.select("user_id").distinct()
    write_batch(models.dim_users(facts.join(touched, "user_id", "left_semi")), dim_table, batch)
