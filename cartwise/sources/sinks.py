"""Sinks: stored tables, session views and persistent views.

A stored table is a folder of Parquet files that is replaced in full on each
write.  Spark removes the previous files before the job writes and commits the
new files only when every task has finished, so a reader never sees a mix of
old and new rows, and a job stopped part way is repaired by running it again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


# Parquet stores repeated values once as long as they fit this many bytes; its default of
# 1 MB is too small for the names of a catalog, which would be spelled out in every row.
DICTIONARY_BYTES = 16 << 20


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table, read back."""
    writer = df.write.mode("overwrite").option("compression", "zstd").option("parquet.dictionary.page.size", DICTIONARY_BYTES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    df.sparkSession.catalog.refreshByPath(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def expose_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view; nothing is computed or stored."""
    df.createOrReplaceTempView(name)
    return df


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def publish_table(df: DataFrame, namespace: str, name: str, folder: str) -> DataFrame:
    """Store ``df`` as the new version of ``namespace.name`` and return the stored rows.

    Every version has files and a catalog table of its own below ``folder``, and
    ``namespace.name`` is a view of the newest one.  Sessions look the view up at
    each query, so all of them see the new rows at once, and queries that run on
    an earlier version still find its files.  Versions that are no longer read can
    be dropped.
    """
    spark, version = df.sparkSession, f"{name}_{uuid4().hex}"
    path = f"{folder}/{version}"
    df.write.option("compression", "zstd").parquet(path)
    spark.sql(f"CREATE TABLE {namespace}.{version} USING parquet LOCATION '{path}'")
    publish_view(spark, f"{namespace}.{name}", f"SELECT * FROM {namespace}.{version}")
    return spark.read.parquet(path)


def publish_view(spark: SparkSession, qualified_name: str, select_sql: str) -> DataFrame:
    """Create or replace a persistent catalog view and return its rows, read back."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {select_sql}")
    return spark.table(qualified_name)
