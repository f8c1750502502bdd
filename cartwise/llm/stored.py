"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartwise.session import shared_root


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and return the written table.

    This cuts the lineage: a lost executor costs no more than the step it was
    working on.  Tables lie below the shared folder, under the application's
    id, and can be deleted once the application has ended and its results have
    been saved.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/cartwise-llm/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
