"""Column profiles, de-duplication and catalog tidying.

A profile is one aggregate per table over all of its columns: NULL counts are
plain conditional counts; distinct counts are exact (one shuffle per column,
planned together by Spark) or, for the cheap profile, HyperLogLog++ sketches
that merge on the map side and never shuffle the values themselves.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cartwise.plans.models import LINE_COLUMNS, labeled_lines

# Relative standard deviation of the distinct-count sketch: a 5% error is five deviations.
APPROX_DISTINCT_RSD = 0.01


def _profile(tables: dict[str, DataFrame], distinct) -> DataFrame:
    parts = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            aggs.append(distinct(F.col(c)).alias(f"d{i}"))
        one = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        F.col(f"d{i}").cast("long").alias("distinct_value_count"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
        parts.append(
            one.select(F.lit(table_name).alias("table_name"), "row_count", rows.alias("c")).select(
                "table_name", "c.column_name", "row_count", "c.null_count", "c.distinct_value_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column."""
    return _profile(tables, F.count_distinct).withColumnRenamed("distinct_value_count", "distinct_count")


def approx_column_profile(tables: dict[str, DataFrame], rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Like :func:`column_profile`, with sketched distinct counts."""
    return _profile(tables, lambda c: F.approx_count_distinct(c, rsd)).withColumnRenamed(
        "distinct_value_count", "approx_distinct"
    )


def dedupe_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """One row per distinct labelled line (NULLs equal); near-duplicates are kept."""
    return labeled_lines(prior.select(*LINE_COLUMNS), train.select(*LINE_COLUMNS)).distinct()


@pandas_udf(T.StringType())
def tidy_text(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, inner runs collapsed to one space; empty -> NULL."""

    def tidy(v):
        if v is None:
            return None
        s = " ".join(unicodedata.normalize("NFC", v).split())
        return s or None

    return names.map(tidy, na_action="ignore")


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product with a tidied name and a lower-case matching key."""
    tidy = products.dropDuplicates(["product_id"]).withColumn("product_name", tidy_text("product_name"))
    return tidy.select(
        "product_id", "product_name", F.lower("product_name").alias("name_key"), "aisle_id", "department_id"
    )
