"""Validate each source table and quarantine the rows that break its rules.

Valid rows and quarantined rows (with the table name and the reason) are
stored side by side, partitioned by status, from a single classification
pass; the per-table counts are read from the stored files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import partitions_for
from cartwise.operators import suites
from cartwise.operators.quarantine import SOURCE_RULES, classify_rows
from cartwise.plans.pipeline import build_marts
from cartwise.sources.sinks import ensure_namespace, publish_table, write_table
from cartwise.sources.tables import Sources


def validate_table(df: DataFrame, table_name: str, out_dir: str) -> DataFrame:
    """Store ``df`` split by status under ``out_dir/<table_name>``; return the stored rows."""
    classified = classify_rows(df, SOURCE_RULES[table_name]).select(
        "*",
        F.lit(table_name).alias("table_name"),
        F.when(F.col("reason").isNull(), "valid").otherwise("quarantined").alias("status"),
    )
    return write_table(classified, f"{out_dir}/{table_name}", partition_by=["status"])


def validate_sources(sources: Sources, out_dir: str) -> DataFrame:
    """(table_name, valid_rows, quarantined_rows) for each source table."""
    parts = []
    for name, df in sources.by_file_name().items():
        stored = validate_table(df, name, out_dir)
        parts.append(
            stored.agg(
                F.count_if(F.col("status") == "valid").alias("valid_rows"),
                F.count_if(F.col("status") == "quarantined").alias("quarantined_rows"),
            ).select(F.lit(name).alias("table_name"), "valid_rows", "quarantined_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def valid_sources(sources: Sources, out_dir: str) -> Sources:
    """The valid rows of every source table; all rows are stored with their verdict below ``out_dir``."""
    valid = {}
    for name, df in sources.by_file_name().items():
        stored = validate_table(df, name, f"{out_dir}/validated")
        valid[name] = stored.where(F.col("status") == "valid").select(*df.columns)
    return Sources.from_frames(valid)


MART_KEYS = {"fct_orders": "order_id", "dim_products": "product_id", "dim_users": "user_id"}


def changed_values(name: str, everything: DataFrame, valid: DataFrame) -> DataFrame:
    """Per column of a mart, how many keys have another value when it is built from valid rows only.

    Both builds meet once on the key, in partitions that follow their rows, and one pass counts all columns.
    """
    key, parts = MART_KEYS[name], partitions_for(everything)
    columns = [c for c in everything.columns if c != key]
    other = valid.select(F.col(key), F.lit(True).alias("_valid"), *(F.col(c).alias(f"_valid_{c}") for c in columns))
    per_key = everything.repartition(parts, key).join(other.repartition(parts, key), key, "left").groupBy(key).agg(
        F.bool_or("_valid").alias("_valid"),
        *(F.bool_or(F.col("_valid") & ~F.col(c).eqNullSafe(F.col(f"_valid_{c}"))).alias(c) for c in columns),
    )
    counts = per_key.agg(
        F.count(key).alias("keys_all"), F.count_if("_valid").alias("keys_valid"), *(F.count_if(c).alias(c) for c in columns)
    )
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed_keys")) for c in columns))).alias("c")
    return counts.select("keys_all", "keys_valid", each).select(
        F.lit(name).alias("model_name"), "c.column_name", "keys_all", "keys_valid", "c.changed_keys"
    )


def bad_row_impact(sources: Sources, out_dir: str) -> DataFrame:
    """Compare each mart built from all source rows with the same mart built from valid rows only."""
    everything = build_marts(sources, f"{out_dir}/all", expose_staging=False).stored()
    valid = build_marts(valid_sources(sources, out_dir), f"{out_dir}/valid", expose_staging=False).stored()
    return reduce(DataFrame.unionByName, (changed_values(name, everything[name], valid[name]) for name in MART_KEYS))


def publish_validated_marts(sources: Sources, out_dir: str, namespace: str) -> DataFrame:
    """Build the marts from valid source rows and publish those whose declared checks all pass.

    Quarantined rows are stored with their reason.  A mart that fails a check
    keeps its earlier published contents; the user mart, which is built from
    the order mart, also needs that one to pass.  Published marts are tables in
    ``namespace``, which is created if it does not exist.  Returns one row per
    mart: ``model_name``, ``row_count``, ``failed_checks`` and ``published``.
    """
    built = build_marts(valid_sources(sources, out_dir), f"{out_dir}/built", expose_staging=False).stored()
    verdicts = suites.run_suite(built, suites.MART_CHECKS).where("not passed").groupBy("model").count()
    failed = {row["model"]: row["count"] for row in verdicts.collect()}
    spark = next(iter(built.values())).sparkSession
    ensure_namespace(spark, namespace)
    report = []
    for name in ("fct_orders", "dim_products", "dim_users"):
        passes = not failed.get(name) and not (name == "dim_users" and failed.get("fct_orders"))
        if passes:
            publish_table(built[name], namespace, name, f"{out_dir}/published")
        report.append((name, built[name].count(), failed.get(name, 0), passes))
    return spark.createDataFrame(report, "model_name string, row_count long, failed_checks long, published boolean")
