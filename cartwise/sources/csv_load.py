"""Load the six source tables from CSV exports into raw Parquet tables.

Each export has a header row, comma separators and fields quoted with
doubled double quotes.  A file loads only if its header names the table's
columns in order and every row parses to the table's types; otherwise the
load fails (``FAILFAST``).  The tasks that parse the files check their headers,
so many files cost no more jobs than one.  Unquoted empty fields are NULL; quoted text keeps
its case, spaces, tabs and non-ASCII letters.  Each loaded table replaces the
previous contents of its raw table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import BATCH_TABLES, SCHEMAS

# Tables with names that may hold line breaks.  They stay small; a line break in any other file fails the load.
WITH_LINE_BREAKS = frozenset(["products", "aisles", "departments"])


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One CSV export of ``table``; reading it fails on a header or a row that does not fit the table's schema.

    The rows belong to a session of their own, in which names that differ in case are different.
    """
    files = spark.read.format("binaryFile").load(path)
    if files.select("length").count() < len(files.inputFiles()):  # Spark skips empty files
        raise ValueError(f"{path}: a file without a header")
    strict = spark.newSession()
    strict.conf.set("spark.sql.caseSensitive", "true")
    return (
        strict.read.schema(SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("columnPruning", False)  # a header is checked whole, whatever is read
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", table in WITH_LINE_BREAKS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_source_csv(spark: SparkSession, csv_paths: dict[str, str], raw_dir: str) -> DataFrame:
    """Load each table's export to ``raw_dir/<table>.parquet``; report (table_name, row_count).

    ``csv_paths`` maps each source table name to its file or folder of files.
    """
    parts = []
    for table in BATCH_TABLES:
        path = f"{raw_dir}/{table}.parquet"
        write_table(read_csv_export(spark, csv_paths[table], table), path)
        stored = spark.read.parquet(path)
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export in the dialect the loader reads; ``path`` must not exist yet."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
