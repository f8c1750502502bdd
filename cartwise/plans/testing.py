"""Run every declared data check on the staging models and the marts.

The report holds the 27 staging verdicts followed by the 34 mart verdicts.  It
is stored before anything fails, so the whole report survives a failing run;
:func:`raise_on_failure` then turns a failed check into an error for
schedulers that read the exit status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import suites
from cartwise.plans import models
from cartwise.plans.pipeline import build_marts
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import Sources


class DataTestFailure(RuntimeError):
    """At least one declared data check failed."""


def data_test_report(spark: SparkSession, sources: Sources, out_dir: str) -> DataFrame:
    """Build the models, evaluate all checks and store the report under ``out_dir``."""
    marts = build_marts(sources, f"{out_dir}/marts")
    staging = suites.run_suite(models.staging(sources), suites.STAGING_CHECKS)
    mart = suites.run_suite(marts.stored(), suites.MART_CHECKS, first_ordinal=len(suites.STAGING_CHECKS))
    stored = write_table(staging.unionByName(mart).coalesce(1), f"{out_dir}/report")
    return suites.ordered_report(stored)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` naming the failed checks, if any."""
    failed = report.where(~F.col("passed")).select("model", "column_name", "check_name", "failures").collect()
    if failed:
        names = ", ".join(f"{r.model}.{r.column_name}:{r.check_name}={r.failures}" for r in failed)
        raise DataTestFailure(f"{len(failed)} data checks failed: {names}")
    return report
