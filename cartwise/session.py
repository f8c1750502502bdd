"""Where jobs keep their stored tables, checkpoints and stream state.

Jobs that store results write below the shared folder the cluster names in
``spark.checkpoint.dir`` (or, when that is unset, below the folder given to
``SparkContext.setCheckpointDir``), so every executor can reach the files and a
job that is restarted finds its earlier progress.  A session that runs on one
machine alone may leave both unset; its warehouse folder serves then.  The
folder of a job depends on the job name and on the input it reads, never on the
run, which is what lets a restarted job resume instead of starting over.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def choose_root(configured: str | None, master: str, warehouse: str) -> str:
    """The configured folder; without one, ``warehouse`` if the master is this machine, else an error."""
    if not configured and not re.fullmatch(r"local(\[[^]]*\])?", master):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set: stored tables need a folder that all executors share")
    return (configured or warehouse).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return choose_root(configured, spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for ``job`` run over the input at ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/cartwise/{job}/{digest}"
