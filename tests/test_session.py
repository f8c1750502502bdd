"""Where jobs keep stored tables: a shared folder, stable per job and input."""

import pytest

from cartwise.session import choose_root, job_dir, shared_root


def test_shared_root_prefers_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    expected = (configured or context_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    assert shared_root(spark) == expected


def test_job_dir_depends_on_job_and_input_only(spark):
    a = job_dir(spark, "fct_orders", "/data/raw")
    assert a == job_dir(spark, "fct_orders", "/data/raw/")
    assert a != job_dir(spark, "fct_orders", "/data/other")
    assert a != job_dir(spark, "dim_users", "/data/raw")
    assert a.startswith(shared_root(spark) + "/cartwise/fct_orders/")


def test_a_cluster_needs_a_shared_folder():
    assert choose_root("hdfs:/shared/", "yarn", "/warehouse") == "hdfs:/shared"
    assert choose_root(None, "local[8]", "/warehouse") == "/warehouse"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            choose_root(None, master, "/warehouse")
