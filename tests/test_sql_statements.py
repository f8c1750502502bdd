"""Every job that has a SQL statement of its result must match it, on clean and on odd data."""

import pytest

from cartwise import jobs, sqlspec
from tests.compare import assert_same_rows

NAMES = sqlspec.statement_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, sqlspec.statement(name), path)
