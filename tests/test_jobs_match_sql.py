"""Each report job equals its plain-SQL statement, on the sample tables and on the dirty copy."""

import os

import pytest

from chatledger.plans import plain_sql, plain_sql_names, reports
from rowcompare import assert_same_rows

JOBS = [n for n in plain_sql_names() if hasattr(reports, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(reports, name)(spark, data_dir), data_dir, plain_sql(name))
