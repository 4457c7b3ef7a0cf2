"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from civicpanel import jobs
from civicpanel.plans.analysis_sql import ANALYSIS_SQL
from civicpanel.plans.reference_sql import REFERENCE_SQL
from compare import diff_results

SQL = REFERENCE_SQL | ANALYSIS_SQL
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    problem = diff_results(getattr(jobs, name)(spark, data_dir), SQL[name], data_dir)
    assert problem is None, problem
