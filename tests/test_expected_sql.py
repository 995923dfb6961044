"""Every job with expected-result SQL returns exactly the rows the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import pytest
from compare import diff, duck_connection
from datasets import data_dir

from pluvia.plans import jobs
from pluvia.plans.expected_sql import expected_queries

NAMES = sorted(n for n in expected_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, folder):
    base = data_dir(folder)
    con = duck_connection(base)
    result = getattr(jobs, name)(spark, base)
    problem = diff(result, con, expected_queries()[name])
    assert problem is None, problem
