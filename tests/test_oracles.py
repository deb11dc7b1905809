"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from docsync import jobs
from docsync.oracles import oracle_queries
from tests.conftest import data_dir
from tests.oracle_compare import compare

CASES = sorted(oracle_queries().items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, sql)
    assert ok, message
