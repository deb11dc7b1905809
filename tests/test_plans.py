"""Plan shapes: cursor filters reach the scan, no cartesian products, Python only in stemming."""

from docsync import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark):
    plan = _plan(jobs.changed_rows(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 3
    assert all("PushedFilters: [" in s and "GreaterThan(updated_at," in s.split("PushedFilters: [")[1] for s in scans)
    assert all("ReadSchema: struct<id:string,updated_at:timestamp>" in s for s in scans)


def test_documents_plan_has_no_cartesian_product_or_python(spark):
    plan = _plan(jobs.film_documents(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<id:string,title:string,description:string,rating:double>" in plan
    assert "ReadSchema: struct<film_work_id:string,person_id:string,role:string>" in plan


def test_python_runs_only_in_the_stemming_jobs(spark):
    folder = data_dir("sf0.001")
    for name in ("film_documents", "affected_films", "strict_validation", "bulk_error_report",
                 "late_changes", "corpus_tokens", "stopword_filter", "strip_possessive"):
        assert "ArrowEvalPython" not in _plan(getattr(jobs, name)(spark, folder)), name
    for name in ("stem_english", "stem_russian", "term_table"):
        assert "ArrowEvalPython" in _plan(getattr(jobs, name)(spark, folder)), name
