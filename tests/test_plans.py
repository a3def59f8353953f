"""Plan shape of every job: no Python UDF, no cartesian product, scans pruned."""

import contextlib
import io

import pytest

from ordersight import jobs

JOBS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
        and getattr(getattr(jobs, name), "__module__", "") == "ordersight.jobs"
        and name not in ("model_run", "csv_export_load")]  # the latter reads CSV files

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "PythonUDF"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    for bad in BANNED:
        assert bad not in text, f"{name}: {bad}"


def test_report_scan_reads_only_needed_document_fields(spark, data_dir):
    text = plan_text(jobs.top_late_states(spark, f"{data_dir}/sf0.001"))
    schema = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    assert "review" not in schema and "payment" not in schema and "seller" not in schema
    assert "PushedFilters" in text and "delivery.late" in text


def test_catalogue_joins_are_broadcast(spark, data_dir):
    text = plan_text(jobs.delivered_extract(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text
