"""Reruns after a stop, and results after the exports have changed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import orchestration as P
from ordersight.plans import profiling as PR
from ordersight.sources.store import Store
from test_pipeline import fresh_store


def test_run_stopped_inside_the_load_loads_again(spark, data_dir, monkeypatch):
    raw, store, stage = f"{data_dir}/sf0.001", fresh_store(spark), Store.stage

    def failing(self, df, name, *rest, **more):
        if name == "loaded/order_items":
            raise OSError("stopped for the test")
        return stage(self, df, name, *rest, **more)

    limits = {"min_orders": 100, "min_delivered": 100}
    with monkeypatch.context() as patched:
        patched.setattr(Store, "stage", failing)
        assert P.staged_run(spark, raw, store, **limits).first().outcome == "failed"
    assert [r.outcome for r in P.staged_run(spark, raw, store, **limits).collect()] == ["done"] * 6
    assert store.exists("loaded/order_reviews") and store.exists("model/roc_curve") and store.exists("model/feature_importance")
    again = P.staged_run(spark, raw, store, **limits).collect()
    assert again[0].outcome == "done"  # a finished run starts anew


@pytest.fixture
def exports(data_dir, tmp_path):
    for name in ("customers", "sellers", "products", "order_headers", "order_items", "order_reviews", "order_payments"):
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_reports_follow_changed_exports(spark, exports):
    count = lambda: jobs.late_rate_order_grain(spark, exports).first()[0]
    jobs.full_refresh_load(spark, exports)
    before = count()
    headers = spark.read.parquet(f"{exports}/order_headers.parquet").toPandas()
    headers.iloc[: len(headers) // 2].astype({c: "datetime64[us]" for c in headers.columns if headers[c].dtype.kind == "M"}).to_parquet(
        f"{exports}/next.parquet", index=False)
    os.replace(f"{exports}/next.parquet", f"{exports}/order_headers.parquet")
    jobs.full_refresh_load(spark, exports)
    assert 0 < count() < 0.6 * before
    summary = Store.for_input(spark, exports).read("documents_summary").first()
    assert summary.documents == count() and summary.late + summary.on_time == summary.documents


def test_one_row_has_no_deviation(spark):
    row = spark.range(1).select(
        F.lit("2024-01-01").cast("timestamp_ntz").alias("purchase_timestamp"),
        F.lit("2024-01-05").cast("timestamp_ntz").alias("customer_delivery_timestamp"),
        F.lit("2024-01-09").cast("timestamp_ntz").alias("estimated_delivery_date"))
    assert [(r["count"], r["mean"], r["stddev"]) for r in PR.describe_delivery_days(row).collect()] == [(1, 4.0, None), (1, 8.0, None)]
