"""Full refresh, staged run and quality checks."""

import os
import tempfile

import pandas as pd
import pytest

from ordersight import jobs
from ordersight.plans import orchestration as P
from ordersight.plans.loading import read_clean
from ordersight.sources.store import Store


def fresh_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_strict_refresh_writes_nothing_on_violations(spark, data_dir):
    store = fresh_store(spark)
    with pytest.raises(ValueError):
        P.full_refresh_load(spark, f"{data_dir}/odd", store, strict=True)
    assert not store.exists("loaded/orders")
    assert store.exists("loaded/_validation")


def test_refresh_rerun_is_identical(spark, data_dir):
    raw = f"{data_dir}/odd"
    store = fresh_store(spark)
    first = P.full_refresh_load(spark, raw, store).collect()
    snap = read_clean(store, "order_items").collect()
    assert P.full_refresh_load(spark, raw, store).collect() == first
    again = read_clean(store, "order_items")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, snap), key=str)
    counts = dict(first)
    for name, n in counts.items():
        assert read_clean(store, name).count() == n


def test_staged_run_stops_and_resumes(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    store = fresh_store(spark)
    stopped = {r.stage: r.outcome for r in
               P.staged_run(spark, raw, store, min_orders=10**9).collect()}
    assert stopped["load"] == "done" and stopped["orders_gate"] == "failed"
    assert all(stopped[s] == "not_run" for s in P.STAGES[2:])
    resumed = P.staged_run(spark, raw, store, min_orders=100, min_delivered=100).collect()
    other = fresh_store(spark)
    straight = P.staged_run(spark, raw, other, min_orders=100, min_delivered=100).collect()
    assert [r.outcome for r in resumed] == ["done"] * 6
    assert [tuple(r) for r in resumed] == [tuple(r) for r in straight]
    docs = store.read("documents").exceptAll(other.read("documents")).count()
    assert docs == 0


def _raw(data_dir, t):
    return pd.read_parquet(os.path.join(data_dir, "odd", f"{t}.parquet"))


def test_foreign_keys_brute_force(spark, data_dir):
    got = {r.child: r.violations for r in jobs.foreign_key_violations(spark, f"{data_dir}/odd").collect()}
    refs = [("order_headers", "customer_id", "customers", "customer_id"),
            ("order_items", "order_id", "order_headers", "order_id"),
            ("order_items", "product_id", "products", "product_id"),
            ("order_items", "seller_id", "sellers", "seller_id"),
            ("order_reviews", "order_id", "order_headers", "order_id")]
    for child, c, parent, p in refs:
        keys = set(_raw(data_dir, parent)[p].dropna())
        vals = _raw(data_dir, child)[c].dropna()
        assert got[f"{child}.{c}"] == int((~vals.isin(keys)).sum())


def test_item_key_repeats_brute_force(spark, data_dir):
    items = jobs.load_order_items(spark, f"{data_dir}/odd").toPandas()
    sizes = items.groupby(["order_id", "item_seq"]).size()
    want = {f"{o}|{s}": n for (o, s), n in sizes[sizes > 1].items()}
    got = {r.key_value: r.occurrences for r in
           jobs.primary_key_violations(spark, f"{data_dir}/odd").collect() if r.table_name == "order_items"}
    assert got == want


def test_report_suite_writes_each_report(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    docs = jobs.order_documents(spark, raw)
    store = fresh_store(spark)
    summary = {r.report: r.rows for r in P.document_report_suite(store, docs).collect()}
    assert set(summary) == set(P.DOCUMENT_REPORTS)
    for name, report in P.DOCUMENT_REPORTS.items():
        want = report(docs)
        got = store.read(f"reports/{name}")
        assert got.count() == summary[name] == want.count()
        assert got.exceptAll(want.select(got.columns)).count() == 0


def test_scorecard_strict_mode(spark, data_dir):
    from ordersight.plans import quality as Q
    from ordersight.plans.loaders import Marketplace
    card = Q.data_quality_scorecard(Marketplace(spark, f"{data_dir}/odd"))
    assert card.filter("violations > 0").count() > 0
    with pytest.raises(ValueError):
        Q.data_quality_scorecard(Marketplace(spark, f"{data_dir}/odd"), strict=True)
    checks = {r.check for r in card.select("check").distinct().collect()}
    assert checks == {"primary_key", "not_null", "range", "foreign_key", "type_fit"}
