"""JSON rendering, nested projection, and the approximate reports' error bounds."""

import json

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import documents as DOC

from reference_sql import duck


def test_late_order_json(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    docs = jobs.order_documents(spark, raw)
    row = jobs.late_order_json(spark, raw).first()
    first_late = docs.filter(F.col("delivery.late")).agg(F.min("order_id")).first()[0]
    assert row.order_id == first_late
    parsed = json.loads(row.document_json)
    doc = docs.filter(F.col("order_id") == first_late).first().asDict(recursive=True)
    assert list(parsed) == [f.name for f in DOC.DOCUMENT_SCHEMA.fields]
    assert parsed == doc
    text = row.document_json
    assert not any(ord(ch) > 127 for ch in json.dumps(parsed)) or any(ord(ch) > 127 for ch in text)
    assert "\\u00" not in text


def test_late_order_json_writes_nulls(spark, data_dir):
    raw = f"{data_dir}/odd"
    docs = jobs.order_documents(spark, raw)
    nulls = docs.filter(F.col("delivery.late") & F.col("customer.city").isNull())
    if nulls.count():
        one = nulls.orderBy("order_id").limit(1)
        js = DOC.late_order_json(one).first().document_json
        assert '"city":null' in js.replace(" ", "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_problem_orders_nested(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    got = jobs.problem_orders(spark, raw).select(
        "order_id", "status", "customer.state", "product.category", "delivery.actual_days",
        "delivery.promised_days", "review.score", "review.title").collect()
    want = duck(raw).execute(DOC.PROBLEM_ORDERS_FLAT_SQL).fetchall()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_within_rank_error(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    docs = jobs.order_documents(spark, raw).select("delivery.*").toPandas()
    n = len(docs)
    for r in jobs.delivery_days_quartiles_approx(spark, raw).collect():
        values = sorted(docs[r.measure].dropna())
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_counts_within_five_percent(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    every_state = jobs.RR.ORDERS_BY_CUSTOMER_STATE_SQL.replace("LIMIT 10", "")
    exact = {r[0]: r[1] for r in duck(raw).execute(every_state).fetchall()}
    got = dict((r.state, r.orders_estimate) for r in jobs.orders_by_state_approx(spark, raw).collect())
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n
