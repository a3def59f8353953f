"""Golden answers on the sample rows of a marketplace with six orders:
on time, late, cancelled, unreviewed and multi-item orders."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordersight import jobs
from ordersight.schemas import RAW_SCHEMAS

_PA = {"StringType()": pa.string(), "IntegerType()": pa.int32(), "DoubleType()": pa.float64(),
       "TimestampNTZType()": pa.timestamp("us")}


def _write(folder, table, rows):
    schema = pa.schema([(f.name, _PA[str(f.dataType)]) for f in RAW_SCHEMAS[table].fields])
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table([pa.array(c, t.type) for c, t in zip(cols, schema)], schema=schema),
                   f"{folder}/{table}.parquet")


def t(m, d, h=0, mi=0, s=0):
    return dt.datetime(2018, m, d, h, mi, s)


@pytest.fixture(scope="module")
def seed_dir():
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    states = {"c001": "SP", "c002": "RJ", "c003": "MG", "c004": "PR", "c005": "BA"}
    _write(folder, "customers", [(c, "u" + c[1:], "01310", "city", s) for c, s in states.items()])
    _write(folder, "sellers", [("s001", "01000", "sao paulo", "SP"), ("s002", "90000", "porto alegre", "RS"),
                               ("s003", "74000", "goiania", "GO")])
    _write(folder, "products", [
        ("p001", "electronics", 40, 300, 2, 300.0, 20.0, 10.0, 15.0),
        ("p002", "furniture_decor", 40, 300, 2, 4500.0, 80.0, 60.0, 40.0),
        ("p003", "health_beauty", 40, 300, 2, 150.0, 12.0, 8.0, 5.0),
        ("p004", "computers_accessories", 40, 300, 2, 820.0, 25.0, 15.0, 10.0),
        ("p005", "toys", 40, 300, 2, 200.0, 30.0, 20.0, 20.0)])
    orders = [("o001", "c001", "delivered", t(3, 12, 10, 30), t(3, 19, 14), t(3, 21, 23, 59, 59)),
              ("o002", "c002", "delivered", t(4, 5, 9, 15), t(4, 18, 16), t(4, 15, 23, 59, 59)),
              ("o003", "c003", "delivered", t(5, 20, 14), t(5, 27, 11), t(5, 30, 23, 59, 59)),
              ("o004", "c004", "delivered", t(6, 1, 8), t(6, 20, 17), t(6, 12, 23, 59, 59)),
              ("o005", "c005", "canceled", t(7, 10, 16), None, t(7, 25, 23, 59, 59)),
              ("o006", "c001", "delivered", t(8, 3, 11), t(8, 10, 13), t(8, 15, 23, 59, 59))]
    _write(folder, "order_headers", [(o, c, s, p, p, p, d, e) for o, c, s, p, d, e in orders])
    _write(folder, "order_items", [
        ("o001", 1, "p001", "s001", t(3, 14), 189.90, 25.50),
        ("o002", 1, "p002", "s002", t(4, 7), 650.00, 85.00),
        ("o002", 2, "p003", "s001", t(4, 7), 89.90, 12.00),
        ("o003", 1, "p004", "s003", t(5, 22), 420.00, 35.00),
        ("o004", 1, "p005", "s002", t(6, 3), 120.00, 18.50),
        ("o004", 2, "p001", "s001", t(6, 3), 189.90, 25.50),
        ("o005", 1, "p003", "s003", t(7, 12), 89.90, 10.00),
        ("o006", 1, "p002", "s002", t(8, 5), 620.00, 80.00)])
    _write(folder, "order_reviews", [
        (f"r00{i}", o, s, None, "texto", t(9, 1), t(9, 2))
        for i, (o, s) in enumerate([("o001", 5), ("o002", 2), ("o003", 5), ("o004", 1), ("o005", 3)], 1)])
    _write(folder, "order_payments", [])
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_documents(spark, seed_dir):
    docs = jobs.order_documents(spark, seed_dir).orderBy("order_id")
    got = [(r.order_id, r.seller.id, r.product.category, r.product.volume_cm3,
            r.delivery.promised_days, r.delivery.actual_days, r.delivery.late, r.review.score,
            r.payment.type, r.payment.value, r.payment.installments) for r in docs.collect()]
    assert got == [
        ("o001", "s001", "electronics", 3000.0, 9, 7, False, 5, "unknown", 0.0, 1),
        ("o002", "s002", "furniture_decor", 192000.0, 10, 13, True, 2, "unknown", 0.0, 1),
        ("o003", "s003", "computers_accessories", 3750.0, 10, 6, False, 5, "unknown", 0.0, 1),
        ("o004", "s002", "toys", 12000.0, 11, 19, True, 1, "unknown", 0.0, 1),
        ("o006", "s002", "furniture_decor", 192000.0, 12, 7, False, 0, "unknown", 0.0, 1)]
    assert docs.filter("order_id = 'o006'").first().review.title == "sin_reseña"


def test_relational_reports(spark, seed_dir):
    assert rows(jobs.table_row_counts(spark, seed_dir)) == [
        ("customers", 5), ("order_items", 8), ("order_reviews", 5), ("orders", 6), ("products", 5),
        ("sellers", 3)]
    assert rows(jobs.lateness_by_status(spark, seed_dir)) == [
        ("delivered", 5, 5, 2, 40.0), ("canceled", 1, 0, 0, None)]
    assert rows(jobs.item_score_by_category(spark, seed_dir)) == [
        ("toys", 1, 1.0), ("furniture_decor", 1, 2.0), ("health_beauty", 2, 2.5),
        ("electronics", 2, 3.0), ("computers_accessories", 1, 5.0)]
    assert rows(jobs.orders_by_customer_state(spark, seed_dir)) == [
        ("SP", 2, 404.95), ("BA", 1, 89.9), ("MG", 1, 420.0), ("PR", 1, 154.95), ("RJ", 1, 369.95)]
    assert rows(jobs.score_by_status(spark, seed_dir)) == [("delivered", 5, 2.67), ("canceled", 1, 3.0)]
    assert rows(jobs.late_rate_item_grain(spark, seed_dir)) == [(7, 4, 100 * 4 / 7)]
    assert rows(jobs.orphan_orders(spark, seed_dir)) == []
    assert rows(jobs.orphan_items(spark, seed_dir)) == []


def test_document_reports(spark, seed_dir):
    jobs.order_documents(spark, seed_dir)
    out = rows(jobs.delivery_outcomes(spark, seed_dir))
    assert out[0][:2] == (False, 3) and abs(out[0][2] - 20 / 3) < 1e-12
    assert out[1] == (True, 2, 16.0)
    assert rows(jobs.top_late_states(spark, seed_dir)) == [("PR", 1, 8.0), ("RJ", 1, 3.0)]
    assert rows(jobs.worst_rated_categories(spark, seed_dir)) == [
        ("toys", 1.0, 1), ("furniture_decor", 2.0, 1), ("computers_accessories", 5.0, 1),
        ("electronics", 5.0, 1)]
    assert [r.order_id for r in jobs.problem_orders(spark, seed_dir).collect()] == ["o002", "o004"]
    assert rows(jobs.problem_order_count(spark, seed_dir)) == [(2,)]
    assert rows(jobs.delivery_day_buckets(spark, seed_dir)) == [("0", 0, 1), ("7", 7, 3), ("14", 14, 1)]
    assert rows(jobs.late_rate_order_grain(spark, seed_dir)) == [(5, 2, 40.0)]
    assert rows(jobs.sellers_by_late_count(spark, seed_dir)) == []


def test_gates_fail_on_tiny_data(spark, seed_dir):
    assert [r.passed for r in jobs.readiness_gates(spark, seed_dir).collect()] == [False, False, False]


def test_report_variants(spark, seed_dir):
    from ordersight.plans import document_reports as DR
    docs = jobs.order_documents(spark, seed_dir)
    assert rows(DR.delivery_outcomes(docs, with_mean=False)) == [(False, 3), (True, 2)]
    assert rows(DR.top_late_states(docs, with_mean=False)) == [("PR", 1), ("RJ", 1)]
    assert [r.category for r in DR.worst_rated_categories(docs, limit=2).collect()] == [
        "toys", "furniture_decor"]
    assert rows(DR.problem_order_count(docs, include_unrated=True)) == [(2,)]
    wide = rows(DR.delivery_day_buckets(docs, DR.DAY_EDGES_WIDE))
    assert sum(r[2] for r in wide) == 5
