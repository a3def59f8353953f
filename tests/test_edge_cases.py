"""Edge rules on small made-up tables: review copies, payment roll-up, histogram."""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from ordersight import jobs
from ordersight.plans import exploration as EX
from ordersight.plans.extract import payment_rollup
from ordersight.plans.loaders import Marketplace

from test_seed_fixture import _write


def test_review_whose_first_copy_names_unknown_order_is_dropped(spark):
    folder = tempfile.mkdtemp(prefix="edge-", dir="/tmp")
    t = dt.datetime(2021, 1, 1)
    _write(folder, "customers", [("c1", "u1", "01000", "x", "SP")])
    _write(folder, "order_headers", [("o1", "c1", "delivered", t, t, t, t, t)])
    # made-up reviews: r1 first names an unknown order, then o1; r2 only o1
    _write(folder, "order_reviews", [("r1", "o9", 1, None, "a", t, t), ("r1", "o1", 2, None, "b", t, t),
                                     ("r2", "o1", 5, None, "c", t, t)])
    got = Marketplace(spark, folder).clean("order_reviews").collect()
    assert [(r.review_id, r.order_id) for r in got] == [("r2", "o1")]


def test_payment_type_sum_and_installments(spark):
    rows = [("o1", 1, None, 0, 10.00), ("o1", 2, "voucher", 0, 5.00), ("o2", 2, "boleto", 1, 1.0),
            ("o2", 1, "credit_card", 3, 2.0), ("o2", 1, "boleto", None, 3.0), ("o3", 1, None, None, 0.1)]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential int, payment_type string, "
                                     "payment_installments int, payment_value double")
    got = {r.order_id: r for r in payment_rollup(df).collect()}
    assert (got["o1"].payment_type, got["o1"].payment_installments, got["o1"].payment_value) == (
        "voucher", 0, 15.0)
    # lowest sequence wins; equal sequence -> lowest type
    assert got["o2"].payment_type == "boleto" and got["o2"].payment_installments == 3
    assert got["o2"].payment_value == 6.0
    assert got["o3"].payment_type is None and got["o3"].payment_installments is None


def _brute_histogram(pdf: pd.DataFrame, bins=20):
    out = []
    for late, g in pdf.groupby("late"):
        a, b = float(g.promised_days.min()), float(g.promised_days.max())
        if a == b:
            a, b = a - 0.5, b + 0.5
        w = (b - a) / bins
        edges = [a + i * w for i in range(bins + 1)]
        for i in range(bins):
            lo, hi = edges[i], edges[i + 1]
            inside = (g.promised_days >= lo) & ((g.promised_days < hi) | ((i == bins - 1) & (g.promised_days <= b)))
            out.append((int(late), i, lo, hi, int(inside.sum())))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_histogram_brute_force(spark, data_dir, folder):
    rows = jobs.model_input_table(spark, f"{data_dir}/{folder}")
    got = [tuple(r) for r in EX.class_histogram(rows).collect()]
    want = _brute_histogram(rows.select("late", "promised_days").toPandas())
    assert [g[:2] + (g[4],) for g in got] == [w[:2] + (w[4],) for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 and abs(g[3] - w[3]) < 1e-9 for g, w in zip(got, want))


def test_histogram_flat_class_and_maximum(spark):
    df = spark.createDataFrame([(0, 5), (0, 5), (1, 1), (1, 21)], "late int, promised_days int")
    got = {(r.late, r.bin): r for r in EX.class_histogram(df).collect()}
    assert got[(0, 10)].orders == 2 and got[(0, 0)].lo == 4.5 and got[(0, 19)].hi == 5.5
    assert got[(1, 19)].orders == 1 and got[(1, 0)].orders == 1
    assert sum(r.orders for r in got.values()) == 4 and len(got) == 40
