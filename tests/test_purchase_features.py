"""Counts as of each purchase."""

import datetime
import random

import pytest

from ordersight import jobs
from ordersight.operators.running import sums_before
from ordersight.plans import purchase_features as PF
from reference_sql import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_features_match_sql(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    assert_same(jobs.purchase_time_features(spark, raw), PF.PURCHASE_TIME_FEATURES_SQL, raw)


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_sums_before_equal_brute_force(spark, span):
    r = random.Random(span)
    rows = [(i, r.choice(["busy", "busy", "busy", "calm", None]), r.choice([None, *range(-20, 60)]), r.randint(0, 5)) for i in range(600)]
    got = {x.id: x.n_before for x in sums_before(spark.createDataFrame(rows, "id int, key string, at long, n long"), "key", "at", ["n"], span).collect()}
    assert got == {i: sum(m for _, k, t, m in rows if k == key and t is not None and t < at)
                   for i, key, at, _ in rows if key is not None and at is not None}


def test_later_events_never_change_a_row(spark):
    """Orders made up for the test: one seller, one of them delivered before its own purchase."""
    day = lambda n: None if n is None else datetime.datetime(2021, 1, 1) + datetime.timedelta(days=n)
    micros = lambda n: None if n is None else n * 86_400_000_000
    orders = [("a", 0, 3, False), ("b", 5, 2, True), ("c", 3, 9, True), ("d", 10, None, False), ("e", None, 4, True), ("f", 10, 10, False)]
    rows = [(o, "buyer", "seller", day(p), 5, micros(p), micros(d), late) for o, p, d, late in orders]
    schema = ("order_id string, customer_unique_id string, seller_id string, purchase_timestamp timestamp_ntz, promised_days int, "
              "purchased long, delivered long, late boolean")
    found = lambda rows: {r.order_id: (r.buyer_orders, r.seller_delivered, r.seller_late) for r in PF.purchase_features(spark.createDataFrame(rows, schema)).collect()}
    assert found(rows) == {"a": (0, 0, 0), "c": (1, 1, 1), "b": (2, 2, 1), "d": (3, 4, 3), "f": (3, 4, 3)}
    early = found(rows)
    late = [(f"z{i}", "buyer", "seller", day(20), 5, micros(20), micros(25), True) for i in range(5)]
    assert {o: n for o, n in found(rows + late).items() if not o.startswith("z")} == early
