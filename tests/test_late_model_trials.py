"""Monthly retraining and models of each state, against counts from reference SQL."""

import pytest

from ordersight import jobs
from ordersight.plans.documents import MODEL_INPUT_TABLE_SQL
from ordersight.plans.loaders import CLEAN_TABLES_SQL
from ordersight.sources.store import Store
from reference_sql import duck


def area(scores):
    """Chance that a late order scores above one in time, ties counting half; None without one of both."""
    late, rest = ([p for p, y in scores if y == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in late for b in rest) / (len(late) * len(rest)) if late and rest else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_month_learns_from_the_past_alone(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    sql, month = duck(raw), lambda t: t and t.strftime("%Y-%m")
    times = {o: (p, max(p, d)) for o, p, d in sql.execute(
        CLEAN_TABLES_SQL + "SELECT order_id, purchase_timestamp, customer_delivery_timestamp FROM clean_orders").fetchall() if p and d}
    orders = [(y, *map(month, times[o])) for o, y in sql.execute(f"SELECT order_id, late FROM ({MODEL_INPUT_TABLE_SQL})").fetchall() if o in times]
    found = {r.month: r for r in jobs.monthly_retraining_backtest(spark, raw).collect()}
    assert set(found) == {m for _, m, _ in orders}
    for m, row in found.items():
        test, train = [y for y, bought, _ in orders if bought == m], [y for y, _, known in orders if known < m]
        assert tuple(row)[1:5] == (len(train), sum(train), len(test), sum(test))
    for row in found.values():
        able = row.train_orders >= 50 and 0 < row.train_late < row.train_orders and 0 < row.test_late < row.test_orders
        assert (row.roc_auc is not None) == able


def test_states_are_judged_on_their_test_rows(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    late = {(s, o): y for o, y, s in duck(raw).execute(f"SELECT order_id, late, customer_state FROM ({MODEL_INPUT_TABLE_SQL})").fetchall()}
    found = {r.customer_state: r for r in jobs.regional_late_models(spark, raw).collect()}
    assert set(found) == {s for s, _ in late}
    store = Store.for_input(spark, raw)
    shared = store.read("regional/scores/00000").collect()
    side = {r.order_id: r.side for r in jobs.stratified_split(spark, raw).collect()}
    assert {r.order_id for r in shared} == {o for o, s in side.items() if s == "test"}
    for state, row in found.items():
        own = [y for (s, _), y in late.items() if s == state]
        assert (row.orders, row.late_orders) == (len(own), sum(own))
        expected = area([(r.p_late, r.late) for r in shared if (state, r.order_id) in late])
        assert row.auc_shared == (None if expected is None else pytest.approx(expected))
        train = [y for (s, o), y in late.items() if s == state and side[o] == "train"]
        assert (row.auc_own is not None) == (expected is not None and len(train) >= 50 and 0 < sum(train) < len(train))
