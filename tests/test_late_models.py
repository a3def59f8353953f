"""Risk of open orders, comparison of models, and training on a bounded sample."""

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import late_risk
from ordersight.plans import model as M
from ordersight.plans.loaders import CLEAN_TABLES_SQL, Marketplace
from ordersight.sources.store import Store
from reference_sql import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_open_order_and_test_row_gets_a_risk(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    found = {r.order_id: (r.late, r.p_late) for r in jobs.open_order_late_risk(spark, raw).collect()}
    test_side = {r.order_id: r.late for r in jobs.stratified_split(spark, raw).where("side = 'test'").collect()}
    under_way = {o for o, in duck(raw).execute(CLEAN_TABLES_SQL + """
        SELECT order_id FROM clean_orders WHERE customer_delivery_timestamp IS NULL AND order_id IN (SELECT order_id FROM clean_order_items)
        AND order_status NOT IN ('delivered', 'canceled', 'unavailable')""").fetchall()}
    assert {o: late for o, (late, _) in found.items()} == test_side | dict.fromkeys(under_way)
    assert all(p is not None and 0 <= p <= 1 for _, p in found.values()) and under_way


def test_risk_never_uses_what_comes_after_the_purchase():
    later = {"review_score", "actual_days", "customer_delivery_timestamp", "carrier_delivery_timestamp", "late", "order_status", "under_way"}
    assert not later & {*late_risk.TEXTS, *late_risk.NUMBERS}


def test_features_take_orders_and_items_from_the_stored_history(spark, data_dir):
    """Cleaning and joining them once more would shuffle every order again."""
    raw = f"{data_dir}/sf0.001"
    rows = late_risk.known_at_purchase(Marketplace(spark, raw), Store.for_input(spark, raw, "history_test"))
    read = " ".join(rows.inputFiles())
    assert "order_payments" in read and not any(f"/{t}.parquet" in read for t in ("order_headers", "order_items", "customers"))


def test_risk_without_two_classes_or_rows(spark):
    """Orders made up for the test."""
    values = [F.lit(None).cast("string").alias(c) for c in late_risk.TEXTS] + [F.lit(None).cast("double").alias(c) for c in late_risk.NUMBERS]
    rows = spark.range(6).select(F.col("id").cast("string").alias("order_id"), (F.col("id") > 3).alias("under_way"), *values)
    split = spark.createDataFrame([("0", 0, "train"), ("1", 0, "train"), ("2", 0, "test")], "order_id string, late int, side string")
    assert {(r.order_id, r.late, r.p_late) for r in late_risk.late_risk(rows, split).collect()} == {("2", 0, 0.25), ("4", None, 0.25), ("5", None, 0.25)}
    assert {r.p_late for r in late_risk.late_risk(rows, split.limit(0)).collect()} == {0.5}


def test_comparison_agrees_with_the_single_model(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    found = {(r.model, r.features): r for r in jobs.late_model_comparison(spark, raw).collect()}
    assert set(found) == {(m, f) for m in ("forest", "boosted_trees") for f in ("all", "no_review")}
    single = {r.metric: r.value for r in M.metrics_table(spark, jobs.forest_predict(spark, raw)).collect()}
    for metric in ("roc_auc", "precision_late", "recall_late", "f1_late"):
        assert found["forest", "all"][metric] == pytest.approx(single[metric])
    scored = Store.for_input(spark, raw).read("comparison/predictions")
    for (model, features), row in found.items():  # each as if it were evaluated alone
        own = {r.metric: r.value for r in M.metrics_table(spark, scored.where((F.col("model") == model) & (F.col("features") == features))).collect()}
        assert [row[m] for m in ("roc_auc", "f1_late")] == pytest.approx([own[m] for m in ("roc_auc", "f1_late")])


def test_bounded_training_rows_stand_for_all(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 10 == 0).cast("int").alias("late"))
    weights = M.balanced_class_weights(rows.withColumn("side", F.lit("train")))
    whole = M.training_rows(rows, weights).groupBy("late").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).orderBy("late").collect()
    some = M.training_rows(rows, weights, max_rows=5000).groupBy("late").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).orderBy("late").collect()
    assert [r.n for r in whole] == [18_000, 2000] and some[1].n == 2000 and 2200 < some[0].n < 2800
    assert [r.w for r in some] == pytest.approx([r.w for r in whole], rel=0.1)
