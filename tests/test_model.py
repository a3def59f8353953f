"""Model invariants: exact and repeatable split, weights, metrics against brute force."""

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import model as M


@pytest.fixture(scope="module")
def raw(data_dir):
    return f"{data_dir}/sf0.01"


def test_split_exact_repeatable_and_partition_independent(spark, raw):
    rows = jobs._model_rows(spark, raw)
    n = rows.count()
    counts = {r.late: r.n for r in rows.groupBy("late").agg(F.count("*").alias("n")).collect()}
    quotas = M.split_quotas(counts)
    split = M.stratified_split(rows)
    got = {(r.late, r.side): r.n for r in split.groupBy("late", "side").agg(F.count("*").alias("n")).collect()}
    for c, q in quotas.items():
        assert got[(c, "test")] == q
        assert got[(c, "train")] == counts[c] - q
    assert split.count() == n == split.select("order_id").distinct().count()
    again = M.stratified_split(rows.repartition(3)).filter("side = 'test'")
    first = split.filter("side = 'test'")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_weights_balance_classes(spark, raw):
    w = {r.late: (r.rows, r.weight) for r in jobs.balanced_class_weights(spark, raw).collect()}
    m = sum(r for r, _ in w.values())
    for rows_, weight in w.values():
        assert weight == pytest.approx(m / (2 * rows_))
        assert rows_ * weight == pytest.approx(m / 2)


def test_metrics_agree(spark, raw):
    pred = jobs.forest_predict(spark, raw).toPandas()
    pos = pred[pred.late == 1].p_late.values
    neg = pred[pred.late == 0].p_late.values
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
        len(pos) * len(neg))
    auc = jobs.roc_auc(spark, raw).first().auc
    assert auc == pytest.approx(brute)
    assert auc >= 0.70
    roc = jobs.roc_curve(spark, raw).toPandas()
    assert (roc.fpr.iloc[0], roc.tpr.iloc[0]) == (0.0, 0.0)
    assert (roc.fpr.iloc[-1], roc.tpr.iloc[-1]) == (1.0, 1.0)
    assert roc.fpr.is_monotonic_increasing and roc.tpr.is_monotonic_increasing
    trapz = ((roc.fpr.diff().fillna(0)) * (roc.tpr + roc.tpr.shift().fillna(0)) / 2).sum()
    assert trapz == pytest.approx(auc)
    cm = {(r.actual, r.predicted): r.rows for r in jobs.confusion_matrix(spark, raw).collect()}
    assert len(cm) == 4 and cm[(1, 0)] + cm[(1, 1)] == len(pos)
    rep = {r.label: r for r in jobs.classification_report(spark, raw).collect()}
    assert rep["1"].support == len(pos) and rep["0"].support == len(neg)
    assert rep["accuracy"].precision == pytest.approx((cm[(0, 0)] + cm[(1, 1)]) / len(pred))
    imp = jobs.feature_importance(spark, raw).toPandas()
    assert len(imp) == 10 and imp.importance.sum() == pytest.approx(1.0)
    assert list(imp["rank"]) == list(range(1, 11))


def test_encoding_codes_are_dense(spark, raw):
    codes = jobs.feature_encoding(spark, raw)
    for r in codes.groupBy("feature").agg(F.min("code").alias("lo"), F.max("code").alias("hi"),
                                           F.count("*").alias("k")).collect():
        assert r.lo == 0 and r.hi == r.k - 1


def test_forest_shape_and_end_to_end_metrics(spark, raw):
    trees = jobs.forest_train(spark, raw).collect()
    assert len(trees) == 200 and all(t.depth <= 12 for t in trees)
    metrics = {r.metric: r.value for r in jobs.late_delivery_model(spark, raw).collect()}
    rep = {r.label: r for r in jobs.classification_report(spark, raw).collect()}
    assert metrics["test_rows"] == rep["accuracy"].support
    assert metrics["test_late"] == rep["1"].support
    assert metrics["accuracy"] == pytest.approx(rep["accuracy"].precision)
    assert metrics["f1_late"] == pytest.approx(rep["1"].f1)
    assert metrics["roc_auc"] == pytest.approx(jobs.roc_auc(spark, raw).first().auc)
    assert all(0.0 <= metrics[k] <= 1.0 for k in
               ("accuracy", "precision_late", "recall_late", "f1_late", "roc_auc"))
    if metrics["test_late"] >= 30:
        assert metrics["roc_auc"] >= 0.70


def test_model_needs_fifty_rows(spark):
    rows = spark.createDataFrame(
        [(f"o{i}", i % 2, 10, 5, "a", 1.0, 1.0, "SP", "SP", "boleto", 1.0, 1, 5) for i in range(20)],
        "order_id string, late int, promised_days int, actual_days int, category string, "
        "weight_g double, volume_cm3 double, customer_state string, seller_state string, "
        "payment_type string, payment_value double, payment_installments int, review_score int")
    with pytest.raises(ValueError):
        M.train_and_score(rows)
