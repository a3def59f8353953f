"""Compare models of late delivery, with and without the review score.

A review is written after delivery, so its score gives the outcome away. The models without it
show what can really be known beforehand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.plans import model as M
from ordersight.sources.store import Store

LEAKS = ("review_score",)


def compare_models(rows: DataFrame, run: M.ModelRun, store: Store) -> DataFrame:
    """Metrics of forest and boosted trees with all features and without the review score.

    All are trained on the training side of ``run`` with its class weights and scored on its test side;
    the forest with all features is that of ``run``. All predictions are stored and evaluated in one pass.

    Returns model, features ('all' or 'no_review'), roc_auc, precision_late, recall_late and f1_late.
    """
    codes = M.feature_encoding(rows)
    sided = store.replace(M.encode(rows, codes).join(run.split.select("order_id", "side"), "order_id"), "comparison/rows")
    train, test, bins, weights = sided.where("side = 'train'"), sided.where("side = 'test'"), M.bins_for(codes), M.balanced_class_weights(run.split)
    predictions = [("forest", "all", run.predictions),
                   ("forest", "no_review", M.forest_predict(M.forest_train(train, weights, bins, without=LEAKS), test, LEAKS)),
                   ("boosted_trees", "all", M.forest_predict(M.boosted_train(train, weights, bins), test)),
                   ("boosted_trees", "no_review", M.forest_predict(M.boosted_train(train, weights, bins, LEAKS), test, LEAKS))]
    keys = ["model", "features"]
    scored = store.replace(reduce(DataFrame.unionByName, [
        p.select(F.lit(model).alias("model"), F.lit(features).alias("features"), "order_id", M.LABEL, "p_late", "prediction")
        for model, features, p in predictions]), "comparison/predictions")
    return M.roc_auc(scored, keys).withColumnRenamed("auc", "roc_auc").join(M.late_scores(scored, keys), keys).select(
        *keys, "roc_auc", "precision_late", "recall_late", "f1_late")
