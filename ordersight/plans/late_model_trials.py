"""How well late deliveries can be foreseen: replayed month by month, and state by state.

Every trial trains the same kind of forest on features known at purchase and scores orders that
it hasn't seen. Trials run a few at a time; their scores are stored and evaluated in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.plans import model as M
from ordersight.plans.late_risk import trained_scores
from ordersight.sources.store import Store

FOREST = dict(numTrees=30, maxDepth=4, minInstancesPerNode=20, seed=42)
#: trials that share the cluster at a time
SIDE_BY_SIDE = 8


class Trial(NamedTuple):
    """Orders to learn from, and those to score, with a column ``trial`` that names what they count for."""

    train: DataFrame
    asked: DataFrame


def run_trials(trials: Sequence[Trial], store: Store, name: str) -> dict[str, float | None]:
    """Area under the ROC curve of each value of ``trial``; the scores are stored below ``name``."""

    def run(k: int) -> str:
        forest = RandomForestClassifier(featuresCol="vector", labelCol=M.LABEL, **FOREST)
        folder = store.stage(trained_scores(*trials[k], forest, keep=["trial"]), f"{name}/{k:05d}")
        store.publish(folder)
        return folder

    if not trials:
        return {}
    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        folders = list(pool.map(run, range(len(trials))))
    return {r.trial: r.auc for r in M.roc_auc(store.spark.read.parquet(*folders), ["trial"]).collect()}


def _month(*times: str) -> Column:
    """Calendar month of the latest of the times, as YYYY-MM."""
    latest = F.greatest(*times) if len(times) > 1 else F.col(times[0])
    return F.substring(latest.cast("string"), 1, 7)


def monthly_retraining_backtest(rows: DataFrame, orders: DataFrame, store: Store) -> DataFrame:
    """For each month, how well a model trained when it began would have foreseen its late orders.

    ``rows`` holds the features of every order (``known_at_purchase``), ``orders`` the delivered ones
    with late, purchase_timestamp and customer_delivery_timestamp; those without a purchase time are
    left out. A month's model learns from the orders that were purchased and delivered before it.

    Returns month, train_orders, train_late, test_orders, test_late and roc_auc, which is NULL with
    fewer than 50 orders to learn from, or if either side has only late orders or none.
    """
    facts = orders.where("purchase_timestamp is not null").select(
        "order_id", M.LABEL, _month("purchase_timestamp").alias("trial"), _month("purchase_timestamp", "customer_delivery_timestamp").alias("known"))
    rows = store.replace(rows.join(facts, "order_id"), "backtest/rows")
    counts = rows.groupBy("trial", "known").agg(F.count("*").alias("orders"), F.sum(M.LABEL).alias("late")).collect()

    def total(chosen) -> tuple[int, int]:
        found = [(r.orders, r.late) for r in counts if chosen(r)]
        return sum(n for n, _ in found), sum(late for _, late in found)

    months = {m: (*total(lambda r: r.known < m), *total(lambda r: r.trial == m)) for m in sorted({r.trial for r in counts})}
    able = [m for m, (n, late, asked, asked_late) in months.items() if n >= M.MIN_MODEL_ROWS and 0 < late < n and 0 < asked_late < asked]
    auc = run_trials([Trial(rows.where(F.col("known") < m), rows.where(F.col("trial") == m)) for m in able], store, "backtest/scores")
    return store.spark.createDataFrame([(m, *sizes, auc.get(m)) for m, sizes in months.items()],
                                       "month string, train_orders long, train_late long, test_orders long, test_late long, roc_auc double")


def regional_late_models(rows: DataFrame, split: DataFrame, store: Store) -> DataFrame:
    """For each customer state, a model of its own against one model shared by all states.

    ``rows`` holds the features of every order (``known_at_purchase``); ``split`` the delivered ones with
    late and side. All models learn from the training side and are judged on a state's test side.

    Returns customer_state (NULL is a state too), orders, late_orders, auc_shared and auc_own. Both are
    NULL if the state's test side has only late orders or none; auc_own also if the state has fewer than
    50 orders to learn from, or one class among them.
    """
    state = F.coalesce(F.concat(F.lit("="), "customer_state"), F.lit(""))  # so that NULL can be told from every text
    rows = store.replace(rows.join(split.select("order_id", M.LABEL, "side"), "order_id").withColumn("state", state), "regional/rows")
    learns = F.col("side") == "train"
    states = rows.groupBy("customer_state", "state").agg(
        F.count("*").alias("orders"), F.sum(M.LABEL).alias("late"), F.count_if(learns).alias("train"),
        F.count_if(learns & (F.col(M.LABEL) == 1)).alias("train_late")).orderBy("state").collect()
    train, test = rows.where(learns), rows.where(~learns)
    own = [r.state for r in states if r.train >= M.MIN_MODEL_ROWS and 0 < r.train_late < r.train and r.train < r.orders]
    trials = [Trial(train, test.withColumn("trial", F.concat(F.lit("shared"), "state")))] if states else []
    trials += [Trial(train.where(F.col("state") == s), test.where(F.col("state") == s).withColumn("trial", F.lit(f"own{s}"))) for s in own]
    auc = run_trials(trials, store, "regional/scores")
    return store.spark.createDataFrame([(r.customer_state, r.orders, r.late, auc.get(f"shared{r.state}"), auc.get(f"own{r.state}")) for r in states],
                                       "customer_state string, orders long, late_orders long, auc_shared double, auc_own double")
