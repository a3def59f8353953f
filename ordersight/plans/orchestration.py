"""Pipelines: full refresh of the clean tables, the document report suite, and
the staged run of load -> gates -> documents -> reports -> model.

The full refresh publishes its tables only when all are written and checked, so
a failure leaves the published tables as they were, and a restart recomputes the
same deterministic result.

The staged run records each stage's outcome in a small progress table; a rerun
reads it, skips finished stages and resumes at the first unfinished one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.plans import document_reports as DR
from ordersight.plans import documents as DOC
from ordersight.plans import model as M
from ordersight.plans.loaders import Marketplace
from ordersight.plans.loading import load_tables, read_clean
from ordersight.schemas import CLEAN_SOURCE, LOAD_ORDER
from ordersight.sources.store import Store

log = logging.getLogger(__name__)


class StoredMarketplace(Marketplace):
    """A marketplace whose clean tables are read from a store instead of rebuilt."""

    def __init__(self, spark: SparkSession, raw_dir: str, store: Store, **kw):
        super().__init__(spark, raw_dir, **kw)
        self.store = store
        for t in CLEAN_SOURCE:
            self.use(t, read_clean(store, t))

    def first_orders(self) -> DataFrame:
        return self.clean("orders")

    def first_reviews(self) -> DataFrame:
        return self.clean("order_reviews")

    def item_lines(self, typed: bool = True) -> DataFrame:
        # raw values (for the type-fit check) still come from the export
        return self.clean("order_items") if typed else super().item_lines(typed=False)


def full_refresh_load(spark: SparkSession, raw_dir: str, store: Store,
                      strict: bool = False) -> DataFrame:
    """Rebuild all six clean tables; returns (table_name, row_count) as written.

    Each export is read and cleaned once, checked while it is written, and published with the others
    when all are whole. In strict mode any violation leaves the published tables as they were.
    """
    return load_tables(Marketplace(spark, raw_dir), store, LOAD_ORDER, strict)


# Reports of the suite: name -> function of the documents.
DOCUMENT_REPORTS = {
    "delivery_outcomes": DR.delivery_outcomes,
    "top_late_states": DR.top_late_states,
    "worst_rated_categories": DR.worst_rated_categories,
    "problem_orders": DR.problem_orders,
    "problem_order_count": DR.problem_order_count,
    "problem_orders_with_unrated": lambda d: DR.problem_order_count(d, include_unrated=True),
    "delivery_day_buckets": DR.delivery_day_buckets,
    "delivery_day_buckets_wide": lambda d: DR.delivery_day_buckets(d, DR.DAY_EDGES_WIDE),
    "sellers_by_late_count": DR.sellers_by_late_count,
    "sellers_by_late_rate": DR.sellers_by_late_rate,
    "late_rate_order_grain": DR.late_rate_order_grain,
    "delivery_days_quartiles_approx": DR.delivery_days_quartiles_approx,
    "monthly_delivery_trend": DR.monthly_delivery_trend,
    "route_lateness": DR.route_lateness,
}

# Document fields any report reads.
REPORT_FIELDS = ["order_id", "status", "purchased_at", "customer", "seller", "product",
                 "delivery", "review"]


def document_report_suite(store: Store, docs: DataFrame, concurrency: int = 4) -> DataFrame:
    """Read the documents once (the fields reports need, kept on the executors),
    run every report, write each result; returns (report, rows).

    The reports are independent small jobs, so up to ``concurrency`` of them are
    submitted at once and share the cluster instead of queueing one by one.
    """
    cached = docs.select(*REPORT_FIELDS).persist()
    cached.count()  # one read of the documents

    def run(item):
        name, report = item
        return name, store.replace(report(cached), f"reports/{name}").count()

    try:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            out = list(pool.map(run, DOCUMENT_REPORTS.items()))
    finally:
        cached.unpersist()
    return store.spark.createDataFrame(out, "report string, rows long")


STAGES = ["load", "orders_gate", "delivery_gate", "documents", "reports", "model"]
_PROGRESS = "run/progress"
_LOADED = "run/loaded"


def write_model(store: Store, run: M.ModelRun) -> DataFrame:
    """Store the evaluation of a trained model and return its metrics; ``run.predictions`` is stored."""
    store.replace(M.confusion_matrix(run.predictions), "model/confusion_matrix")
    store.replace(M.roc_curve(run.predictions), "model/roc_curve")
    store.replace(M.feature_importance(store.spark, run.forest), "model/feature_importance")
    store.replace(M.split_summary(run.split), "model/split_summary")
    return store.replace(M.metrics_table(store.spark, run.predictions), "model/metrics")


def staged_run(spark: SparkSession, raw_dir: str, store: Store, min_orders: int = 1000,
               min_delivered: int = 500, min_model_rows: int = M.MIN_MODEL_ROWS) -> DataFrame:
    """Run the stages in order, stop at the first failure, resume after a stop.

    A call after a finished run starts a new one, from the exports as they are then. The load
    counts as done only once all six tables are written; a load that stopped halfway runs again.
    Returns (stage, outcome, rows) for every stage.
    """
    def mark_loaded(whole: bool) -> None:
        store.replace(spark.createDataFrame([(whole,)], "loaded boolean").coalesce(1), _LOADED)

    progress: dict[str, tuple[str, int | None]] = {}
    if store.exists(_PROGRESS):
        progress = {r["stage"]: (r["outcome"], r["rows"]) for r in store.read(_PROGRESS).collect()
                    if r["outcome"] in ("done", "skipped")}
    if len(progress) == len(STAGES):
        progress = {}
        mark_loaded(False)

    def save():
        rows = [(s, *progress.get(s, ("not_run", None))) for s in STAGES]
        store.replace(spark.createDataFrame(rows, "stage string, outcome string, rows long")
                      .coalesce(1), _PROGRESS)

    def clean_orders() -> DataFrame:
        return read_clean(store, "orders")

    def run_stage(stage: str) -> tuple[str, int | None]:
        if stage == "load":
            if store.exists(_LOADED) and store.read(_LOADED).first()[0] and clean_orders().count() >= min_orders:
                return "skipped", clean_orders().count()
            mark_loaded(False)
            full_refresh_load(spark, raw_dir, store)
            mark_loaded(True)
            return "done", clean_orders().count()
        if stage == "orders_gate":
            n = clean_orders().count()
            return ("done" if n >= min_orders else "failed"), n
        if stage == "delivery_gate":
            n = clean_orders().filter(F.col("customer_delivery_timestamp").isNotNull()).count()
            return ("done" if n >= min_delivered else "failed"), n
        if stage == "documents":
            docs = DOC.store_documents(store, DOC.build_documents(
                StoredMarketplace(spark, raw_dir, store)))
            return "done", docs.count()
        if stage == "reports":
            document_report_suite(store, store.read(DOC.DOCUMENTS))
            return "done", None
        if stage == "model":
            rows = DOC.model_input_table(store.read(DOC.DOCUMENTS))
            run = M.train_and_score(rows, min_rows=min_model_rows)
            pred = store.replace(run.predictions, "model/predictions")
            write_model(store, M.ModelRun(run.codes, store.replace(run.split, "model/split"), run.weights, run.forest, pred))
            return "done", pred.count()
        raise KeyError(stage)

    for stage in STAGES:
        if stage in progress:
            continue
        try:
            outcome = run_stage(stage)
        except Exception as exc:  # a failed stage ends the run; the log says which
            log.warning("stage %s failed: %s", stage, exc)
            outcome = ("failed", None)
        progress[stage] = outcome
        if outcome[0] == "failed":
            save()
            rows = [(s, *progress.get(s, ("not_run", None))) for s in STAGES]
            return spark.createDataFrame(rows, "stage string, outcome string, rows long")
        save()
    return store.read(_PROGRESS).orderBy(
        F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage")))
