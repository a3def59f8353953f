"""Runnable jobs: each takes a SparkSession and the folder of raw exports.

Jobs that produce stored outputs (clean tables, documents, model results)
write them below the session's checkpoint root and return what was stored,
read back. Report jobs over the documents read the stored documents, which
are built once per process and input folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators.joins import forget_row_counts
from ordersight.plans import document_reports as DR
from ordersight.plans import documents as DOC
from ordersight.plans import exploration as EX
from ordersight.plans import extract as X
from ordersight.plans import late_model_trials, late_risk
from ordersight.plans import model as M
from ordersight.plans import orchestration as P
from ordersight.plans import order_followup as FU
from ordersight.plans import profiling as PR
from ordersight.plans import purchase_features as PF
from ordersight.plans import quality as Q
from ordersight.plans import relational_reports as RR
from ordersight.plans.loaders import Marketplace
from ordersight.plans.loading import list_rejects, load_tables, read_clean
from ordersight.plans.model_comparison import compare_models
from ordersight.schemas import LOAD_ORDER
from ordersight.session import configure
from ordersight.sources.catalog import list_columns, register_clean_tables
from ordersight.sources.csv import read_csv_export
from ordersight.streaming import stateful as SS
from ordersight.sources.store import Store


# Layout version of state that outlives a process (stream progress, staged-run log); a
# new layout starts from fresh folders instead of resuming state it cannot read.
STATE_VERSION = 3

# Stores whose six clean tables were written by this process (full refresh).
_LOADED: set[str] = set()


def _market(spark: SparkSession, raw_dir: str) -> Marketplace:
    """The clean tables: read from the store once a full refresh in this process
    has written them (load once, report many), else planned from the exports."""
    configure(spark)
    store = Store.for_input(spark, raw_dir)
    if store.root in _LOADED:
        return P.StoredMarketplace(spark, raw_dir, store)
    return Marketplace(spark, raw_dir)


def _docs(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return DOC.stored_documents(spark, raw_dir, market=lambda: _market(spark, raw_dir))


def _forget(store: Store) -> None:
    """Drop what this process remembers of data that a load is about to replace."""
    _LOADED.discard(store.root)
    DOC.forget_documents(store.root)
    _MODEL_RUNS.pop(store.root, None)
    forget_row_counts()


# --- loaders: each replaces its clean table and returns it as stored
def _load(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    configure(spark)
    store = Store.for_input(spark, raw_dir)
    _forget(store)
    load_tables(Marketplace(spark, raw_dir), store, [table])
    return read_clean(store, table)


def load_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load(spark, raw_dir, "customers")


def load_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load(spark, raw_dir, "sellers")


def load_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load(spark, raw_dir, "products")


def load_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load(spark, raw_dir, "orders")


def load_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load(spark, raw_dir, "order_items")


def load_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load(spark, raw_dir, "order_reviews")


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RR.clean_table_counts(_market(spark, raw_dir))


# --- order-level extracts
def master_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.master_join(_market(spark, raw_dir))


def delivered_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.delivered_extract(_market(spark, raw_dir))


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.payment_rollup(_market(spark, raw_dir).raw("order_payments", with_order=False))


def order_delivery_timing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.order_delivery_timing(_market(spark, raw_dir).clean("orders"))


def category_normalization(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.category_normalization(_market(spark, raw_dir).clean("products"))


def product_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.product_dimensions(_market(spark, raw_dir).clean("products"))


# --- documents
def order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the documents (replacing earlier ones); return them as stored."""
    configure(spark)
    _MODEL_RUNS.pop(Store.for_input(spark, raw_dir).root, None)
    return DOC.stored_documents(spark, raw_dir, rebuild=True, market=lambda: _market(spark, raw_dir))


def late_order_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DOC.late_order_json(_docs(spark, raw_dir))


def model_input_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DOC.model_input_table(_docs(spark, raw_dir))


# --- relational reports
def lateness_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RR.lateness_by_status(_market(spark, raw_dir).clean("orders"))


def item_score_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RR.item_score_by_category(_market(spark, raw_dir))


def orders_by_customer_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RR.orders_by_customer_state(_market(spark, raw_dir))


def score_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RR.score_by_status(_market(spark, raw_dir))


def orders_by_state_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RR.orders_by_state_approx(_market(spark, raw_dir))


# --- following up on orders
def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return FU.late_delivery_causes(_market(spark, raw_dir))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return FU.payment_reconciliation(_market(spark, raw_dir))


def buyer_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return FU.buyer_retention(_market(spark, raw_dir))


# --- profiles of the delivered item-by-review rows
def _extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.delivered_extract(_market(spark, raw_dir))


def payment_type_frequencies(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _market(spark, raw_dir)
    return PR.payment_type_frequencies(X.delivered_extract(m),
                                       m.raw("order_payments", with_order=False))


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return PR.top_categories(_extract(spark, raw_dir))


def category_distinct_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return PR.category_distinct_counts(_extract(spark, raw_dir))


def describe_delivery_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return PR.describe_delivery_days(_extract(spark, raw_dir))


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return PR.null_profile(_extract(spark, raw_dir))


def late_rate_item_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return PR.late_rate_item_grain(_extract(spark, raw_dir))


# --- document reports
def late_rate_order_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.late_rate_order_grain(_docs(spark, raw_dir))


def delivery_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.delivery_outcomes(_docs(spark, raw_dir))


def top_late_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.top_late_states(_docs(spark, raw_dir))


def worst_rated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.worst_rated_categories(_docs(spark, raw_dir))


def problem_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.problem_orders(_docs(spark, raw_dir))


def problem_order_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.problem_order_count(_docs(spark, raw_dir))


def problem_orders_with_unrated(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.problem_order_count(_docs(spark, raw_dir), include_unrated=True)


def delivery_day_buckets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.delivery_day_buckets(_docs(spark, raw_dir))


def delivery_day_buckets_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.delivery_day_buckets(_docs(spark, raw_dir), DR.DAY_EDGES_WIDE)


def sellers_by_late_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.sellers_by_late_count(_docs(spark, raw_dir))


def sellers_by_late_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.sellers_by_late_rate(_docs(spark, raw_dir))


def delivery_days_quartiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.delivery_days_quartiles_approx(_docs(spark, raw_dir))


def monthly_delivery_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.monthly_delivery_trend(_docs(spark, raw_dir))


def route_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DR.route_lateness(_docs(spark, raw_dir))


# --- late-delivery model
# Model runs trained by this process, per store, so the evaluation jobs share one forest.
_MODEL_RUNS: dict[str, M.ModelRun] = {}


def _model_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return DOC.model_input_table(_docs(spark, raw_dir))


def model_run(spark: SparkSession, raw_dir: str, retrain: bool = False) -> M.ModelRun:
    """Train and score the forest once per process; predictions and the split are
    written to the store and read back, and the forest is saved beside them."""
    store = Store.for_input(spark, raw_dir)
    if retrain or store.root not in _MODEL_RUNS:
        run = M.train_and_score(_model_rows(spark, raw_dir))
        split = store.replace(run.split, "model/split")
        pred = store.replace(run.predictions, "model/predictions")
        store.replace(run.forest.table(spark), "model/forest")
        run.release()
        _MODEL_RUNS[store.root] = M.ModelRun(run.codes, split, run.weights, run.forest, pred)
    return _MODEL_RUNS[store.root]


def feature_encoding(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.feature_encoding(_model_rows(spark, raw_dir))


def stratified_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test and training rows; the size and late percentage of each side are stored beside them."""
    store = Store.for_input(spark, raw_dir)
    split = store.replace(M.stratified_split(_model_rows(spark, raw_dir)), "split/rows")
    store.replace(M.split_summary(split), "split/summary")
    return split


def balanced_class_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.balanced_class_weights(M.stratified_split(_model_rows(spark, raw_dir)))


def forest_train(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per fitted tree: its index, depth and node count."""
    forest = model_run(spark, raw_dir).forest
    rows = [(i, depth, nodes) for i, (depth, nodes) in enumerate(forest.shapes())]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def forest_predict(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model_run(spark, raw_dir).predictions


def confusion_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.confusion_matrix(model_run(spark, raw_dir).predictions)


def classification_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.classification_report(model_run(spark, raw_dir).predictions)


def roc_auc(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.roc_auc(model_run(spark, raw_dir).predictions)


def roc_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.roc_curve(model_run(spark, raw_dir).predictions)


def feature_importance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.feature_importance(spark, model_run(spark, raw_dir).forest)


def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train and evaluate end to end; store metrics, confusion matrix, ROC curve and
    importances beside the predictions; return the metrics."""
    return P.write_model(Store.for_input(spark, raw_dir), model_run(spark, raw_dir, retrain=True))


def late_model_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forest and boosted trees, each with and without the review score, on the same test rows."""
    return compare_models(_model_rows(spark, raw_dir), model_run(spark, raw_dir), Store.for_input(spark, raw_dir))


# --- what was known at the moment of purchase
def purchase_time_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the feature table of purchases (replacing the earlier one); return it as stored."""
    return PF.store_purchase_features(_market(spark, raw_dir), Store.for_input(spark, raw_dir))


def open_order_late_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance of late delivery of every order under way, and of the test orders with their outcome."""
    return late_risk.open_order_late_risk(_market(spark, raw_dir), _model_rows(spark, raw_dir), Store.for_input(spark, raw_dir))


def monthly_retraining_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well a model retrained every month would have foreseen that month's late orders."""
    m, store = _market(spark, raw_dir), Store.for_input(spark, raw_dir)
    times = m.clean("orders").select("order_id", "purchase_timestamp", "customer_delivery_timestamp")
    orders = _model_rows(spark, raw_dir).select("order_id", M.LABEL).join(times, "order_id")
    rows = late_risk.known_at_purchase(m, store)
    return late_model_trials.monthly_retraining_backtest(rows, orders, store)


def regional_late_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A late-delivery model of each customer state against one shared by all."""
    m, store = _market(spark, raw_dir), Store.for_input(spark, raw_dir)
    rows = late_risk.known_at_purchase(m, store)
    return late_model_trials.regional_late_models(rows, M.stratified_split(_model_rows(spark, raw_dir)), store)


# --- exploration of the model's input rows
def class_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return EX.class_balance(_model_rows(spark, raw_dir))


def score_crosstab(spark: SparkSession, raw_dir: str) -> DataFrame:
    return EX.score_crosstab(_model_rows(spark, raw_dir))


def late_rate_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return EX.late_rate_by_state(_model_rows(spark, raw_dir))


def promised_days_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return EX.class_histogram(_model_rows(spark, raw_dir))


# --- data quality
def primary_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.primary_key_violations(_market(spark, raw_dir).clean_tables())


def not_null_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.not_null_violations(_market(spark, raw_dir).clean_tables())


def range_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.range_violations(_market(spark, raw_dir).clean_tables())


def foreign_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.foreign_key_violations(_market(spark, raw_dir))


def type_fit_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _market(spark, raw_dir)
    return Q.type_fit_violations({t: m.clean_raw_values(t) for t in LOAD_ORDER})


def data_quality_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.data_quality_scorecard(_market(spark, raw_dir))


def orphan_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _market(spark, raw_dir)
    return Q.orphan_orders(m.clean("orders"), m.clean("customers"))


def orphan_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _market(spark, raw_dir)
    return Q.orphan_items(m.clean("order_items"), m.clean("products"))


def readiness_gates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.readiness_gates(_market(spark, raw_dir).clean("orders"), _docs(spark, raw_dir))


# --- pipelines
def full_refresh_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    store = Store.for_input(spark, raw_dir)
    _forget(store)
    out = P.full_refresh_load(spark, raw_dir, store)
    _LOADED.add(store.root)
    return out


def load_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load all six tables and list every raw row that was left out, with the reason.

    The rows themselves are stored beside the clean tables (``loading.rejected_rows``).
    """
    full_refresh_load(spark, raw_dir)
    return list_rejects(Store.for_input(spark, raw_dir))


def clean_table_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the clean tables, name them in the session's catalog for SQL, and list their columns."""
    full_refresh_load(spark, raw_dir)
    return list_columns(spark, register_clean_tables(spark, Store.for_input(spark, raw_dir)))


def csv_export_load(spark: SparkSession, csv_dir: str, multiline: bool | None = None, store: Store | None = None) -> DataFrame:
    """Rebuild the clean tables from the CSV exports ``<csv_dir>/<table>.csv`` and profile all columns.

    ``multiline`` allows line breaks in the text of every table, not only of reviews; a file is
    then read by one task. The tables replace those in ``store``, by default the one of ``csv_dir``.
    """
    configure(spark)
    store = store or Store.for_input(spark, csv_dir)
    _forget(store)
    market = Marketplace(spark, csv_dir, reader=partial(read_csv_export, multiline=multiline))
    load_tables(market, store, LOAD_ORDER)
    tables = {t: read_clean(store, t) for t in LOAD_ORDER}
    return PR.column_fill(tables | {"order_payments": market.raw("order_payments", with_order=False)})


def document_report_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    docs = _docs(spark, raw_dir)
    return P.document_report_suite(Store.for_input(spark, raw_dir), docs)


def staged_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return P.staged_run(spark, raw_dir,
                        Store.for_input(spark, raw_dir, f"staged_run_v{STATE_VERSION}"))


# --- streams: consume what has arrived, then return the maintained result
def _stream_store(spark: SparkSession, raw_dir: str, stream: str) -> Store:
    """Each stream keeps its own landing area, state and progress."""
    configure(spark)
    return Store.for_input(spark, raw_dir, f"stream_{stream}_v{STATE_VERSION}")


def stream_order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _stream_store(spark, raw_dir, "documents")
    SS.run_document_stream(spark, raw_dir, store)
    return SS.streamed_documents(store)


def stream_delivery_day_buckets(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _stream_store(spark, raw_dir, "documents")
    SS.run_document_stream(spark, raw_dir, store)
    return SS.streamed_day_buckets(store)


def stream_lateness_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _stream_store(spark, raw_dir, "lateness")
    SS.run_lateness_stream(spark, raw_dir, store)
    return SS.streamed_lateness(store)
