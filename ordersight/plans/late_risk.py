"""How likely an order still under way is to arrive late, from what was known when it was placed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numbers import nan_to_null
from ordersight.functions.text import normalize_category
from ordersight.plans import model as M
from ordersight.plans.extract import payment_rollup, product_volume
from ordersight.plans.loaders import Marketplace
from ordersight.plans.purchase_features import HISTORY, store_purchase_features
from ordersight.session import ensure_checkpoint_dir
from ordersight.sources.store import Store

#: no order of these states is under way
CLOSED = ("delivered", "canceled", "unavailable")
TEXTS = ["category", "customer_state", "seller_state", "payment_type", "route"]
NUMBERS = ["promised_days", "purchase_month", "purchase_weekday", "buyer_orders", "seller_delivered", "seller_late", "items", "price",
           "freight", "weight_g", "volume_cm3", "payment_value", "payment_installments"]
#: how many orders' worth of the usual late rate is added to the rate of a category, state, route or payment type
PRIOR_ORDERS = 50
TREES = dict(maxIter=40, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, subsamplingRate=0.7, seed=42)


def known_at_purchase(m: Marketplace, store: Store) -> DataFrame:
    """A row of features for every clean order with an item, and whether it is still under way.

    Builds and stores the feature table of purchases first. Values may be NULL.
    """
    features = store_purchase_features(m, store)
    products = m.catalogue("products").select("product_id", normalize_category("category_name").alias("category"), "weight_g", product_volume().alias("volume_cm3"))
    under_way = F.col("customer_delivery_timestamp").isNull() & F.col("order_status").isNotNull() & ~F.col("order_status").isin(*CLOSED)
    orders = store.read(HISTORY).where("seller_id is not null").select(
        "order_id", F.coalesce(under_way, F.lit(False)).alias("under_way"), "customer_state", "product_id", "seller_id", "items", "price", "freight")
    return (orders.join(features.drop("seller_id"), "order_id", "left")
            .join(payment_rollup(m.raw("order_payments", with_order=False)), "order_id", "left").join(products, "product_id")
            .join(m.catalogue("sellers").select("seller_id", F.col("state").alias("seller_state")), "seller_id")
            .withColumn("route", F.concat_ws(">", "seller_state", "customer_state")).select("order_id", "under_way", *TEXTS, *NUMBERS))


def late_rates(train: DataFrame, usual: float) -> DataFrame:
    """feature, value and code: the late rate of each text value, drawn towards the usual rate where orders are few."""
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit(M.MISSING_TEXT)).alias("value")) for f in TEXTS)))
    return (train.select(pairs.alias("x"), M.LABEL).groupBy("x.feature", "x.value").agg(
        ((F.sum(M.LABEL) + usual * PRIOR_ORDERS) / (F.count("*") + PRIOR_ORDERS)).alias("code")))


def trained_scores(train: DataFrame, asked: DataFrame, classifier: GBTClassifier | RandomForestClassifier, keep: Sequence[str] = ()) -> DataFrame:
    """order_id, late, the columns ``keep`` and p_late of the orders ``asked``, by a classifier fitted on ``train``.

    Both have the features of ``known_at_purchase`` and late; the classifier reads the column vector.
    Everything is fitted on ``train`` alone. Values that it lacks count like the usual order, and
    missing numbers as a value of their own. If it lacks a class, every order gets the share of late ones.
    """
    late, n = train.agg(F.coalesce(F.sum(M.LABEL), F.lit(0)), F.count("*")).first()
    usual = (late + 1) / (n + 2)
    if not 0 < late < n:
        return asked.select("order_id", M.LABEL, *keep, F.lit(float(usual)).alias("p_late"))
    ensure_checkpoint_dir(train.sparkSession)
    rates = late_rates(train, usual).checkpoint()  # ten joins read it
    columns = [*NUMBERS, *(f"{f}_code" for f in TEXTS)]

    def vectors(df: DataFrame, *more: str) -> DataFrame:
        coded = M.encode(df, rates, TEXTS).withColumns(
            {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(-1.0)) for c in NUMBERS} | {f"{f}_code": F.coalesce(f"{f}_code", F.lit(usual)) for f in TEXTS})
        return VectorAssembler(inputCols=columns, outputCol="vector").transform(coded).select("order_id", M.LABEL, *more, "vector")

    spread = vectors(train).repartition(M.training_partitions(n), "order_id").sortWithinPartitions("order_id").persist()
    try:
        fitted = classifier.fit(spread)
    finally:
        spread.unpersist()
    return fitted.transform(vectors(asked, *keep)).select(
        "order_id", M.LABEL, *keep, vector_to_array("probability")[1].alias("p_late"))


def with_sides(rows: DataFrame, split: DataFrame) -> DataFrame:
    """``rows`` with late and side, which are NULL for orders that ``split`` lacks."""
    return rows.join(split.select("order_id", M.LABEL, "side"), "order_id", "left")


def late_risk(rows: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """order_id, late and p_late for the test side and, with late NULL, for every order under way.

    ``rows`` come from ``known_at_purchase``, with their sides or with the ``split`` that tells them. They are read several
    times, so store large ones with their sides. Boosted trees learn from the training side alone.
    """
    if split is not None:
        rows = with_sides(rows, split)
    asked = rows.where("side = 'test'").unionByName(rows.where("under_way").withColumn(M.LABEL, F.lit(None).cast("int")))
    return trained_scores(rows.where("side = 'train'"), asked, GBTClassifier(featuresCol="vector", labelCol=M.LABEL, **M.TRAINING_SETTINGS, **TREES))


def open_order_late_risk(m: Marketplace, model_rows: DataFrame, store: Store) -> DataFrame:
    """Score the orders under way of a marketplace; ``model_rows`` are those of its delivered orders. Features and scores are stored."""
    split = store.replace(M.stratified_split(model_rows), "split/rows")
    rows = store.replace(with_sides(known_at_purchase(m, store), split), "late_risk/features")
    return store.replace(late_risk(rows), "late_risk/scores")
