"""One cleaned, nested document per delivered order, and reading it back.

The document holds one item of the order (lowest line number, then product,
then seller), the order's first review (earliest creation, then review id) and
its whole payment roll-up. Rather than fanning out items x reviews and then
discarding all but one row per order, the item and the review are each reduced
to one row per order first (partial aggregation before the shuffle), then
joined on order id, so the build never multiplies rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.dates import elapsed_days, format_timestamp, late_flag
from ordersight.functions.numbers import clip_fill
from ordersight.functions.text import NO_CATEGORY, normalize_category
from ordersight.operators.joins import semi_join
from ordersight.plans.extract import (
    NORMALIZE_CATEGORY_SQL,
    cleaned_volume,
    cleaned_weight,
    delivered_filter,
    payment_rollup,
)
from ordersight.plans.loaders import CLEAN_TABLES_SQL, Marketplace
from ordersight.schemas import DOCUMENT_SCHEMA, MODEL_INPUT_FIELDS
from ordersight.sources.store import Store

log = logging.getLogger(__name__)

# Placeholders written into documents for missing values.
NO_REVIEW_TITLE = "sin_reseña"
NO_REVIEW_TEXT = ""
NO_PAYMENT_TYPE = "unknown"

DOCUMENTS = "documents"
SUMMARY = "documents_summary"


def first_item_per_order(m: Marketplace, **more: Column) -> DataFrame:
    """The order's item line of known product and seller with the lowest
    (line number, product id, seller id); ``more`` are aggregates over all such lines."""
    lines = m.item_lines()
    lines = semi_join(lines, m.catalogue("products").select("product_id"), "product_id")
    lines = semi_join(lines, m.catalogue("sellers").select("seller_id"), "seller_id")
    return (lines.groupBy("order_id")
            .agg(F.min(F.struct("item_seq", "product_id", "seller_id")).alias("_item"), *(c.alias(n) for n, c in more.items()))
            .select("order_id", "_item.product_id", "_item.seller_id", *more))


def first_review_per_order(m: Marketplace) -> DataFrame:
    """The order's review with the earliest creation date, then the lowest id."""
    pick = F.min(F.struct("creation_date", "review_id", "review_score", "comment_title",
                          "comment_message"))
    return (m.first_reviews().groupBy("order_id").agg(pick.alias("_review"))
            .select("order_id", "_review.review_score", "_review.comment_title",
                    "_review.comment_message"))


def build_documents(m: Marketplace, no_title: str = NO_REVIEW_TITLE,
                    no_text: str = NO_REVIEW_TEXT, no_payment: str = NO_PAYMENT_TYPE,
                    no_category: str = NO_CATEGORY) -> DataFrame:
    """Documents of the delivered orders, as a lazy plan."""
    return assemble_documents(
        m, m.first_orders(), first_item_per_order(m), first_review_per_order(m),
        payment_rollup(m.raw("order_payments", with_order=False)),
        no_title=no_title, no_text=no_text, no_payment=no_payment, no_category=no_category)


def assemble_documents(m: Marketplace, first_orders: DataFrame, items: DataFrame,
                       reviews: DataFrame, payments: DataFrame,
                       no_title: str = NO_REVIEW_TITLE, no_text: str = NO_REVIEW_TEXT,
                       no_payment: str = NO_PAYMENT_TYPE,
                       no_category: str = NO_CATEGORY) -> DataFrame:
    """Documents from the per-order picks.

    ``first_orders``: the first header row per order (clean column names);
    ``items``: (order_id, product_id, seller_id) of the chosen item;
    ``reviews``: (order_id, review_score, comment_title, comment_message) of the
    chosen review; ``payments``: the payment roll-up per order. Customers,
    products and sellers come from ``m``.
    """
    customers = m.clean("customers").select(
        "customer_id", "customer_unique_id", F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"))
    orders = delivered_filter(first_orders.join(customers, "customer_id"))
    products = m.catalogue("products").select(
        "product_id", normalize_category("category_name", no_category).alias("category"),
        cleaned_weight().alias("p_weight"), cleaned_volume().alias("p_volume"))
    sellers = m.catalogue("sellers").select(
        "seller_id", F.col("city").alias("seller_city"), F.col("state").alias("seller_state"))

    joined = (orders.join(items, "order_id")
              .join(reviews, "order_id", "left")
              .join(payments, "order_id", "left")
              .join(products, "product_id")
              .join(sellers, "seller_id"))

    installments = F.col("payment_installments")
    return joined.select(
        "order_id",
        F.col("order_status").alias("status"),
        format_timestamp("purchase_timestamp").alias("purchased_at"),
        F.struct(F.col("customer_unique_id").alias("id"), F.col("customer_city").alias("city"),
                 F.col("customer_state").alias("state")).alias("customer"),
        F.struct(F.col("seller_id").alias("id"), F.col("seller_city").alias("city"),
                 F.col("seller_state").alias("state")).alias("seller"),
        F.struct(F.col("product_id").alias("id"), "category",
                 F.col("p_weight").alias("weight_g"),
                 F.col("p_volume").alias("volume_cm3")).alias("product"),
        F.struct(F.coalesce("payment_type", F.lit(no_payment)).alias("type"),
                 F.coalesce("payment_value", F.lit(0.0)).alias("value"),
                 F.when(installments.isNull() | (installments == 0), F.lit(1))
                 .otherwise(installments).alias("installments")).alias("payment"),
        F.struct(
            clip_fill(elapsed_days("purchase_timestamp", "estimated_delivery_date"), 1)
            .alias("promised_days"),
            clip_fill(elapsed_days("purchase_timestamp", "customer_delivery_timestamp"), 0)
            .alias("actual_days"),
            late_flag("customer_delivery_timestamp", "estimated_delivery_date").alias("late"),
        ).alias("delivery"),
        F.struct(F.coalesce("review_score", F.lit(0)).alias("score"),
                 F.coalesce("comment_title", F.lit(no_title)).alias("title"),
                 F.coalesce("comment_message", F.lit(no_text)).alias("text")).alias("review"),
    )


def document_summary(docs: DataFrame) -> dict:
    """Documents written, late and on time, in one aggregate."""
    row = docs.agg(F.count(F.lit(1)).alias("documents"),
                   F.count_if(F.col("delivery.late")).alias("late")).first()
    return {"documents": row["documents"], "late": row["late"],
            "on_time": row["documents"] - row["late"]}


def store_documents(store: Store, docs: DataFrame) -> DataFrame:
    """Replace the stored document set, so a rerun is idempotent, and store its counts
    (documents, late, on_time) beside it."""
    stored = store.replace(docs, DOCUMENTS)
    counts = document_summary(stored)
    store.replace(store.spark.createDataFrame([tuple(counts.values())], "documents long, late long, on_time long"), SUMMARY)
    log.info("documents stored: %s", counts)
    return stored


def forget_documents(root: str) -> None:
    """Have the next report build the documents anew, because what they come from has changed."""
    _BUILT.discard(root)


# Stores whose documents were (re)built by this process, so later reports reuse them.
_BUILT: set[str] = set()


def stored_documents(spark: SparkSession, raw_dir: str, rebuild: bool = False,
                     market=None) -> DataFrame:
    """The stored documents of an input folder, building them once per process.

    ``market`` is called only when a build is needed and gives the clean
    tables to build from (by default, planned from the exports).
    """
    store = Store.for_input(spark, raw_dir)
    if rebuild or store.root not in _BUILT:
        m = market() if market is not None else Marketplace(spark, raw_dir)
        store_documents(store, build_documents(m))
        _BUILT.add(store.root)
    return store.read(DOCUMENTS, DOCUMENT_SCHEMA)


def late_order_json(docs: DataFrame) -> DataFrame:
    """The late document with the smallest order id, rendered as JSON text."""
    fields = [f.name for f in DOCUMENT_SCHEMA.fields]
    return (docs.filter(F.col("delivery.late")).orderBy("order_id").limit(1)
            .select("order_id",
                    F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
                    .alias("document_json")))


def model_input_table(docs: DataFrame) -> DataFrame:
    """The twelve document fields the model reads, flat; late as 0/1."""
    cols = [F.col(path).alias(name) for path, name in MODEL_INPUT_FIELDS]
    flat = docs.select(*cols, F.col("delivery.late").cast("int").alias("late"))
    order = ["order_id", "late", "promised_days", "actual_days", "category", "weight_g",
             "volume_cm3", "customer_state", "seller_state", "payment_type", "payment_value",
             "payment_installments", "review_score"]
    return flat.select(order)


# --- Reference SQL (DuckDB) of the documents, flattened, as a CTE named docs.
DOCUMENTS_CTE_SQL = CLEAN_TABLES_SQL + """,
norm_products AS (
  SELECT product_id,
    {norm} AS category,
    CASE WHEN weight_g IS NULL OR weight_g < 0 THEN 0.0 ELSE CAST(weight_g AS DOUBLE) END AS weight_g,
    CASE WHEN length_cm * height_cm * width_cm IS NULL OR length_cm * height_cm * width_cm < 0
         THEN 0.0 ELSE CAST(length_cm * height_cm * width_cm AS DOUBLE) END AS volume_cm3
  FROM clean_products),
pay AS (
  SELECT order_id,
         arg_min(payment_type, (payment_sequential, payment_type))
           FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
         max(payment_installments) AS payment_installments,
         CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) AS payment_value
  FROM order_payments GROUP BY order_id),
fan AS (
  SELECT o.*, c.customer_unique_id, c.city AS customer_city, c.state AS customer_state,
         i.item_seq, i.product_id, i.seller_id, r.creation_date, r.review_id,
         r.review_score, r.comment_title, r.comment_message
  FROM clean_orders o
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_order_items i ON i.order_id = o.order_id
  LEFT JOIN clean_order_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.customer_delivery_timestamp IS NOT NULL),
picked AS (
  SELECT * FROM fan
  QUALIFY row_number() OVER (PARTITION BY order_id
          ORDER BY item_seq, product_id, seller_id, creation_date, review_id) = 1),
days AS (
  SELECT *,
    CAST(floor((epoch_us(customer_delivery_timestamp) - epoch_us(purchase_timestamp)) / 86400000000.0) AS INTEGER) AS a_days,
    CAST(floor((epoch_us(estimated_delivery_date) - epoch_us(purchase_timestamp)) / 86400000000.0) AS INTEGER) AS p_days
  FROM picked),
docs AS (
SELECT d.order_id, d.order_status AS status,
  strftime(d.purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased_at,
  d.customer_unique_id AS customer_id, d.customer_city, d.customer_state,
  d.seller_id, s.city AS seller_city, s.state AS seller_state,
  d.product_id, np.category, np.weight_g, np.volume_cm3,
  COALESCE(pay.payment_type, 'unknown') AS payment_type,
  COALESCE(pay.payment_value, 0.0) AS payment_value,
  CASE WHEN pay.payment_installments IS NULL OR pay.payment_installments = 0 THEN 1
       ELSE pay.payment_installments END AS payment_installments,
  CASE WHEN d.p_days IS NULL OR d.p_days < 1 THEN 1 ELSE d.p_days END AS promised_days,
  CASE WHEN d.a_days IS NULL OR d.a_days < 0 THEN 0 ELSE d.a_days END AS actual_days,
  COALESCE(d.customer_delivery_timestamp > d.estimated_delivery_date, false) AS late,
  COALESCE(d.review_score, 0) AS review_score,
  COALESCE(d.comment_title, 'sin_reseña') AS review_title,
  COALESCE(d.comment_message, '') AS review_text
FROM days d
JOIN clean_sellers s ON s.seller_id = d.seller_id
JOIN norm_products np ON np.product_id = d.product_id
LEFT JOIN pay ON pay.order_id = d.order_id)
""".format(norm=NORMALIZE_CATEGORY_SQL.format(c="category_name"))


DOCUMENTS_FLAT_SQL = DOCUMENTS_CTE_SQL + "SELECT * FROM docs"

MODEL_INPUT_TABLE_SQL = DOCUMENTS_CTE_SQL + """
SELECT order_id, CAST(late AS INTEGER) AS late, promised_days, actual_days, category, weight_g,
       volume_cm3, customer_state, seller_state, payment_type, payment_value,
       payment_installments, review_score
FROM docs
"""


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Every document field as a flat column, in the order of ``DOCUMENTS_FLAT_SQL``."""
    return docs.select(
        "order_id", "status", "purchased_at", F.col("customer.id").alias("customer_id"),
        F.col("customer.city").alias("customer_city"),
        F.col("customer.state").alias("customer_state"), F.col("seller.id").alias("seller_id"),
        F.col("seller.city").alias("seller_city"), F.col("seller.state").alias("seller_state"),
        F.col("product.id").alias("product_id"), "product.category", "product.weight_g",
        "product.volume_cm3", F.col("payment.type").alias("payment_type"),
        F.col("payment.value").alias("payment_value"),
        F.col("payment.installments").alias("payment_installments"),
        "delivery.promised_days", "delivery.actual_days", "delivery.late",
        F.col("review.score").alias("review_score"), F.col("review.title").alias("review_title"),
        F.col("review.text").alias("review_text"))


PROBLEM_ORDERS_FLAT_SQL = DOCUMENTS_CTE_SQL + """
SELECT order_id, status, customer_state, category, actual_days, promised_days, review_score, review_title
FROM docs WHERE late AND review_score > 0 AND review_score <= 2
ORDER BY order_id LIMIT 10
"""

READINESS_GATES_SQL = DOCUMENTS_CTE_SQL + """
SELECT 'orders' AS gate, (SELECT count(*) FROM clean_orders) AS observed, 1000 AS minimum,
       (SELECT count(*) FROM clean_orders) >= 1000 AS passed
UNION ALL
SELECT 'orders_with_delivery', (SELECT count(customer_delivery_timestamp) FROM clean_orders), 500,
       (SELECT count(customer_delivery_timestamp) FROM clean_orders) >= 500
UNION ALL
SELECT 'model_rows', (SELECT count(*) FROM docs), 50, (SELECT count(*) FROM docs) >= 50
"""
