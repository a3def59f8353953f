"""The order-level building blocks: joins, payment roll-up, timing, cleaning rules.

``master_join`` and ``delivered_extract`` fan out one row per order x item line x
review. Join order keeps shuffles few: first orders are joined to customers on
customer id (both sides already shuffled on it by their dedup), then every
order-keyed input (items, reviews, payments) meets on order id, and catalogue
attributes (products, sellers) arrive by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.dates import elapsed_days, late_flag
from ordersight.functions.text import normalize_category
from ordersight.plans.loaders import CLEAN_TABLES_SQL, Marketplace

EXTRACT_COLUMNS = [
    "order_id", "order_status", "purchase_timestamp", "customer_delivery_timestamp",
    "estimated_delivery_date", "customer_unique_id", "customer_city", "customer_state",
    "seller_id", "seller_city", "seller_state", "product_id", "category_name", "weight_g",
    "volume_cm3", "price", "freight_value", "item_seq", "review_score", "comment_title",
    "comment_message",
]


def product_volume():
    """length x height x width as an exact decimal(26,6); NULL when any side is NULL."""
    return F.col("length_cm") * F.col("height_cm") * F.col("width_cm")


def orders_with_customers(m: Marketplace) -> DataFrame:
    """Clean orders (first copy, known customer) with the customer's attributes."""
    customers = m.clean("customers").select(
        "customer_id", "customer_unique_id", F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"))
    return m.first_orders().join(customers, "customer_id")


def items_with_catalogue(m: Marketplace) -> DataFrame:
    """Item lines of known products and sellers, with their attributes."""
    products = m.catalogue("products").select(
        "product_id", "category_name", "weight_g", product_volume().alias("volume_cm3"))
    sellers = m.catalogue("sellers").select(
        "seller_id", F.col("city").alias("seller_city"), F.col("state").alias("seller_state"))
    return m.item_lines().join(products, "product_id").join(sellers, "seller_id")


def _fan_out(m: Marketplace, orders: DataFrame) -> DataFrame:
    reviews = m.first_reviews().select("order_id", "review_score", "comment_title",
                                       "comment_message")
    return (orders.join(items_with_catalogue(m), "order_id")
            .join(reviews, "order_id", "left"))


def master_join(m: Marketplace) -> DataFrame:
    """All statuses; sorted by purchase time, NULL last."""
    return (_fan_out(m, orders_with_customers(m)).select(EXTRACT_COLUMNS)
            .orderBy(F.col("purchase_timestamp").asc_nulls_last()))


def delivered_filter(orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time. Applied to first copies only: a later
    copy of an order may be delivered while its first copy is not, so this filter
    must stay above the keep-first step (it cannot be pushed into the scan)."""
    return orders.filter((F.col("order_status") == "delivered")
                         & F.col("customer_delivery_timestamp").isNotNull())


def delivered_extract(m: Marketplace) -> DataFrame:
    """Delivered orders with a delivery time; missing weight and volume become 0."""
    out = _fan_out(m, delivered_filter(orders_with_customers(m)))
    return out.withColumns({
        "weight_g": F.coalesce("weight_g", F.lit(0).cast("decimal(10,2)")),
        "volume_cm3": F.coalesce("volume_cm3", F.lit(0).cast("decimal(26,6)")),
    }).select(EXTRACT_COLUMNS)


def payment_rollup(payments: DataFrame) -> DataFrame:
    """One row per order: first known type, most installments, total value.

    The type is the one of the lowest payment sequence among rows with a type
    (ties: the lowest type). The total is summed exactly as decimals, so it does
    not depend on the order rows arrive in, then returned as a double.
    """
    typed = F.when(F.col("payment_type").isNotNull(),
                   F.struct("payment_sequential", "payment_type"))
    return payments.groupBy("order_id").agg(
        F.min(typed)["payment_type"].alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.sum(F.col("payment_value").cast("decimal(38,10)")).cast("double").alias("payment_value"),
    )


def order_delivery_timing(orders: DataFrame) -> DataFrame:
    """Unclipped actual and promised days and the late flag of each order."""
    return orders.select(
        "order_id",
        elapsed_days("purchase_timestamp", "customer_delivery_timestamp").alias("actual_days"),
        elapsed_days("purchase_timestamp", "estimated_delivery_date").alias("promised_days"),
        late_flag("customer_delivery_timestamp", "estimated_delivery_date").alias("late"),
    )


def category_normalization(products: DataFrame) -> DataFrame:
    """Each distinct raw category (NULL included) and its normalized name."""
    return (products.select(F.col("category_name").alias("raw_category")).distinct()
            .withColumn("category", normalize_category("raw_category")))


def cleaned_weight():
    w = F.col("weight_g").cast("double")
    return F.when(w.isNull() | (w < 0), F.lit(0.0)).otherwise(w)


def cleaned_volume():
    v = product_volume().cast("double")
    return F.when(v.isNull() | (v < 0), F.lit(0.0)).otherwise(v)


def product_dimensions(products: DataFrame) -> DataFrame:
    """Weight and volume as doubles, 0 when missing or negative."""
    return products.select("product_id", cleaned_weight().alias("weight_g"),
                           cleaned_volume().alias("volume_cm3"))


# --- Reference SQL (DuckDB), over the raw exports registered as views.
_FAN_OUT_SQL = """
SELECT o.order_id, o.order_status, o.purchase_timestamp, o.customer_delivery_timestamp,
       o.estimated_delivery_date, c.customer_unique_id, c.city AS customer_city,
       c.state AS customer_state, i.seller_id, s.city AS seller_city, s.state AS seller_state,
       i.product_id, p.category_name, {weight} AS weight_g, {volume} AS volume_cm3,
       i.price, i.freight_value, i.item_seq, r.review_score, r.comment_title, r.comment_message
FROM clean_orders o
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_order_items i ON i.order_id = o.order_id
JOIN clean_products p ON p.product_id = i.product_id
JOIN clean_sellers s ON s.seller_id = i.seller_id
LEFT JOIN clean_order_reviews r ON r.order_id = o.order_id
"""

MASTER_JOIN_SQL = CLEAN_TABLES_SQL + _FAN_OUT_SQL.format(
    weight="p.weight_g", volume="CAST(p.length_cm * p.height_cm * p.width_cm AS DECIMAL(26,6))"
) + "ORDER BY o.purchase_timestamp ASC NULLS LAST"

DELIVERED_EXTRACT_SQL = CLEAN_TABLES_SQL + _FAN_OUT_SQL.format(
    weight="COALESCE(p.weight_g, CAST(0 AS DECIMAL(10,2)))",
    volume="COALESCE(CAST(p.length_cm * p.height_cm * p.width_cm AS DECIMAL(26,6)), CAST(0 AS DECIMAL(26,6)))",
) + "WHERE o.order_status = 'delivered' AND o.customer_delivery_timestamp IS NOT NULL"

# The delivered extract as a CTE named ext, plus the payment roll-up as pay.
DELIVERED_EXTRACT_CTE_SQL = CLEAN_TABLES_SQL.rstrip() + """,
ext AS (""" + DELIVERED_EXTRACT_SQL[len(CLEAN_TABLES_SQL):] + """),
pay AS (
  SELECT order_id,
         arg_min(payment_type, (payment_sequential, payment_type))
           FILTER (WHERE payment_type IS NOT NULL) AS payment_type
  FROM order_payments GROUP BY order_id)
"""

PAYMENT_ROLLUP_SQL = """
SELECT order_id,
       arg_min(payment_type, (payment_sequential, payment_type))
         FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
       max(payment_installments) AS payment_installments,
       CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) AS payment_value
FROM order_payments GROUP BY order_id
"""

ORDER_DELIVERY_TIMING_SQL = CLEAN_TABLES_SQL + """
SELECT order_id,
  CAST(floor((epoch_us(customer_delivery_timestamp) - epoch_us(purchase_timestamp)) / 86400000000.0) AS INTEGER) AS actual_days,
  CAST(floor((epoch_us(estimated_delivery_date) - epoch_us(purchase_timestamp)) / 86400000000.0) AS INTEGER) AS promised_days,
  COALESCE(customer_delivery_timestamp > estimated_delivery_date, false) AS late
FROM clean_orders
"""

# DuckDB form of the category rule: lower-case, strip Unicode white space at both ends,
# spaces to '_', fold four accents; NULL to the placeholder.
NORMALIZE_CATEGORY_SQL = (
    "COALESCE(translate(regexp_replace(lower({c}), "
    "'^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{{Z}}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{{Z}}]+$', '', 'g'), "
    "' óéáü', '_oeau'), 'sin_categoria')")

CATEGORY_NORMALIZATION_SQL = CLEAN_TABLES_SQL + """
SELECT raw_category, {norm} AS category
FROM (SELECT DISTINCT category_name AS raw_category FROM clean_products)
""".format(norm=NORMALIZE_CATEGORY_SQL.format(c="raw_category"))

PRODUCT_DIMENSIONS_SQL = CLEAN_TABLES_SQL + """
SELECT product_id,
  CASE WHEN weight_g IS NULL OR weight_g < 0 THEN 0.0 ELSE CAST(weight_g AS DOUBLE) END AS weight_g,
  CASE WHEN length_cm * height_cm * width_cm IS NULL OR length_cm * height_cm * width_cm < 0
       THEN 0.0 ELSE CAST(length_cm * height_cm * width_cm AS DOUBLE) END AS volume_cm3
FROM clean_products
"""
