"""What was known about an order, its buyer and its seller at the moment of purchase.

Counts over the past are taken as of each purchase, so that a model trained on them sees no more
than it would have seen then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.dates import elapsed_days, elapsed_micros, late_flag
from ordersight.operators.running import sums_before
from ordersight.plans.documents import first_item_per_order
from ordersight.plans.loaders import CLEAN_TABLES_SQL, Marketplace
from ordersight.sources.store import Store

FEATURES = "features/purchase"
HISTORY = "features/history"
_DAY = 86_400_000_000


def order_history(m: Marketplace) -> DataFrame:
    """Every clean order with its buyer, its times in microseconds and, if it has items, the first one's product and seller and what all cost."""
    micros = lambda c: elapsed_micros(F.lit("1970-01-01").cast("timestamp_ntz"), c)
    late = late_flag("customer_delivery_timestamp", "estimated_delivery_date")
    orders = m.clean("orders").join(m.clean("customers").select("customer_id", "customer_unique_id", F.col("state").alias("customer_state")), "customer_id")
    items = first_item_per_order(m, items=F.count("*"), price=F.sum("price"), freight=F.sum("freight_value"))
    return orders.join(items, "order_id", "left").select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "product_id", "seller_id", "items", "price", "freight",
        "purchase_timestamp", "customer_delivery_timestamp",
        elapsed_days("purchase_timestamp", "estimated_delivery_date").alias("promised_days"), micros("purchase_timestamp").alias("purchased"),
        F.when(F.col("order_status") == "delivered", micros("customer_delivery_timestamp")).alias("delivered"), late.alias("late"))


def purchase_features(history: DataFrame) -> DataFrame:
    """One row for each order with a purchase time and an item, from ``order_history``.

    Returns order_id, seller_id, purchase_month, purchase_weekday (1 is Monday), promised_days, and
    counts of other orders: buyer_orders that the buyer had placed before, and seller_delivered that
    had been delivered from the same seller before the purchase, seller_late of them too late.
    """
    one = F.lit(1).cast("long")
    buyers = sums_before(history.select("order_id", "customer_unique_id", "purchased", one.alias("orders")),
                         "customer_unique_id", "purchased", ["orders"], _DAY).select("order_id", F.col("orders_before").alias("buyer_orders"))
    # deliveries count for their seller from the moment of delivery; purchases ask and count nothing
    late, none = F.col("late").cast("long"), F.lit(0).cast("long")
    deliveries = history.where("delivered is not null").select(
        F.lit(None).cast("string").alias("order_id"), "seller_id", F.col("delivered").alias("at"), one.alias("orders"), late.alias("late"))
    asked = history.select("order_id", "seller_id", F.col("purchased").alias("at"), none.alias("orders"), none.alias("late"))
    sellers = sums_before(deliveries.unionByName(asked), "seller_id", "at", ["orders", "late"], _DAY).where("order_id is not null")
    own = F.coalesce(F.col("delivered") < F.col("purchased"), F.lit(False))  # such dates occur; the order itself never counts
    return (history.where("purchase_timestamp is not null and seller_id is not null")
            .join(buyers, "order_id", "left").join(sellers.select("order_id", "orders_before", "late_before"), "order_id")
            .select("order_id", "seller_id", F.month("purchase_timestamp").alias("purchase_month"),
                    (F.weekday("purchase_timestamp") + 1).alias("purchase_weekday"), "promised_days",
                    F.coalesce("buyer_orders", none).alias("buyer_orders"), (F.col("orders_before") - own.cast("long")).alias("seller_delivered"),
                    (F.col("late_before") - (own & F.col("late")).cast("long")).alias("seller_late")))


def store_purchase_features(m: Marketplace, store: Store) -> DataFrame:
    """Build the feature table, replace the stored one and return it as stored."""
    history = store.replace(order_history(m), HISTORY)
    return store.replace(purchase_features(history), FEATURES)


# --- Reference SQL (DuckDB), over the raw exports registered as views.
PURCHASE_TIME_FEATURES_SQL = CLEAN_TABLES_SQL.rstrip() + """,
history AS (
  SELECT o.*, c.customer_unique_id, i.seller_id,
         COALESCE(customer_delivery_timestamp > estimated_delivery_date, false) AS late
  FROM clean_orders o JOIN clean_customers c USING (customer_id)
  LEFT JOIN (SELECT order_id, arg_min(seller_id, (item_seq, product_id, seller_id)) AS seller_id
             FROM clean_order_items GROUP BY order_id) i USING (order_id)),
buyers AS (
  SELECT a.order_id, count(*) AS n FROM history a JOIN history b
  ON a.customer_unique_id = b.customer_unique_id AND b.purchase_timestamp < a.purchase_timestamp GROUP BY a.order_id),
sellers AS (
  SELECT a.order_id, count(*) AS n, count(*) FILTER (WHERE b.late) AS late FROM history a JOIN history b
  ON a.seller_id = b.seller_id AND b.order_status = 'delivered' AND a.order_id <> b.order_id
     AND b.customer_delivery_timestamp < a.purchase_timestamp
  GROUP BY a.order_id)
SELECT h.order_id, h.seller_id, CAST(month(purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(isodow(purchase_timestamp) AS INTEGER) AS purchase_weekday,
       CAST(floor((epoch_us(estimated_delivery_date) - epoch_us(purchase_timestamp)) / 86400000000.0) AS INTEGER) AS promised_days,
       COALESCE(b.n, 0) AS buyer_orders, COALESCE(s.n, 0) AS seller_delivered, COALESCE(s.late, 0) AS seller_late
FROM history h LEFT JOIN buyers b ON h.order_id = b.order_id LEFT JOIN sellers s ON h.order_id = s.order_id
WHERE purchase_timestamp IS NOT NULL AND h.seller_id IS NOT NULL
"""
