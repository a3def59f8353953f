"""Follow up on orders: why they came late, whether they were paid in full, and whether buyers return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.dates import elapsed_days, elapsed_micros, late_flag
from ordersight.functions.numbers import nan_to_null
from ordersight.plans.loaders import CLEAN_TABLES_SQL, Marketplace


def late_delivery_causes(m: Marketplace) -> DataFrame:
    """A row for each late order and seller in it: days late, days of late hand-over, and the cause.

    The cause is 'seller' if the parcel was handed over so late that keeping the limit would have saved
    the promise, 'transport' if it was handed over in time, 'both' in between, and 'unknown' if the
    hand-over or its limit isn't known.
    """
    late = m.clean("orders").where(late_flag("customer_delivery_timestamp", "estimated_delivery_date")).select(
        "order_id", "carrier_delivery_timestamp", elapsed_micros("estimated_delivery_date", "customer_delivery_timestamp").alias("delay"),
        elapsed_days("estimated_delivery_date", "customer_delivery_timestamp").alias("late_days"))
    limits = m.clean("order_items").groupBy("order_id", "seller_id").agg(F.max("shipping_limit").alias("limit"))
    overrun = F.greatest(elapsed_micros("limit", "carrier_delivery_timestamp"), F.lit(0))
    known = F.col("limit").isNotNull() & F.col("carrier_delivery_timestamp").isNotNull()
    return late.join(limits, "order_id").withColumn("overrun", F.when(known, overrun)).select(
        "order_id", "seller_id", "late_days", F.floor(F.col("overrun") / 86_400_000_000).cast("int").alias("overrun_days"),
        F.when(F.col("overrun").isNull(), "unknown").when(F.col("overrun") == 0, "transport")
        .when(F.col("overrun") >= F.col("delay"), "seller").otherwise("both").alias("cause"))


def payment_reconciliation(m: Marketplace) -> DataFrame:
    """What each order costs and what was paid for it; payments of unknown orders are listed too."""
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    due = m.clean("order_items").groupBy("order_id").agg((money(F.sum("price")) + money(F.sum("freight_value"))).alias("due"))
    value = nan_to_null("payment_value").try_cast("decimal(20,2)")  # rounds half away from zero; infinite values become NULL
    paid = m.raw("order_payments", with_order=False).groupBy("order_id").agg(F.count("*").alias("payments"), F.sum(value).alias("paid"))
    orders = m.clean("orders").select("order_id", F.lit(True).alias("known")).join(due, "order_id", "left")
    both = orders.join(paid, "order_id", "full").select(
        "order_id", money(F.col("due")).alias("due"), F.coalesce("payments", F.lit(0)).alias("payments"), money(F.col("paid")).alias("paid"), "known")
    outcome = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("paid") == F.col("due"), "matched")
               .when(F.col("paid") < F.col("due"), "underpaid").otherwise("overpaid"))
    return both.select("order_id", "due", "payments", "paid", outcome.alias("outcome"))


def buyer_retention(m: Marketplace) -> DataFrame:
    """Buyers who purchase again, by the month of their first order, whether that came late, and months since.

    Each buyer is summed up in one row first: the first purchase, and the set of months with purchases.
    """
    month = F.year("purchase_timestamp") * 12 + F.month("purchase_timestamp") - 1
    in_time = ~late_flag("customer_delivery_timestamp", "estimated_delivery_date")
    buyers = (m.clean("orders").where("purchase_timestamp is not null").join(m.clean("customers").select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id").agg(
                  F.min(F.struct("purchase_timestamp", month.alias("month"), in_time.alias("in_time"))).alias("first"), F.collect_set(month).alias("months")))
    return (buyers.select(F.date_format(F.col("first.purchase_timestamp").cast("date"), "yyyy-MM").alias("cohort_month"),
                          (~F.col("first.in_time")).alias("first_late"), F.explode(F.transform("months", lambda x: x - F.col("first.month"))).alias("months_later"))
            .groupBy("cohort_month", "first_late", "months_later").agg(F.count("*").alias("buyers")))


# --- Reference SQL (DuckDB), over the raw exports registered as views.
LATE_DELIVERY_CAUSES_SQL = CLEAN_TABLES_SQL.rstrip() + """,
parts AS (
  SELECT o.order_id, i.seller_id, any_value(carrier_delivery_timestamp) AS carrier, max(i.shipping_limit) AS lim,
         any_value(epoch_us(customer_delivery_timestamp) - epoch_us(estimated_delivery_date)) AS delay
  FROM clean_orders o JOIN clean_order_items i USING (order_id)
  WHERE customer_delivery_timestamp > estimated_delivery_date GROUP BY o.order_id, i.seller_id),
measured AS (
  SELECT *, CASE WHEN carrier IS NOT NULL AND lim IS NOT NULL THEN greatest(epoch_us(carrier) - epoch_us(lim), 0) END AS overrun FROM parts)
SELECT order_id, seller_id, CAST(floor(delay / 86400000000.0) AS INTEGER) AS late_days,
       CAST(floor(overrun / 86400000000.0) AS INTEGER) AS overrun_days,
       CASE WHEN overrun IS NULL THEN 'unknown' WHEN overrun = 0 THEN 'transport' WHEN overrun >= delay THEN 'seller' ELSE 'both' END AS cause
FROM measured
"""

PAYMENT_RECONCILIATION_SQL = CLEAN_TABLES_SQL.rstrip() + """,
due AS (SELECT order_id, sum(price) + sum(COALESCE(freight_value, 0)) AS due FROM clean_order_items GROUP BY order_id),
paid AS (
  SELECT order_id, count(*) AS payments, sum(CASE WHEN isfinite(payment_value) THEN CAST(payment_value AS DECIMAL(20,2)) ELSE 0 END) AS paid
  FROM order_payments GROUP BY order_id),
everyone AS (SELECT order_id FROM clean_orders UNION SELECT order_id FROM order_payments),
sums AS (
  SELECT e.order_id, COALESCE(due, 0) AS due, COALESCE(payments, 0) AS payments, COALESCE(paid, 0) AS paid
  FROM everyone e LEFT JOIN due d ON e.order_id = d.order_id AND e.order_id IN (SELECT order_id FROM clean_orders)
  LEFT JOIN paid p ON e.order_id = p.order_id)
SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'unknown_order'
               WHEN paid = due THEN 'matched' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM sums
"""

BUYER_RETENTION_SQL = CLEAN_TABLES_SQL.rstrip() + """,
purchases AS (
  SELECT c.customer_unique_id AS buyer, purchase_timestamp AS bought, COALESCE(customer_delivery_timestamp > estimated_delivery_date, false) AS late
  FROM clean_orders JOIN clean_customers c USING (customer_id) WHERE purchase_timestamp IS NOT NULL),
firsts AS (
  SELECT p.buyer, f.bought, bool_or(late) AS late FROM purchases p JOIN (SELECT buyer, min(bought) AS bought FROM purchases GROUP BY buyer) f
  ON p.buyer = f.buyer AND p.bought = f.bought GROUP BY p.buyer, f.bought)
SELECT strftime(f.bought, '%Y-%m') AS cohort_month, f.late AS first_late,
       CAST(datediff('month', f.bought, p.bought) AS INTEGER) AS months_later, count(DISTINCT p.buyer) AS buyers
FROM purchases p JOIN firsts f ON p.buyer = f.buyer GROUP BY ALL
"""
