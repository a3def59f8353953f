"""Reports over the stored order documents (one row per delivered order).

They read only the document fields they need (nested column pruning reaches
the Parquet scan), aggregate with partial aggregation before the shuffle, and
take top-k as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numbers import round_half_even, safe_percent
from ordersight.functions.text import abbreviate_id
from ordersight.operators.ranking import bucket_counts, top_k

# Day ranges of the delivery-time report, and of the presentation's wider variant.
DAY_EDGES = [0, 7, 14, 21, 30, 60, 90]
DAY_EDGES_WIDE = [0, 5, 10, 15, 20, 30, 60, 120]


def delivery_outcomes(docs: DataFrame, with_mean: bool = True) -> DataFrame:
    """Orders and unrounded mean actual days, on time first (``with_mean=False``:
    counts only)."""
    aggs = [F.count(F.lit(1)).alias("orders")]
    if with_mean:
        aggs.append(F.avg("delivery.actual_days").alias("avg_actual_days"))
    return docs.groupBy(F.col("delivery.late").alias("late")).agg(*aggs).orderBy("late")


def top_late_states(docs: DataFrame, k: int = 10, with_mean: bool = True) -> DataFrame:
    """States with most late orders and the mean days beyond the promise (1 dp)
    (``with_mean=False``: counts only)."""
    extra = F.col("delivery.actual_days") - F.col("delivery.promised_days")
    agg = (docs.filter(F.col("delivery.late"))
           .groupBy(F.col("customer.state").alias("state"))
           .agg(F.count(F.lit(1)).alias("late_orders"), F.avg(extra).alias("_avg")))
    cols = ["state", "late_orders"]
    if with_mean:
        cols.append(round_half_even("_avg", 1).alias("avg_extra_days"))
    return top_k(agg.select(*cols), [F.col("late_orders").desc(), F.col("state").asc_nulls_last()], k)


def worst_rated_categories(docs: DataFrame, limit: int = 15) -> DataFrame:
    """Categories with the lowest mean score among reviewed orders; rounded after ranking."""
    agg = (docs.filter(F.col("review.score") > 0)
           .groupBy(F.col("product.category").alias("category"))
           .agg(F.avg("review.score").alias("_avg"), F.count(F.lit(1)).alias("reviews")))
    worst = top_k(agg, [F.col("_avg").asc(), F.col("category").asc_nulls_last()], limit)
    return (worst.select("category", round_half_even("_avg", 2).alias("avg_score"), "reviews", "_avg")
            .orderBy(F.col("_avg").asc(), F.col("category").asc_nulls_last()).drop("_avg"))


def _problem_filter(include_unrated: bool = False):
    score = F.col("review.score")
    low = (score <= 2) if include_unrated else ((score > 0) & (score <= 2))
    return F.col("delivery.late") & low


def problem_orders(docs: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` late, badly rated orders by id, projected and still nested."""
    picked = top_k(docs.filter(_problem_filter()), [F.col("order_id").asc()], k)
    return picked.select(
        "order_id", "status",
        F.struct(F.col("customer.state").alias("state")).alias("customer"),
        F.struct(F.col("product.category").alias("category")).alias("product"),
        F.struct(F.col("delivery.actual_days").alias("actual_days"),
                 F.col("delivery.promised_days").alias("promised_days")).alias("delivery"),
        F.struct(F.col("review.score").alias("score"),
                 F.col("review.title").alias("title")).alias("review"))


def problem_order_count(docs: DataFrame, include_unrated: bool = False) -> DataFrame:
    """Late orders rated 1 or 2 (or, with ``include_unrated``, also unrated)."""
    return docs.agg(F.count_if(_problem_filter(include_unrated)).alias("problem_orders"))


def delivery_day_buckets(docs: DataFrame, edges=DAY_EDGES, default: str | None = None) -> DataFrame:
    """Delivered orders per [lo, hi) range of actual days; the rest in the default bucket."""
    default = default or f"{edges[-1]}+"
    return bucket_counts(docs, F.col("delivery.actual_days"), edges, default)


def _seller_stats(docs: DataFrame) -> DataFrame:
    return docs.groupBy(F.col("seller.id").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivery.late")).alias("late"),
        F.min("seller.state").alias("state"))


def sellers_by_late_count(docs: DataFrame, minimum: int = 20, limit: int = 10) -> DataFrame:
    """Busy sellers with most late orders, shown by late percentage (1 dp)."""
    stats = _seller_stats(docs).filter(F.col("orders") >= minimum)
    top = top_k(stats, [F.col("late").desc(), F.col("seller_id").asc()], limit)
    return (top.withColumn("late_pct", round_half_even(safe_percent("late", "orders"), 1))
            .orderBy(F.col("late_pct").desc(), F.col("late").desc(), F.col("seller_id").asc())
            .select(abbreviate_id("seller_id").alias("seller"), "state", "orders", "late",
                    "late_pct"))


def sellers_by_late_rate(docs: DataFrame, minimum: int = 20, limit: int = 10) -> DataFrame:
    """Busy sellers with the highest late ratio (0-1, unrounded)."""
    stats = (_seller_stats(docs).filter(F.col("orders") >= minimum)
             .withColumn("late_rate", F.col("late") / F.col("orders")))
    return top_k(stats, [F.col("late_rate").desc(), F.col("seller_id").asc()], limit).select(
        "seller_id", "orders", "late", "late_rate")


def late_rate_order_grain(docs: DataFrame) -> DataFrame:
    """Documents, late documents and the unrounded late percentage."""
    agg = docs.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("delivery.late")).alias("late"))
    return agg.select("total", "late", safe_percent("late", "total").alias("late_pct"))


def delivery_days_quartiles_approx(docs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of actual and promised days (rank error <= n / accuracy).

    Each task keeps a mergeable quantile summary; nothing is sorted globally.
    """
    probs = [0.25, 0.5, 0.75]
    row = docs.agg(
        F.percentile_approx("delivery.actual_days", probs, accuracy).alias("actual_days"),
        F.percentile_approx("delivery.promised_days", probs, accuracy).alias("promised_days"))
    stacked = row.select(F.explode(F.array(
        F.struct(F.lit("actual_days").alias("measure"), F.col("actual_days").alias("q")),
        F.struct(F.lit("promised_days").alias("measure"), F.col("promised_days").alias("q")),
    )).alias("m"))
    return stacked.select(
        "m.measure", F.col("m.q")[0].cast("int").alias("p25"),
        F.col("m.q")[1].cast("int").alias("p50"), F.col("m.q")[2].cast("int").alias("p75"))


def monthly_delivery_trend(docs: DataFrame) -> DataFrame:
    """Per purchase month: orders, late orders, late percentage and mean actual and
    promised days (document values), oldest month first. NULL purchase times form
    their own group, last."""
    month = F.substring("purchased_at", 1, 7)
    agg = docs.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delivery.late")).alias("late"),
        F.avg("delivery.actual_days").alias("avg_actual_days"),
        F.avg("delivery.promised_days").alias("avg_promised_days"))
    return agg.select("month", "orders", "late", safe_percent("late", "orders").alias("late_pct"),
                      "avg_actual_days", "avg_promised_days").orderBy(F.col("month").asc_nulls_last())


def route_lateness(docs: DataFrame, minimum: int = 20) -> DataFrame:
    """Per shipping route (seller state -> customer state) with at least ``minimum``
    orders: orders, late orders, late rate (0-1) and mean days beyond the promise,
    worst rate first, ties by route."""
    extra = F.col("delivery.actual_days") - F.col("delivery.promised_days")
    agg = docs.groupBy(F.col("seller.state").alias("seller_state"),
                       F.col("customer.state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delivery.late")).alias("late"),
        F.avg(extra).alias("avg_extra_days"))
    return (agg.filter(F.col("orders") >= minimum)
            .withColumn("late_rate", F.col("late") / F.col("orders"))
            .select("seller_state", "customer_state", "orders", "late", "late_rate", "avg_extra_days")
            .orderBy(F.col("late_rate").desc(), F.col("seller_state").asc_nulls_last(),
                     F.col("customer_state").asc_nulls_last()))


# --- Reference SQL (DuckDB), over the documents CTE of ``documents.DOCUMENTS_CTE_SQL``.
def _with_docs(select: str) -> str:
    from ordersight.plans.documents import DOCUMENTS_CTE_SQL
    return DOCUMENTS_CTE_SQL + select



DELIVERY_OUTCOMES_SQL = _with_docs("""
SELECT late, count(*) AS orders, avg(actual_days) AS avg_actual_days
FROM docs GROUP BY late ORDER BY late
""")

TOP_LATE_STATES_SQL = _with_docs("""
SELECT customer_state AS state, count(*) AS late_orders,
       round_even(avg(actual_days - promised_days) * 10, 0) / 10 AS avg_extra_days
FROM docs WHERE late GROUP BY customer_state
ORDER BY late_orders DESC, state ASC NULLS LAST LIMIT 10
""")

WORST_RATED_CATEGORIES_SQL = _with_docs("""
SELECT category, round_even(avg(review_score) * 100, 0) / 100 AS avg_score, count(*) AS reviews
FROM docs WHERE review_score > 0 GROUP BY category
ORDER BY avg(review_score) ASC, category ASC NULLS LAST LIMIT 15
""")

PROBLEM_ORDER_COUNT_SQL = _with_docs("""
SELECT count(*) FILTER (WHERE late AND review_score > 0 AND review_score <= 2) AS problem_orders
FROM docs
""")

PROBLEM_ORDERS_WITH_UNRATED_SQL = _with_docs("""
SELECT count(*) FILTER (WHERE late AND review_score <= 2) AS problem_orders FROM docs
""")


def _bucket_sql(edges, default):
    cases = " ".join(f"WHEN actual_days >= {lo} AND actual_days < {hi} THEN {lo}"
                     for lo, hi in zip(edges[:-1], edges[1:]))
    return _with_docs(f"""
SELECT COALESCE(CAST(lb AS VARCHAR), '{default}') AS bucket, lb AS lower_bound, count(*) AS orders
FROM (SELECT CAST(CASE {cases} ELSE NULL END AS INTEGER) AS lb FROM docs)
GROUP BY lb ORDER BY lb ASC NULLS LAST
""")


DELIVERY_DAY_BUCKETS_SQL = _bucket_sql(DAY_EDGES, "90+")
DELIVERY_DAY_BUCKETS_WIDE_SQL = _bucket_sql(DAY_EDGES_WIDE, "120+")

_SELLER_STATS_SQL = """
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE late) AS late,
       min(seller_state) AS state
FROM docs GROUP BY seller_id HAVING count(*) >= 20
"""

SELLERS_BY_LATE_COUNT_SQL = _with_docs(f"""
SELECT substr(seller_id, 1, 8) || '...' AS seller, state, orders, late,
       round_even(100.0 * late / orders * 10, 0) / 10 AS late_pct
FROM (SELECT * FROM ({_SELLER_STATS_SQL}) ORDER BY late DESC, seller_id ASC LIMIT 10)
ORDER BY late_pct DESC, late DESC, seller_id ASC
""")

SELLERS_BY_LATE_RATE_SQL = _with_docs(f"""
SELECT seller_id, orders, late, late / orders AS late_rate
FROM ({_SELLER_STATS_SQL})
ORDER BY late_rate DESC, seller_id ASC LIMIT 10
""")

LATE_RATE_ORDER_GRAIN_SQL = _with_docs("""
SELECT count(*) AS total, count(*) FILTER (WHERE late) AS late,
       100.0 * count(*) FILTER (WHERE late) / NULLIF(count(*), 0) AS late_pct
FROM docs
""")

MONTHLY_DELIVERY_TREND_SQL = _with_docs("""
SELECT substr(purchased_at, 1, 7) AS month, count(*) AS orders, count(*) FILTER (WHERE late) AS late,
       100.0 * count(*) FILTER (WHERE late) / count(*) AS late_pct,
       avg(actual_days) AS avg_actual_days, avg(promised_days) AS avg_promised_days
FROM docs GROUP BY 1 ORDER BY 1 ASC NULLS LAST
""")

ROUTE_LATENESS_SQL = _with_docs("""
SELECT seller_state, customer_state, count(*) AS orders, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_rate,
       avg(actual_days - promised_days) AS avg_extra_days
FROM docs GROUP BY seller_state, customer_state HAVING count(*) >= 20
ORDER BY late_rate DESC, seller_state ASC NULLS LAST, customer_state ASC NULLS LAST
""")
