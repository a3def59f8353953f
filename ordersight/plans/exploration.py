"""Exploratory tables over the model's input rows (the data behind its charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.ranking import top_k

LABEL = "late"


def class_balance(rows: DataFrame) -> DataFrame:
    """(late, orders, share) for each class present."""
    per = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())  # over at most two rows
    return per.select(LABEL, "orders", (F.col("orders") / total).alias("share")).orderBy(LABEL)


def score_crosstab(rows: DataFrame) -> DataFrame:
    """(review_score, on_time, late): counts, NULL where a pair never occurs."""
    return (rows.groupBy("review_score").pivot(LABEL, [0, 1]).count()
            .select("review_score", F.col("0").alias("on_time"), F.col("1").alias("late"))
            .orderBy("review_score"))


def late_rate_by_state(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top states by mean of the late flag, ties by state."""
    rates = rows.groupBy("customer_state").agg(F.avg(LABEL).alias("late_rate"))
    return top_k(rates, [F.col("late_rate").desc(), F.col("customer_state").asc_nulls_last()], k)


def class_histogram(rows: DataFrame, value: str = "promised_days", bins: int = 20) -> DataFrame:
    """(late, bin, lo, hi, orders): ``bins`` equal-width bins per class over that
    class's own range, the last bin closed, empty bins kept; a flat range is
    widened by 0.5 each way. Bin edges are a + i*w in doubles, and each value is
    placed against those same edges."""
    bounds = rows.filter(F.col(value).isNotNull()).groupBy(LABEL).agg(
        F.min(value).cast("double").alias("_a0"), F.max(value).cast("double").alias("_b0"))
    flat = F.col("_a0") == F.col("_b0")
    bounds = bounds.select(
        LABEL, F.when(flat, F.col("_a0") - 0.5).otherwise(F.col("_a0")).alias("_a"),
        F.when(flat, F.col("_b0") + 0.5).otherwise(F.col("_b0")).alias("_b"))
    bounds = bounds.withColumn("_w", (F.col("_b") - F.col("_a")) / bins)

    def edge(i):
        return F.col("_a") + i * F.col("_w")

    x = F.col(value).cast("double")
    idx = F.least(F.greatest(F.floor((x - F.col("_a")) / F.col("_w")), F.lit(0)),
                  F.lit(bins - 1)).cast("int")
    idx = F.when(x < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((x >= edge(idx + 1)) & (idx < bins - 1), idx + 1).otherwise(idx)
    # one row per class: a size-bounded broadcast
    counts = (rows.filter(F.col(value).isNotNull()).join(F.broadcast(bounds), LABEL)
              .select(LABEL, idx.alias("bin")).groupBy(LABEL, "bin")
              .agg(F.count(F.lit(1)).alias("orders")))
    grid = bounds.select(LABEL, "_a", "_w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [LABEL, "bin"], "left")
            .select(F.col(LABEL).cast("int").alias(LABEL), F.col("bin").cast("int").alias("bin"),
                    (F.col("_a") + F.col("bin") * F.col("_w")).alias("lo"),
                    (F.col("_a") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy(LABEL, "bin"))


# --- Reference SQL (DuckDB), over the documents CTE of ``documents.DOCUMENTS_CTE_SQL``.
def _with_docs(select: str) -> str:
    from ordersight.plans.documents import DOCUMENTS_CTE_SQL
    return DOCUMENTS_CTE_SQL + select


CLASS_BALANCE_SQL = _with_docs("""
SELECT CAST(late AS INTEGER) AS late, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM docs GROUP BY 1 ORDER BY 1
""")

SCORE_CROSSTAB_SQL = _with_docs("""
SELECT review_score,
       NULLIF(count(*) FILTER (WHERE NOT late), 0) AS on_time,
       NULLIF(count(*) FILTER (WHERE late), 0) AS late
FROM docs GROUP BY review_score ORDER BY review_score
""")

LATE_RATE_BY_STATE_SQL = _with_docs("""
SELECT customer_state, avg(CAST(late AS INTEGER)) AS late_rate
FROM docs GROUP BY customer_state
ORDER BY late_rate DESC, customer_state ASC NULLS LAST LIMIT 10
""")

FEATURE_ENCODING_SQL = _with_docs("""
, v AS (
  SELECT DISTINCT 'category' AS feature, COALESCE(category, 'None') AS value FROM docs
  UNION SELECT DISTINCT 'customer_state', COALESCE(customer_state, 'None') FROM docs
  UNION SELECT DISTINCT 'seller_state', COALESCE(seller_state, 'None') FROM docs
  UNION SELECT DISTINCT 'payment_type', COALESCE(payment_type, 'None') FROM docs)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM v
""")

PROMISED_DAYS_HISTOGRAM_SQL = _with_docs("""
, b AS (
  SELECT CAST(late AS INTEGER) AS late,
         CASE WHEN min(promised_days) = max(promised_days) THEN min(promised_days) - 0.5
              ELSE CAST(min(promised_days) AS DOUBLE) END AS a,
         CASE WHEN min(promised_days) = max(promised_days) THEN max(promised_days) + 0.5
              ELSE CAST(max(promised_days) AS DOUBLE) END AS bb
  FROM docs WHERE promised_days IS NOT NULL GROUP BY 1),
w AS (SELECT late, a, (bb - a) / 20 AS w FROM b),
x0 AS (
  SELECT d.late, CAST(d.promised_days AS DOUBLE) AS x, w.a, w.w,
         CAST(least(greatest(floor((d.promised_days - w.a) / w.w), 0), 19) AS INTEGER) AS i0
  FROM (SELECT CAST(late AS INTEGER) AS late, promised_days FROM docs
        WHERE promised_days IS NOT NULL) d JOIN w USING (late)),
x1 AS (SELECT late, x, a, w, CASE WHEN x < a + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM x0),
x2 AS (SELECT late, CASE WHEN x >= a + (i1 + 1) * w AND i1 < 19 THEN i1 + 1 ELSE i1 END AS bin
       FROM x1),
c AS (SELECT late, bin, count(*) AS orders FROM x2 GROUP BY 1, 2),
grid AS (SELECT late, a, w, CAST(g.i AS INTEGER) AS bin FROM w, range(20) AS g(i))
SELECT grid.late, grid.bin, grid.a + grid.bin * grid.w AS lo, grid.a + (grid.bin + 1) * grid.w AS hi,
       COALESCE(c.orders, 0) AS orders
FROM grid LEFT JOIN c USING (late, bin)
ORDER BY grid.late, grid.bin
""")
