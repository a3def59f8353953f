"""Profiles of the delivered item-by-review rows, before one row per order is kept.

Every profile reads ``delivered_extract`` (one row per delivered order x item
line x review) and aggregates it in one pass with partial aggregation.
Quantiles are exact: rows are first reduced to a histogram of distinct day
values, and the interpolation runs over that small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.dates import elapsed_days, late_flag
from ordersight.functions.numbers import safe_percent
from ordersight.functions.text import normalize_category
from ordersight.operators.ranking import top_k
from ordersight.operators.stats import weighted_quantiles
from ordersight.plans.documents import NO_PAYMENT_TYPE
from ordersight.plans.extract import payment_rollup


def with_payment_type(extract: DataFrame, payments: DataFrame,
                      missing: str = NO_PAYMENT_TYPE) -> DataFrame:
    """Each extract row with its order's payment type, as in the documents."""
    types = payment_rollup(payments).select("order_id", "payment_type")
    return (extract.join(types, "order_id", "left")
            .withColumn("payment_type", F.coalesce("payment_type", F.lit(missing))))


def payment_type_frequencies(extract: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows per payment type, most frequent first."""
    rows = with_payment_type(extract.select("order_id"), payments)
    return (rows.groupBy("payment_type").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("payment_type").asc()))


def top_categories(extract: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent normalized categories over the rows."""
    counts = (extract.select(normalize_category("category_name").alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("rows")))
    return top_k(counts, [F.col("rows").desc(), F.col("category").asc()], n)


def category_distinct_counts(extract: DataFrame) -> DataFrame:
    """Distinct raw (non-null) and normalized categories."""
    row = extract.agg(
        F.count_distinct("category_name").alias("raw"),
        F.count_distinct(normalize_category("category_name")).alias("normalized"))
    return row.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("categories")),
        F.struct(F.lit("normalized").alias("stage"), F.col("normalized").alias("categories")),
    )).alias("s")).select("s.stage", "s.categories")


def _day_measures(extract: DataFrame) -> DataFrame:
    """(measure, value) rows: unclipped actual and promised days of each extract row."""
    days = extract.select(
        elapsed_days("purchase_timestamp", "customer_delivery_timestamp").alias("actual_days"),
        elapsed_days("purchase_timestamp", "estimated_delivery_date").alias("promised_days"))
    return days.select(F.explode(F.array(
        F.struct(F.lit("actual_days").alias("measure"), F.col("actual_days").alias("value")),
        F.struct(F.lit("promised_days").alias("measure"), F.col("promised_days").alias("value")),
    )).alias("m")).select("m.measure", "m.value")


def describe_delivery_days(extract: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max, per measure."""
    hist = (_day_measures(extract).filter(F.col("value").isNotNull())
            .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")))
    moments = hist.groupBy("measure").agg(
        F.sum("n").alias("count"),
        F.sum(F.col("n") * F.col("value")).cast("decimal(38,0)").alias("s1"),
        F.sum(F.col("n") * F.col("value") * F.col("value")).cast("decimal(38,0)").alias("s2"),
        F.min("value").cast("double").alias("min"), F.max("value").cast("double").alias("max"))
    # sample variance from exact integer moments: (n*s2 - s1^2) / (n(n-1))
    n = F.col("count").cast("decimal(38,0)")
    spread = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    var = F.when(F.col("count") >= 2,
                 spread / (F.col("count").cast("double") * (F.col("count") - 1)))
    stats = moments.select(
        "measure", "count", (F.col("s1").cast("double") / F.col("count")).alias("mean"),
        F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"), "min", "max")
    q = weighted_quantiles(hist, ["measure"], "value", "n", [0.25, 0.5, 0.75])
    measures = extract.sparkSession.createDataFrame(
        [("actual_days",), ("promised_days",)], "measure string")
    out = (measures.join(stats, "measure", "left").join(q, "measure", "left")
           .select("measure", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                   "stddev", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                   F.col("q2").alias("p75"), "max"))
    return out.orderBy("measure")


def null_profile(extract: DataFrame) -> DataFrame:
    """NULL count of every extract column (NaN counts as NULL) and the row count."""
    def is_missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    fields = extract.schema.fields
    row = extract.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(is_missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(fields)]))
    return row.select(stacked.alias("c"), "_rows").select(
        "c.column_name", "c.null_count", F.col("_rows").alias("rows"))


def late_rate_item_grain(extract: DataFrame) -> DataFrame:
    """Rows, late rows and the unrounded late percentage."""
    late = late_flag("customer_delivery_timestamp", "estimated_delivery_date")
    agg = extract.agg(F.count(F.lit(1)).alias("total"), F.count_if(late).alias("late"))
    return agg.select("total", "late", safe_percent("late", "total").alias("late_pct"))


# --- Reference SQL (DuckDB), over the raw exports registered as views.
def _with_ext(select: str) -> str:
    from ordersight.plans.extract import DELIVERED_EXTRACT_CTE_SQL
    return DELIVERED_EXTRACT_CTE_SQL + select


def _norm(c: str) -> str:
    from ordersight.plans.extract import NORMALIZE_CATEGORY_SQL
    return NORMALIZE_CATEGORY_SQL.format(c=c)


_DAYS = ("CAST(floor((epoch_us({end}) - epoch_us(purchase_timestamp)) / 86400000000.0) AS INTEGER)")

PAYMENT_TYPE_FREQUENCIES_SQL = _with_ext("""
SELECT COALESCE(pay.payment_type, 'unknown') AS payment_type, count(*) AS rows
FROM ext LEFT JOIN pay ON pay.order_id = ext.order_id
GROUP BY 1 ORDER BY rows DESC, payment_type ASC
""")

TOP_CATEGORIES_SQL = _with_ext(f"""
SELECT {_norm("category_name")} AS category, count(*) AS rows
FROM ext GROUP BY 1 ORDER BY rows DESC, category ASC LIMIT 5
""")

CATEGORY_DISTINCT_COUNTS_SQL = _with_ext(f"""
SELECT 'raw' AS stage, count(DISTINCT category_name) AS categories FROM ext
UNION ALL
SELECT 'normalized', count(DISTINCT {_norm("category_name")}) FROM ext
""")

DESCRIBE_DELIVERY_DAYS_SQL = _with_ext(f"""
, m AS (
  SELECT 'actual_days' AS measure, {_DAYS.format(end="customer_delivery_timestamp")} AS v FROM ext
  UNION ALL
  SELECT 'promised_days', {_DAYS.format(end="estimated_delivery_date")} FROM ext)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       CAST(min(v) AS DOUBLE) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, CAST(max(v) AS DOUBLE) AS max
FROM m GROUP BY measure ORDER BY measure
""")

LATE_RATE_ITEM_GRAIN_SQL = _with_ext("""
SELECT count(*) AS total,
       count(*) FILTER (WHERE customer_delivery_timestamp > estimated_delivery_date) AS late,
       100.0 * count(*) FILTER (WHERE customer_delivery_timestamp > estimated_delivery_date)
         / NULLIF(count(*), 0) AS late_pct
FROM ext
""")


def _null_profile_sql() -> str:
    from ordersight.plans.extract import EXTRACT_COLUMNS
    parts = [f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS rows FROM ext"
             for c in EXTRACT_COLUMNS]
    return _with_ext("\nUNION ALL\n".join(parts))


NULL_PROFILE_SQL = _null_profile_sql()


def column_fill(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: how many values it has and, for text, their total length."""
    parts = []
    for name, df in tables.items():
        columns = []
        for f in df.schema:
            text = f.dataType == T.StringType()
            length = F.coalesce(F.sum(F.char_length(f.name)), F.lit(0)) if text else F.lit(None)
            columns.append(F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("filled"),
                                    length.cast("long").alias("characters")))
        parts.append(df.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
