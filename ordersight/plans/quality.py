"""Data-quality checks: each declared constraint becomes a query of its violations.

Checks run over the rows about to be loaded (the loaders' outputs), except the
foreign-key check, which reads the raw exports as they arrived. Every check is
one aggregate per table, so the whole scorecard is a union of small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.joins import semi_join
from ordersight.plans.loaders import Marketplace
from ordersight.schemas import (
    CLEAN_SOURCE,
    DECIMAL_LIMITS,
    FOREIGN_KEYS,
    LOAD_ORDER,
    NOT_NULL,
    PRIMARY_KEYS,
    TEXT_LIMITS,
)

# Value ranges: (table, rule, column, predicate that must hold; NULL passes).
RANGE_RULES = [
    ("order_items", "price_non_negative", "price", lambda c: c >= 0),
    ("order_items", "freight_non_negative", "freight_value", lambda c: c >= 0),
    ("order_reviews", "score_1_to_5", "review_score", lambda c: c.between(1, 5)),
]

# Clean name of each raw export.
CLEAN_NAME = {raw: clean for clean, raw in CLEAN_SOURCE.items()}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(row: DataFrame, entries: list[tuple[dict, Column]]) -> DataFrame:
    """Turn one aggregate row into one output row per entry."""
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], value.alias("_v"))
               for labels, value in entries]
    return row.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences) of keys that repeat or have a NULL part."""
    parts = []
    for table in LOAD_ORDER:
        keys = PRIMARY_KEYS[table]
        key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        counts = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(counts.filter((F.col("occurrences") > 1) | any_null).select(
            F.lit(table).alias("table_name"), key_value.alias("key_value"), "occurrences"))
    return _union(parts)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every declared NOT NULL column."""
    parts = []
    for table in LOAD_ORDER:
        cols = [c for t, c in NOT_NULL if t == table]
        row = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_stack(row, [({"table_name": table, "column_name": c}, F.col(c)) for c in cols])
                     .withColumnRenamed("_v", "null_count"))
    return _union(parts)


def range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for price, freight and review score."""
    parts = []
    for table, rule, col, pred in RANGE_RULES:
        c = F.col(col)
        row = tables[table].agg(F.count_if(c.isNotNull() & ~pred(c)).alias("v"))
        parts.append(row.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                F.col("v").alias("violations")))
    return _union(parts)


def foreign_key_violations(m: Marketplace) -> DataFrame:
    """(child, parent, violations): raw child rows whose non-null key has no parent row."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        keys = m.raw(parent, with_order=False).select(F.col(pcol).alias(ccol))
        rows = m.raw(child, with_order=False).select(ccol).filter(F.col(ccol).isNotNull())
        missing = semi_join(rows, keys, ccol, anti=True)
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            "violations"))
    return _union(parts)


def type_fit_violations(raw_value_tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): text longer than declared, or numbers
    too large for their declared decimal. NULL and NaN pass."""
    parts = []
    for table in LOAD_ORDER:
        entries = []
        for col, n in TEXT_LIMITS.get(table, {}).items():
            entries.append((col, F.count_if(F.length(col) > n)))
        for col, bound in DECIMAL_LIMITS.get(table, {}).items():
            c = F.col(col)
            entries.append((col, F.count_if(~F.isnan(c) & (F.abs(c) >= bound))))
        row = raw_value_tables[table].agg(*[v.alias(c) for c, v in entries])
        parts.append(_stack(row, [({"table_name": table, "column_name": c}, F.col(c))
                                  for c, _ in entries]).withColumnRenamed("_v", "violations"))
    return _union(parts)


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return semi_join(orders.select("order_id", "customer_id"), customers.select("customer_id"),
                     "customer_id", anti=True).select("order_id")


def orphan_items(items: DataFrame, products: DataFrame) -> DataFrame:
    return semi_join(items.select("order_id", "item_seq", "product_id"),
                     products.select("product_id"), "product_id", anti=True).select(
        "order_id", "item_seq")


def data_quality_scorecard(m: Marketplace, strict: bool = False) -> DataFrame:
    """(check, table_name, subject, violations) over every check, in one result.

    With ``strict``, any non-zero count raises before anything is loaded.
    """
    tables = m.clean_tables()
    pk = (primary_key_violations(tables).groupBy("table_name")
          .agg(F.count(F.lit(1)).alias("n")))
    pk_rows = _union([
        tables[t].sparkSession.createDataFrame([(t,)], "table_name string") for t in LOAD_ORDER
    ]).join(pk, "table_name", "left").select(
        F.lit("primary_key").alias("check"), "table_name", F.lit("key").alias("subject"),
        F.coalesce("n", F.lit(0)).cast("long").alias("violations"))
    nn = not_null_violations(tables).select(
        F.lit("not_null").alias("check"), "table_name", F.col("column_name").alias("subject"),
        F.col("null_count").alias("violations"))
    rng = range_violations(tables).select(
        F.lit("range").alias("check"), "table_name", F.col("rule").alias("subject"), "violations")
    fk = foreign_key_violations(m).select(
        F.lit("foreign_key").alias("check"),
        F.element_at(F.split("child", r"\."), 1).alias("_raw"),
        F.element_at(F.split("child", r"\."), 2).alias("subject"), "violations")
    mapping = F.create_map(*[x for raw, clean in CLEAN_NAME.items() for x in (F.lit(raw), F.lit(clean))])
    fk = fk.select("check", mapping[F.col("_raw")].alias("table_name"), "subject", "violations")
    tf = type_fit_violations({t: m.clean_raw_values(t) for t in LOAD_ORDER}).select(
        F.lit("type_fit").alias("check"), "table_name", F.col("column_name").alias("subject"),
        "violations")
    card = _union([pk_rows, nn, rng, fk, tf])
    if strict:
        bad = card.filter(F.col("violations") > 0).limit(1).collect()
        if bad:
            raise ValueError(f"data-quality violations found, e.g. {bad[0].asDict()}")
    return card


def readiness_gates(orders: DataFrame, documents: DataFrame, min_orders: int = 1000,
                    min_delivered: int = 500, min_model_rows: int = 50) -> DataFrame:
    """(gate, observed, minimum, passed) for the three size gates."""
    o = orders.agg(F.count(F.lit(1)).alias("orders"),
                   F.count("customer_delivery_timestamp").alias("delivered")).first()
    n_docs = documents.count()
    rows = [("orders", o["orders"], min_orders), ("orders_with_delivery", o["delivered"], min_delivered),
            ("model_rows", n_docs, min_model_rows)]
    spark = orders.sparkSession
    return spark.createDataFrame([(g, int(v), int(mn), int(v) >= int(mn)) for g, v, mn in rows],
                                 "gate string, observed long, minimum long, passed boolean")


# --- Reference SQL (DuckDB), over the raw exports registered as views.
def _clean(select: str) -> str:
    from ordersight.plans.loaders import CLEAN_TABLES_SQL
    return CLEAN_TABLES_SQL + select


def _pk_sql() -> str:
    parts = []
    for table in LOAD_ORDER:
        keys = PRIMARY_KEYS[table]
        kv = " || '|' || ".join(f"COALESCE(CAST({k} AS VARCHAR), '')" for k in keys)
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(f"SELECT '{table}' AS table_name, {kv} AS key_value, count(*) AS occurrences "
                     f"FROM clean_{table} GROUP BY {', '.join(keys)} "
                     f"HAVING count(*) > 1 OR bool_or({any_null})")
    return _clean("\nUNION ALL\n".join(parts))


PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql()

NOT_NULL_VIOLATIONS_SQL = _clean("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count "
    f"FROM clean_{t}" for t, c in NOT_NULL))

RANGE_VIOLATIONS_SQL = _clean("""
SELECT 'order_items' AS table_name, 'price_non_negative' AS rule,
       count(*) FILTER (WHERE price < 0) AS violations FROM clean_order_items
UNION ALL SELECT 'order_items', 'freight_non_negative',
       count(*) FILTER (WHERE freight_value < 0) FROM clean_order_items
UNION ALL SELECT 'order_reviews', 'score_1_to_5',
       count(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM clean_order_reviews
""")

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, count(*) AS violations "
    f"FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} "
    f"WHERE {pcol} IS NOT NULL)"
    for child, ccol, parent, pcol in FOREIGN_KEYS)

# Raw-valued rows of products and items, as the loaders keep them.
_RAW_VALUE_SQL = """,
raw_value_products AS (
  SELECT product_id, product_category_name AS category_name,
         product_weight_g AS weight_g, product_length_cm AS length_cm,
         product_height_cm AS height_cm, product_width_cm AS width_cm
  FROM raw_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _seq) = 1),
raw_value_order_items AS (
  SELECT order_id, product_id, seller_id, price, freight_value FROM order_items
  WHERE order_id IN (SELECT order_id FROM clean_orders)
    AND product_id IN (SELECT product_id FROM clean_products)
    AND seller_id IN (SELECT seller_id FROM clean_sellers))
"""


def _type_fit_sql() -> str:
    parts = []
    for table in LOAD_ORDER:
        src = f"raw_value_{table}" if table in ("products", "order_items") else f"clean_{table}"
        for col, n in TEXT_LIMITS.get(table, {}).items():
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                         f"count(*) FILTER (WHERE length({col}) > {n}) AS violations FROM {src}")
        for col, bound in DECIMAL_LIMITS.get(table, {}).items():
            parts.append(f"SELECT '{table}', '{col}', count(*) FILTER (WHERE NOT isnan({col}) "
                         f"AND abs({col}) >= {bound:.0f}) FROM {src}")
    return _clean(_RAW_VALUE_SQL + "\nUNION ALL\n".join(parts))


TYPE_FIT_VIOLATIONS_SQL = _type_fit_sql()

ORPHAN_ORDERS_SQL = _clean("""
SELECT order_id FROM clean_orders WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
""")

ORPHAN_ITEMS_SQL = _clean("""
SELECT order_id, item_seq FROM clean_order_items
WHERE product_id NOT IN (SELECT product_id FROM clean_products)
""")


def _scorecard_sql() -> str:
    pk = "\nUNION ALL\n".join(
        f"SELECT 'primary_key' AS \"check\", '{t}' AS table_name, 'key' AS subject, "
        f"(SELECT count(*) FROM pkv WHERE pkv.table_name = '{t}') AS violations" for t in LOAD_ORDER)
    body = PRIMARY_KEY_VIOLATIONS_SQL[len(_clean("")):]
    nn = "\nUNION ALL\n".join(
        f"SELECT 'not_null', '{t}', '{c}', count(*) - count({c}) FROM clean_{t}" for t, c in NOT_NULL)
    rng = RANGE_VIOLATIONS_SQL[len(_clean("")):]
    clean_name = {raw: clean for clean, raw in CLEAN_SOURCE.items()}
    fk = "\nUNION ALL\n".join(
        f"SELECT 'foreign_key', '{clean_name[child]}', '{ccol}', count(*) FROM {child} "
        f"WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
        for child, ccol, parent, pcol in FOREIGN_KEYS)
    tf = TYPE_FIT_VIOLATIONS_SQL[len(_clean(_RAW_VALUE_SQL)):]
    return (_clean(_RAW_VALUE_SQL) + f", pkv AS ({body}), rngv AS ({rng}), tfv AS ({tf})\n"
            + pk + "\nUNION ALL\n" + nn
            + "\nUNION ALL\nSELECT 'range', table_name, rule, violations FROM rngv\nUNION ALL\n"
            + fk + "\nUNION ALL\nSELECT 'type_fit', table_name, column_name, violations FROM tfv")


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()
