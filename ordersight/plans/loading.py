"""Load raw exports into the clean tables, and keep every row that loading leaves out.

One pass over an export decides for each row whether it belongs to the clean table or why it
doesn't, notes the declared constraints that it breaks, and writes both kinds of rows side by side.
No row gets lost: raw rows are clean rows plus rejected rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.numbers import nan_to_null
from ordersight.plans.loaders import Marketplace
from ordersight.plans.quality import RANGE_RULES
from ordersight.schemas import (
    CLEAN_COLUMNS,
    CLEAN_SOURCE,
    DECIMAL_LIMITS,
    DECIMALS,
    LOAD_ORDER,
    NOT_NULL,
    PRIMARY_KEYS,
    RAW_SCHEMAS,
    RENAMES,
    TEXT_LIMITS,
)
from ordersight.sources.catalog import clean_schema
from ordersight.sources.raw import FILE_COL, ROW_COL
from ordersight.sources.store import Store

#: parents a row must have, in the order they are tried: reason for rejection, column, clean table
PARENTS = {
    "orders": [("unknown_customer", "customer_id", "customers")],
    "order_items": [("unknown_order", "order_id", "orders"), ("unknown_product", "product_id", "products"),
                    ("unknown_seller", "seller_id", "sellers")],
    "order_reviews": [("unknown_order", "order_id", "orders")],
}
#: tables that keep the first row of each key; item lines may repeat
FIRST_ROW_ONLY = {"customers", "sellers", "products", "orders", "order_reviews"}


def _mark_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Add _again: whether an earlier row in file order has the same key.

    Only keys that repeat are joined back, with the place of their first row, so rows of other
    keys needn't be sorted, and a key that repeats very often fills no task.
    """
    place = F.struct(FILE_COL, ROW_COL)
    repeated = (rows.groupBy(F.col(key).alias("_key")).agg(F.min(place).alias("_first"), F.count("*").alias("_rows"))
                .where("_rows > 1").drop("_rows"))
    return rows.join(repeated, F.col(key).eqNullSafe(F.col("_key")) & F.col("_first").isNotNull(), "left").withColumn(
        "_again", F.col("_first").isNotNull() & (place != F.col("_first")))


def route_rows(m: Marketplace, table: str) -> DataFrame:
    """Every raw row of an export: its values by clean name, as read, then reason and missing_id.

    reason is null for rows of the clean table. Otherwise it is repeated_key or the first parent
    that is missing from the clean tables of ``m``, and missing_id the id that was looked for.
    """
    rows = m.raw(CLEAN_SOURCE[table])
    fault = lambda when, reason, missing: F.when(when, F.struct(F.lit(reason).alias("reason"), missing.cast("string").alias("missing_id")))
    faults = []
    if table in FIRST_ROW_ONLY:
        rows = _mark_repeats(rows, PRIMARY_KEYS[table][0])
        faults.append(fault(F.col("_again"), "repeated_key", F.lit(None)))
    for reason, column, parent in PARENTS.get(table, []):
        keys = m.catalogue(parent) if parent in ("products", "sellers") else m.clean(parent)
        rows = rows.join(keys.select(F.col(column).alias(f"_{parent}")), F.col(column) == F.col(f"_{parent}"), "left")
        faults.append(fault(F.col(f"_{parent}").isNull(), reason, F.col(column)))
    return (rows.withColumn("_fault", F.coalesce(*faults)).withColumnsRenamed(RENAMES[CLEAN_SOURCE[table]])
            .select(*CLEAN_COLUMNS[table], "_fault.reason", "_fault.missing_id"))


def _checks(table: str) -> dict[str, Column]:
    """Constraints that a single row can break, as check|subject with true for a violation."""
    found = {f"not_null|{c}": F.col(c).isNull() for t, c in NOT_NULL if t == table}
    found |= {f"range|{rule}": ~holds(F.col(c)) for t, rule, c, holds in RANGE_RULES if t == table}
    found |= {f"type_fit|{c}": F.length(c) > n for c, n in TEXT_LIMITS.get(table, {}).items()}
    found |= {f"type_fit|{c}": ~F.isnan(c) & (F.abs(F.col(c)) >= bound) for c, bound in DECIMAL_LIMITS.get(table, {}).items()}
    return {name: F.coalesce(bad, F.lit(False)) for name, bad in found.items()}


def stage_table(m: Marketplace, store: Store, table: str) -> str:
    """Write an export's rows, clean and rejected ones apart, to a new version that isn't published yet.

    Each row is written with the names of the constraints it breaks (``violations``), nearly always
    none, so that counting them later reads next to nothing. Returns the folder.
    """
    rows, checks = route_rows(m, table), _checks(table)
    clean = F.col("reason").isNull()
    raw = F.struct(*(F.col(RENAMES[CLEAN_SOURCE[table]].get(c, c)).alias(c) for c in RAW_SCHEMAS[CLEAN_SOURCE[table]].names))
    broken = F.when(reduce(Column.__or__, checks.values()), F.array_compact(F.array(*(F.when(bad, name) for name, bad in checks.items()))))
    typed = {c: nan_to_null(c).try_cast(t) for c, t in DECIMALS.get(table, {}).items()}
    rows = rows.withColumns({"raw": F.when(~clean, raw), "violations": broken, "rejected": ~clean}).withColumns(typed)
    return store.stage(rows, f"loaded/{table}", ["rejected"])


def count_violations(store: Store, table: str, folder: str | None = None) -> list[tuple[str, str, str, int]]:
    """(check, table_name, subject, violations) among the clean rows of a loaded table, zeros included."""
    rows = read_loaded(store, table, folder).where("not rejected")
    found = dict(rows.select(F.explode("violations").alias("name")).groupBy("name").count().collect())
    keys = PRIMARY_KEYS[table]
    if table in FIRST_ROW_ONLY:  # one row of each key is left
        bad_keys = found.get(f"not_null|{keys[0]}", 0)
    else:
        no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
        bad_keys = rows.groupBy(*keys).count().where((F.col("count") > 1) | no_key).count()
    return [("primary_key", table, "key", bad_keys), *((check, table, subject, found.get(f"{check}|{subject}", 0))
                                                       for check, subject in (name.split("|") for name in _checks(table)))]


def read_loaded(store: Store, table: str, folder: str | None = None) -> DataFrame:
    """All loaded rows of a table, clean and rejected, as written."""
    raw = RAW_SCHEMAS[CLEAN_SOURCE[table]]
    more = [T.StructField("reason", T.StringType()), T.StructField("missing_id", T.StringType()), T.StructField("raw", raw),
            T.StructField("violations", T.ArrayType(T.StringType())), T.StructField("rejected", T.BooleanType())]
    plain = [T.StructField(f.name, f.dataType) for f in clean_schema(table)]
    return store.spark.read.schema(T.StructType([*plain, *more])).parquet(folder or store.current(f"loaded/{table}"))


def read_clean(store: Store, table: str, folder: str | None = None) -> DataFrame:
    """A stored clean table."""
    return read_loaded(store, table, folder).where("not rejected").select(CLEAN_COLUMNS[table])


def load_tables(m: Marketplace, store: Store, tables: list[str], strict: bool = False) -> DataFrame:
    """Load the named tables, parents first, and publish them once all are written.

    Each export is read and cleaned once; children look up their parents in what was just written.
    The violations found are stored too. With ``strict`` any violation raises an error and nothing
    is published. Returns table_name and row_count of the clean tables.
    """
    def load(table: str) -> tuple[str, list, int]:
        folder = stage_table(m, store, table)
        written = read_clean(store, table, folder)
        m.use(table, written)
        return folder, count_violations(store, table, folder), written.count()

    folders, found, counts, left = [], [], [], list(tables)
    with ThreadPoolExecutor(max_workers=len(LOAD_ORDER)) as pool:
        while left:  # tables that don't wait for each other share the cluster
            ready = [t for t in left if not {parent for *_, parent in PARENTS.get(t, [])} & set(left)]
            for table, (folder, violations, rows) in zip(ready, pool.map(load, ready), strict=True):
                folders.append(folder)
                found += violations
                counts.append((table, rows))
            left = [t for t in left if t not in ready]
    report = m.spark.createDataFrame(found, "check string, table_name string, subject string, violations long").coalesce(1)
    store.replace(report, "loaded/_validation")
    bad = [v for v in found if v[3]]
    if strict and bad:
        raise ValueError(f"validation failed; nothing was published: {bad}")
    for folder in folders:
        store.publish(folder)
    return m.spark.createDataFrame(sorted(counts), "table_name string, row_count long")


def rejected_rows(store: Store, table: str) -> DataFrame:
    """Rejected rows of a loaded table with all their raw columns, reason and missing_id."""
    return read_loaded(store, table).where("rejected").select("raw.*", "reason", "missing_id")


def list_rejects(store: Store) -> DataFrame:
    """table_name, row_key, reason and missing_id of every rejected row of the six tables."""
    return reduce(DataFrame.unionByName, [
        rejected_rows(store, table).select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table][0]).alias("row_key"), "reason", "missing_id")
        for table in LOAD_ORDER])
