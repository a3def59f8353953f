"""Register the stored clean tables in the session catalog, typed and commented.

The tables are external: the catalog points at the Parquet written by the
loaders, so defining them again (or reloading the data) never copies rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.schemas import CLEAN_COLUMNS, DECIMALS, LOAD_ORDER
from ordersight.sources.store import Store

TABLE_COMMENTS = {
    "customers": "One row per customer record; a buyer gets a new customer_id per order",
    "sellers": "One row per seller",
    "products": "Product catalogue with category and physical size",
    "orders": "One row per order: status and its five timestamps",
    "order_items": "Item lines of orders: product, seller, price and freight",
    "order_reviews": "Reviews of orders: score, title and message",
}

COLUMN_COMMENTS = {
    "customer_unique_id": "The real buyer; repeat buyers share it",
    "zip_code": "Zip code prefix as text, leading zeros kept",
    "state": "Two-letter state code",
    "category_name": "Category text as exported, not normalised",
    "weight_g": "Weight in grams",
    "order_status": "delivered, shipped, canceled, unavailable, invoiced, processing, created or approved",
    "purchase_timestamp": "Purchase time, local wall time without zone",
    "customer_delivery_timestamp": "Delivery to the customer; NULL unless delivered",
    "estimated_delivery_date": "Promised delivery date",
    "item_seq": "Line number of the item within its order",
    "price": "Item price in currency units",
    "freight_value": "Freight charged for the item",
    "review_score": "Score from 1 to 5",
}

_TYPES = {"item_seq": T.IntegerType(), "review_score": T.IntegerType(),
          "name_length": T.IntegerType(), "description_length": T.IntegerType(),
          "photos_qty": T.IntegerType()}
_TIMESTAMPS = {"purchase_timestamp", "approved_at", "carrier_delivery_timestamp",
               "customer_delivery_timestamp", "estimated_delivery_date", "shipping_limit",
               "creation_date", "answer_timestamp"}


def clean_schema(table: str) -> T.StructType:
    """Declared schema of a clean table, with column comments."""
    fields = []
    for c in CLEAN_COLUMNS[table]:
        if c in DECIMALS.get(table, {}):
            p, s = DECIMALS[table][c][len("decimal("):-1].split(",")
            t = T.DecimalType(int(p), int(s))
        elif c in _TIMESTAMPS:
            t = T.TimestampNTZType()
        else:
            t = _TYPES.get(c, T.StringType())
        meta = {"comment": COLUMN_COMMENTS[c]} if c in COLUMN_COMMENTS else {}
        fields.append(T.StructField(c, t, True, meta))
    return T.StructType(fields)


def register_clean_tables(spark: SparkSession, store: Store, prefix: str = "") -> list[str]:
    """Define (or redefine) the six clean tables over the store; returns their names.

    They show the version that is current now. An earlier table of the same name gives way; if it owns
    its data, it is kept under another name, as dropping it would delete the data.
    """
    names = []
    for table in LOAD_ORDER:
        name = f"{prefix}{table}"
        known = f"{spark.catalog.currentDatabase()}.{name}"
        if spark.catalog.tableExists(known):
            if spark.catalog.getTable(known).tableType != "EXTERNAL":
                spark.sql(f"ALTER TABLE {known} RENAME TO {known}_replaced_{uuid.uuid4().hex[:8]}")
            else:
                spark.sql(f"DROP TABLE {known}")  # external: the data stays
        spark.catalog.createTable(name, path=f"{store.current(f'loaded/{table}')}/rejected=false", source="parquet",
                                  schema=clean_schema(table), description=TABLE_COMMENTS[table])
        names.append(name)
    return names


def list_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """A row for each column of the named tables: its place and type, with the table's comment and rows."""
    rows = []
    for name in names:
        table, comment = spark.table(name), spark.catalog.getTable(name).description
        n = table.count()
        rows += [(name, i, f.name, f.dataType.simpleString(), comment, n) for i, f in enumerate(table.schema, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "data_type string, table_comment string, row_count long")


def literal_rows(spark: SparkSession, table: str, rows: list[tuple]):
    """Literal rows of a clean table, given by position; timestamp and decimal
    columns may be given as text and are coerced to the declared types."""
    schema = clean_schema(table)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    text_rows = [tuple(None if v is None else str(v) for v in r) for r in rows]
    df = spark.createDataFrame(text_rows, as_text)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append((F.to_timestamp_ntz(c) if isinstance(f.dataType, T.TimestampNTZType)
                     else c.cast(f.dataType)).alias(f.name))
    return df.select(cols)


def insert_rows(spark: SparkSession, table_name: str, table: str, rows: list[tuple]) -> int:
    """Append literal rows to a registered clean table; returns rows appended."""
    df = literal_rows(spark, table, rows)
    df.write.insertInto(table_name)
    return len(rows)
