"""Loaders: raw exports -> the six clean tables.

Each loader renames the raw headers, keeps the first row per key in file
order, and drops rows whose parent is missing from the already cleaned
parent table. Order matters: deduplicate first, then drop orphans, so a
dropped order also removes its items and reviews.

All loaders are lazy: the clean tables are Catalyst plans over the raw scans
until a caller writes them (``full_refresh_load``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.functions.numbers import nan_to_null
from ordersight.operators.dedup import keep_first
from ordersight.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, semi_join
from ordersight.schemas import CLEAN_COLUMNS, CLEAN_SOURCE, DECIMALS, RENAMES
from ordersight.sources.raw import ORDER_COLS, read_raw


def rename_select(df: DataFrame, renames: dict[str, str], columns: list[str],
                  keep_order: bool = True) -> DataFrame:
    """Rename raw headers, then keep ``columns`` in that order (plus file order)."""
    out = df.withColumnsRenamed(renames)
    extra = [c for c in ORDER_COLS if keep_order and c in out.columns]
    return out.select(*columns, *extra)


def to_decimals(df: DataFrame, decimals: dict[str, str]) -> DataFrame:
    """Cast doubles to their declared decimals, half away from zero; NaN becomes NULL.

    A value too large for its declared precision becomes NULL rather than
    failing the load; ``type_fit_violations`` reports it.
    """
    return df.withColumns({c: nan_to_null(c).try_cast(t) for c, t in decimals.items()})


def load_customers(raw: DataFrame) -> DataFrame:
    df = rename_select(raw, RENAMES["customers"], CLEAN_COLUMNS["customers"])
    return keep_first(df, ["customer_id"], ORDER_COLS).select(CLEAN_COLUMNS["customers"])


def load_sellers(raw: DataFrame) -> DataFrame:
    df = rename_select(raw, RENAMES["sellers"], CLEAN_COLUMNS["sellers"])
    return keep_first(df, ["seller_id"], ORDER_COLS).select(CLEAN_COLUMNS["sellers"])


def load_products(raw: DataFrame) -> DataFrame:
    df = rename_select(raw, RENAMES["products"], CLEAN_COLUMNS["products"])
    df = keep_first(df, ["product_id"], ORDER_COLS)
    return to_decimals(df, DECIMALS["products"]).select(CLEAN_COLUMNS["products"])


def dedup_orders(raw: DataFrame) -> DataFrame:
    """First row per order id in file order, before the customer check."""
    df = rename_select(raw, RENAMES["order_headers"], CLEAN_COLUMNS["orders"])
    return keep_first(df, ["order_id"], ORDER_COLS).select(CLEAN_COLUMNS["orders"])


def load_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    return semi_join(dedup_orders(raw), customers.select("customer_id"), "customer_id")


def load_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Every raw item line (no dedup) whose order, product and seller all exist.

    ``products`` and ``sellers`` are catalogue tables; callers pass them already
    marked for broadcast when their size allows, so the busy seller's lines never
    meet in one shuffle partition.
    """
    df = rename_select(raw, RENAMES["order_items"], CLEAN_COLUMNS["order_items"], keep_order=False)
    df = to_decimals(df, DECIMALS["order_items"])
    df = semi_join(df, products.select("product_id"), "product_id")
    df = semi_join(df, sellers.select("seller_id"), "seller_id")
    return semi_join(df, orders.select("order_id"), "order_id")


def dedup_reviews(raw: DataFrame) -> DataFrame:
    """First row per review id in file order, before the order check."""
    df = rename_select(raw, RENAMES["order_reviews"], CLEAN_COLUMNS["order_reviews"])
    return keep_first(df, ["review_id"], ORDER_COLS).select(CLEAN_COLUMNS["order_reviews"])


def load_order_reviews(raw: DataFrame, orders: DataFrame) -> DataFrame:
    return semi_join(dedup_reviews(raw), orders.select("order_id"), "order_id")


class Marketplace:
    """The raw exports of one input folder and the clean tables derived from them.

    Clean tables are lazy plans, built once per instance. Catalogue tables are
    broadcast only after their raw row count (a Parquet footer read) proves them
    small; everything keyed by order id is shuffled on order id.
    """

    def __init__(self, spark: SparkSession, raw_dir: str,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, reader=read_raw):
        self.spark = spark
        self.raw_dir = raw_dir
        self.max_broadcast_rows = max_broadcast_rows
        self.reader = reader  # (spark, raw_dir, table, with_order) -> DataFrame
        self._raw: dict[tuple[str, bool], DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}
        self._catalogue: dict[str, DataFrame] = {}

    def raw(self, table: str, with_order: bool = True) -> DataFrame:
        key = (table, with_order)
        if key not in self._raw:
            self._raw[key] = self.reader(self.spark, self.raw_dir, table, with_order)
        return self._raw[key]

    def catalogue(self, table: str) -> DataFrame:
        """Clean products or sellers, marked for broadcast when proven small."""
        if table not in self._catalogue:
            self._catalogue[table] = bounded_broadcast(
                self.clean(table), self.raw(table, with_order=False), self.max_broadcast_rows)
        return self._catalogue[table]

    def use(self, table: str, df: DataFrame) -> None:
        """Take a clean table from ``df`` from now on, for example from where it was written."""
        self._clean[table] = df
        self._catalogue.pop(table, None)

    def clean(self, table: str) -> DataFrame:
        if table in self._clean:
            return self._clean[table]
        raw = self.raw(CLEAN_SOURCE[table])
        if table == "customers":
            df = load_customers(raw)
        elif table == "sellers":
            df = load_sellers(raw)
        elif table == "products":
            df = load_products(raw)
        elif table == "orders":
            df = semi_join(self.first_orders(), self.clean("customers").select("customer_id"),
                           "customer_id")
        elif table == "order_items":
            df = load_order_items(self.raw("order_items", with_order=False), self.clean("orders"),
                                  self.catalogue("products"), self.catalogue("sellers"))
        elif table == "order_reviews":
            df = semi_join(self.first_reviews(), self.clean("orders").select("order_id"), "order_id")
        else:
            raise KeyError(table)
        self._clean[table] = df
        return df

    def first_orders(self) -> DataFrame:
        """First row per order id, before the customer check."""
        if "_first_orders" not in self._clean:
            self._clean["_first_orders"] = dedup_orders(self.raw("order_headers"))
        return self._clean["_first_orders"]

    def first_reviews(self) -> DataFrame:
        """First row per review id, before the order check."""
        if "_first_reviews" not in self._clean:
            self._clean["_first_reviews"] = dedup_reviews(self.raw("order_reviews"))
        return self._clean["_first_reviews"]

    def item_lines(self, typed: bool = True) -> DataFrame:
        """Raw item lines renamed (and typed), before any parent check."""
        df = rename_select(self.raw("order_items", with_order=False), RENAMES["order_items"],
                           CLEAN_COLUMNS["order_items"], keep_order=False)
        return to_decimals(df, DECIMALS["order_items"]) if typed else df

    def clean_raw_values(self, table: str) -> DataFrame:
        """The rows a loader keeps, with numbers as read (before decimal conversion)."""
        if table == "products":
            df = rename_select(self.raw("products"), RENAMES["products"], CLEAN_COLUMNS["products"])
            return keep_first(df, ["product_id"], ORDER_COLS).select(CLEAN_COLUMNS["products"])
        if table == "order_items":
            df = semi_join(self.item_lines(typed=False),
                           self.catalogue("products").select("product_id"), "product_id")
            df = semi_join(df, self.catalogue("sellers").select("seller_id"), "seller_id")
            return semi_join(df, self.clean("orders").select("order_id"), "order_id")
        return self.clean(table)

    def clean_tables(self) -> dict[str, DataFrame]:
        return {t: self.clean(t) for t in CLEAN_SOURCE}


# --- Reference SQL (DuckDB) of the clean tables, over the raw exports registered
# as views under their names. File order is the scan order of each view.
CLEAN_TABLES_SQL = """
WITH
raw_customers AS (SELECT *, row_number() OVER () AS _seq FROM customers),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
         customer_city AS city, customer_state AS state
  FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _seq) = 1),
raw_sellers AS (SELECT *, row_number() OVER () AS _seq FROM sellers),
clean_sellers AS (
  SELECT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city,
         seller_state AS state
  FROM raw_sellers
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _seq) = 1),
raw_products AS (SELECT *, row_number() OVER () AS _seq FROM products),
clean_products AS (
  SELECT product_id, product_category_name AS category_name,
         product_name_lenght AS name_length, product_description_lenght AS description_length,
         product_photos_qty AS photos_qty,
         TRY_CAST(CASE WHEN isnan(product_weight_g) THEN NULL ELSE product_weight_g END AS DECIMAL(10,2)) AS weight_g,
         TRY_CAST(CASE WHEN isnan(product_length_cm) THEN NULL ELSE product_length_cm END AS DECIMAL(8,2)) AS length_cm,
         TRY_CAST(CASE WHEN isnan(product_height_cm) THEN NULL ELSE product_height_cm END AS DECIMAL(8,2)) AS height_cm,
         TRY_CAST(CASE WHEN isnan(product_width_cm) THEN NULL ELSE product_width_cm END AS DECIMAL(8,2)) AS width_cm
  FROM raw_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _seq) = 1),
raw_orders AS (SELECT *, row_number() OVER () AS _seq FROM order_headers),
first_orders AS (
  SELECT order_id, customer_id, order_status,
         order_purchase_timestamp AS purchase_timestamp, order_approved_at AS approved_at,
         order_delivered_carrier_date AS carrier_delivery_timestamp,
         order_delivered_customer_date AS customer_delivery_timestamp,
         order_estimated_delivery_date AS estimated_delivery_date
  FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _seq) = 1),
clean_orders AS (
  SELECT * FROM first_orders
  WHERE customer_id IN (SELECT customer_id FROM clean_customers)),
clean_order_items AS (
  SELECT order_id, order_item_id AS item_seq, product_id, seller_id,
         shipping_limit_date AS shipping_limit,
         TRY_CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DECIMAL(10,2)) AS price,
         TRY_CAST(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS DECIMAL(10,2)) AS freight_value
  FROM order_items
  WHERE order_id IN (SELECT order_id FROM clean_orders)
    AND product_id IN (SELECT product_id FROM clean_products)
    AND seller_id IN (SELECT seller_id FROM clean_sellers)),
raw_reviews AS (SELECT *, row_number() OVER () AS _seq FROM order_reviews),
first_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title AS comment_title,
         review_comment_message AS comment_message, review_creation_date AS creation_date,
         review_answer_timestamp AS answer_timestamp
  FROM raw_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _seq) = 1),
clean_order_reviews AS (
  SELECT * FROM first_reviews WHERE order_id IN (SELECT order_id FROM clean_orders))
"""

LOAD_CUSTOMERS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_customers"
LOAD_SELLERS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_sellers"
LOAD_PRODUCTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_products"
LOAD_ORDERS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_orders"
LOAD_ORDER_ITEMS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_order_items"
LOAD_ORDER_REVIEWS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_order_reviews"

TABLE_ROW_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
  SELECT 'customers' AS table_name, count(*) AS row_count FROM clean_customers
  UNION ALL SELECT 'order_items', count(*) FROM clean_order_items
  UNION ALL SELECT 'order_reviews', count(*) FROM clean_order_reviews
  UNION ALL SELECT 'orders', count(*) FROM clean_orders
  UNION ALL SELECT 'products', count(*) FROM clean_products
  UNION ALL SELECT 'sellers', count(*) FROM clean_sellers)
ORDER BY table_name
"""

# Every raw row that the clean tables leave out, with the reason.
LOAD_REJECTS_SQL = CLEAN_TABLES_SQL.rstrip() + """,
repeats AS (
  SELECT 'customers' AS table_name, customer_id AS row_key, row_number() OVER (PARTITION BY customer_id ORDER BY _seq) AS nth FROM raw_customers
  UNION ALL SELECT 'sellers', seller_id, row_number() OVER (PARTITION BY seller_id ORDER BY _seq) FROM raw_sellers
  UNION ALL SELECT 'products', product_id, row_number() OVER (PARTITION BY product_id ORDER BY _seq) FROM raw_products
  UNION ALL SELECT 'orders', order_id, row_number() OVER (PARTITION BY order_id ORDER BY _seq) FROM raw_orders
  UNION ALL SELECT 'order_reviews', review_id, row_number() OVER (PARTITION BY review_id ORDER BY _seq) FROM raw_reviews)
SELECT table_name, row_key, 'repeated_key' AS reason, NULL AS missing_id FROM repeats WHERE nth > 1
UNION ALL
SELECT 'orders', order_id, 'unknown_customer', customer_id FROM first_orders
WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
UNION ALL
SELECT 'order_reviews', review_id, 'unknown_order', order_id FROM first_reviews
WHERE order_id NOT IN (SELECT order_id FROM clean_orders)
UNION ALL
SELECT 'order_items', order_id, reason,
       CASE reason WHEN 'unknown_order' THEN order_id WHEN 'unknown_product' THEN product_id ELSE seller_id END
FROM (SELECT order_id, product_id, seller_id,
        CASE WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'unknown_order'
             WHEN product_id NOT IN (SELECT product_id FROM clean_products) THEN 'unknown_product'
             WHEN seller_id NOT IN (SELECT seller_id FROM clean_sellers) THEN 'unknown_seller' END AS reason
      FROM order_items)
WHERE reason IS NOT NULL
"""
