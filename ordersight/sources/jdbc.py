"""Transfer to and from an external relational database over JDBC.

Needs a reachable database and its driver on the classpath; nothing in this
package starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.plans.extract import delivered_extract
from ordersight.plans.loaders import Marketplace
from ordersight.schemas import LOAD_ORDER

BATCH_ROWS = 5000


def append_tables(tables: dict[str, DataFrame], url: str, properties: dict,
                  batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Append each clean table to its database table in batches; returns (table, rows)."""
    out = []
    for name in LOAD_ORDER:
        df = tables[name]
        df.write.mode("append").option("batchsize", batch_rows).jdbc(url, name, properties=properties)
        out.append((name, df.count()))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(out, "table_name string, rows long")


def clean_tables_to_jdbc(spark: SparkSession, raw_dir: str, url: str, properties: dict) -> DataFrame:
    return append_tables(Marketplace(spark, raw_dir).clean_tables(), url, properties)


def query_in_database(spark: SparkSession, url: str, sql: str, properties: dict,
                      partition_column: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Run ``sql`` inside the database and read its rows back in ``partitions`` parallel ranges."""
    return spark.read.jdbc(url, f"({sql}) q", column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)


def delivered_extract_local(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same extract computed by Spark, to compare with the database's answer."""
    return delivered_extract(Marketplace(spark, raw_dir))
