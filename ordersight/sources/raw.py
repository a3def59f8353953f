"""Read the raw exports with explicit schemas and their file order.

The loaders keep "the first row per key in file order". File order is made
explicit here as two columns taken from Parquet's own metadata: the file path
(files are taken by name) and the row's index inside its file. Both survive
any split of the scan or any later shuffle, so the first row is the same
however the cluster partitions the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.schemas import RAW_SCHEMAS

FILE_COL = "_src_file"
ROW_COL = "_src_row"
ORDER_COLS = [FILE_COL, ROW_COL]


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str, with_order: bool = True) -> DataFrame:
    """Read one raw export with its explicit schema, plus file-order columns."""
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(raw_dir, table))
    if not with_order:
        return df
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def read_all_raw(spark: SparkSession, raw_dir: str, with_order: bool = True) -> dict[str, DataFrame]:
    return {t: read_raw(spark, raw_dir, t, with_order) for t in RAW_SCHEMAS}
