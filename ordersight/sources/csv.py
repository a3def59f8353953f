"""Read raw exports from headed CSV files, as the source system writes them.

Columns are picked by the header of their own file (extra columns are ignored), read as text,
and cast to the export schema: unquoted blank fields become NULL and a quoted
empty field stays empty text (a list of missing-value tokens can be passed,
but ``NA`` is also a real state code, so none is the default), timestamps are parsed zone-less (malformed text fails the read under ANSI
mode), and zip codes stay text so leading zeros survive. Quoted fields may
hold doubled quotes; free-text exports (reviews) may hold line breaks and are
read with ``multiLine``, which cannot split a file, so only they use it.

File order is captured in the scan, before any shuffle: the file path, the
start of the file block a task reads, and an id that increases within a task.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.schemas import RAW_SCHEMAS
from ordersight.sources.raw import FILE_COL, ROW_COL

# Text read as missing by default: none beyond unquoted blank fields, which the CSV
# reader already reads as NULL (a quoted "" stays an empty string).
NULL_TOKENS: list[str] = []

# Text that common data-frame CSV readers treat as missing; pass it as ``null_tokens``
# to reproduce their behaviour (it turns the state code NA into NULL).
DATAFRAME_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                         "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                         "nan", "null"]

# Exports whose free text may span lines.
MULTILINE_TABLES = {"order_reviews"}


def csv_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.csv"


# Stand-in the reader gives a quoted empty field, so that it is not taken for NULL.
_EMPTY = "\u0000empty\u0000"


def _typed(c: str, t: T.DataType, null_tokens: list[str]):
    raw = F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c))
    text = F.when(~raw.isin(null_tokens), raw) if null_tokens else raw
    if isinstance(t, T.StringType):
        return text.alias(c)
    if isinstance(t, T.TimestampNTZType):
        return F.to_timestamp_ntz(text).alias(c)
    if isinstance(t, T.DoubleType):
        return text.cast("double").alias(c)
    # whole numbers may be written with a zero fraction ("63.0") by writers that
    # store integer columns with gaps as floats; any other fraction is malformed
    return F.regexp_replace(text, r"\.0+$", "").cast(t).alias(c)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of an export, those with the same header line together.

    Takes one pass over the lines, which are not parsed; only file names reach the caller.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line")))
    headers = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    files = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in r.files] for r in files.orderBy("files").collect()]


def read_csv_export(spark: SparkSession, raw_dir: str, table: str, with_order: bool = True,
                    null_tokens: list[str] | None = None,
                    multiline: bool | None = None) -> DataFrame:
    """One raw export from ``<raw_dir>/<table>.csv`` (a file or a folder of files).

    Files may order their columns differently. ``multiline`` allows line breaks in quoted text.
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    multiline = table in MULTILINE_TABLES if multiline is None else multiline
    path = csv_path(raw_dir, table)
    layouts = _files_by_header(spark, path) or [[path]]
    return reduce(DataFrame.unionByName, [_read_files(spark, files, table, with_order, tokens, multiline)
                                          for files in layouts])


def _read_files(spark: SparkSession, files: list[str], table: str, with_order: bool,
                tokens: list[str], multiline: bool) -> DataFrame:
    """Files that share one header line."""
    df = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
          .option("multiLine", multiline).option("mode", "FAILFAST")
          .option("emptyValue", _EMPTY)
          .csv(files))
    if with_order:
        df = df.select(
            "*",
            F.concat(F.col("_metadata.file_path"), F.lit("#"),
                     F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"))
            .alias(FILE_COL),
            F.monotonically_increasing_id().alias(ROW_COL))
    schema = RAW_SCHEMAS[table]
    cols = [_typed(f.name, f.dataType, tokens) for f in schema.fields]
    extra = [FILE_COL, ROW_COL] if with_order else []
    return df.select(*cols, *extra)


def ingest_csv_exports(spark: SparkSession, csv_dir: str, raw_dir: str,
                       null_tokens: list[str] | None = None) -> DataFrame:
    """Convert ``<csv_dir>/<table>.csv`` exports into ``<raw_dir>/<table>.parquet``
    folders that every job reads; returns (table, rows).

    Rows are written sorted by their CSV file order (a range-partitioned sort, so
    part files follow each other by name and rows keep their order inside each),
    which keeps "first row in file order" the same after conversion.
    """
    out = []
    for table in RAW_SCHEMAS:
        df = read_csv_export(spark, csv_dir, table, null_tokens=null_tokens)
        ordered = df.orderBy(FILE_COL, ROW_COL).drop(FILE_COL, ROW_COL)
        path = f"{raw_dir.rstrip('/')}/{table}.parquet"
        ordered.write.mode("overwrite").parquet(path)
        out.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "table string, rows long")
