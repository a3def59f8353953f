"""How the text operators take their input and cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.joins import bounded_broadcast
from ordersight.session import ensure_checkpoint_dir


#: rows and bytes that travel to Python at once; texts are long, and the session's defaults are meant for numbers
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches, so that tasks hold few texts at a time, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(docs: DataFrame, *more: str) -> DataFrame:
    """The columns an operator reads: doc_id (long), text and ``more``; rows without an id go.

    Also bounds the session's Arrow batches (``small_batches``).
    """
    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *more).where("doc_id is not null")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, so that a lost
    executor costs no earlier work and nothing upstream runs twice."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: ids that tasks may hold in memory for a filter; more are met in a shuffle join
BROADCAST_IDS = 500_000


def with_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Documents whose doc_id is in ``ids``, or with ``keep=False`` all others."""
    ids = bounded_broadcast(stored(ids.select("doc_id").distinct()), max_rows=BROADCAST_IDS)
    return docs.join(ids, "doc_id", "left_semi" if keep else "left_anti").select(docs.columns)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents that no model learns from, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
