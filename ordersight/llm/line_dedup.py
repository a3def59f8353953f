"""Drop lines that many documents share, such as menus, licence texts and cookie notices.

Lines are told apart by a 128-bit hash of their normalised text. The documents of each line are
counted, and a line found in too many of them stays only in the last one that has it. Only hashes
and the places of dropped lines are joined; each text travels once, when it is put together again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents, stored
from ordersight.operators.joins import bounded_broadcast

#: white space that doesn't count at either end of a line
BLANK = " \t\n\x0b\x0c\r"
#: repeated lines that tasks may hold in memory; more are met in a shuffle join
BROADCAST_LINES = 500_000
LINE = ["hash", "more_hash"]


def bare(line: Column) -> Column:
    """A line without white space at its ends."""
    return F.btrim(line, F.lit(BLANK))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_places(texts: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, copy, the place of each line from 0, and the hash of its normalised text; shorter lines are left out."""
    lines = texts.select("doc_id", "copy", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    key = lower_ascii(bare(F.col("line")))
    return (lines.where(F.char_length(bare(F.col("line"))) >= min_chars)
            .select("doc_id", "copy", "place", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("more_hash")))


def repeated_lines(places: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of lines in at least ``min_documents`` documents, with the largest doc_id that has them."""
    once = places.select("doc_id", *LINE).distinct()
    return (once.groupBy(*LINE).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
            .where(F.col("docs") >= min_documents).select(*LINE, "last"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Every document without the lines that others share.

    Lines are compared without white space at their ends and with A-Z in lower case; those of at least ``min_chars`` characters in at least
    ``min_documents`` documents go, except from the document with the largest id that has them,
    where all their copies stay. A null or empty text is one empty line. Rows without an id are
    dropped; rows that share an id count as one document, and each gets a result of its own.

    Returns doc_id, text (what is left), n_lines (before dropping) and n_dropped.
    """
    texts = documents(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    places = stored(line_places(texts, min_chars))
    repeated = bounded_broadcast(stored(repeated_lines(places, min_documents)), max_rows=BROADCAST_LINES)
    dropped = (places.join(repeated, LINE).where(F.col("doc_id") != F.col("last"))
               .groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set("place")).alias("gone")))
    split = texts.join(dropped, ["doc_id", "copy"], "left").withColumn("lines", F.split("text", "\n"))
    # the lines up to each dropped one, and those after the last
    ends = F.concat("gone", F.array(F.size("lines")))
    before = lambda i: F.when(i > 0, F.get("gone", i - 1)).otherwise(-1)
    left = F.flatten(F.transform(ends, lambda end, i: F.slice("lines", before(i) + 2, end - before(i) - 1)))
    return split.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and after for all documents, with a digest of the text that is left."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
