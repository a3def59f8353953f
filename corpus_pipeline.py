"""Turn raw documents into packed training sequences.

Five stages in order: drop documents of low quality, keep one of each group of near copies, drop
documents with benchmark passages, redact personal data, and pack what is left into sequences.
Every stage works on all that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.decontamination import find_benchmark_passages
from ordersight.llm.near_dedup import near_duplicate_groups
from ordersight.llm.packing import pack_documents
from ordersight.llm.personal_data import find_personal_data, fit_scorer, redacted
from ordersight.llm.quality_classifier import GOOD, score_quality
from ordersight.llm.tables import with_ids
from ordersight.session import checkpoint_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores as good; it learns from the labels in sf_dir."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_ids(docs, scored.where(F.col("score") < GOOD), keep=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all without copies."""
    return with_ids(docs, near_duplicate_groups(docs).where("not kept"), keep=False)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark in sf_dir."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return with_ids(docs, found.where(F.size("matches") > 0), keep=False)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind.

    A column n_chars, if there is one, is brought in line; all other columns stay as they are.
    """
    row = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))  # no column's name can clash
    found = find_personal_data(row, fit_scorer(docs)).withColumn("text", redacted(F.col("text"), F.col("spans")))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.char_length("text").cast("long")).otherwise(columns["n_chars"])
    return found.select(*(value.alias(name) for name, value in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token digest, sequence and place in it."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir and return the packed pieces.

    Each stage's result is written as Parquet to a new folder below spark.checkpoint.dir and read
    from there by the next. The folders stay, so that what a stage kept can be looked at.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
