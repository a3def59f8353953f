"""Session settings the library relies on, and where it keeps what it writes."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs rely on: AQE re-plans joins and coalesces shuffle partitions from
# runtime sizes, and splits skewed join partitions. Tasks that write clean and rejected
# rows keep both files open instead of sorting their rows first. The session time zone is left alone:
# every date rule works on zone-less values and gives the same answer in any zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Everything the library materialises (clean tables, documents, model outputs,
    stream state) lives below it, so a lost executor never loses written work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def store_root(spark: SparkSession, raw_dir: str) -> str:
    """A folder under the checkpoint root owned by one raw input folder."""
    name = raw_dir.rstrip("/") if "://" in raw_dir else os.path.abspath(raw_dir)
    key = hashlib.sha1(name.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ordersight/{key}"
