"""Keep the first row per key under an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys``: the first under ``order``.

    A ranking window with a ``= 1`` filter; Spark plans it as a per-partition
    group limit before the shuffle, so each map task sends at most one row per
    key and a key repeated many times costs no more than one that is not.
    Never ``dropDuplicates``, whose survivor is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).filter(
        F.col("_first_rank") == 1).drop("_first_rank")
