"""Running sums over a long ordered table without a single-task window.

A window ordered over a whole table runs in one task. Instead the rows are
cut into ranges of the order key: each range is summed (a small table of one
row per range), the ranges' starting offsets come from a window over that
small table, and the running sum inside each range is a window partitioned by
range, so the work spreads over as many tasks as there are ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, range_key: Column, order: Sequence[Column],
                 values: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Add ``<v>_cum`` (inclusive running sum of each ``values`` column under
    ``order``) to every row. ``range_key`` must be monotone in ``order``
    (rows of a lower range come first) and have few distinct values; it is
    added as column ``_range``. Sums start anew for each of the ``keys``, which must be few."""
    df = df.withColumn("_range", range_key)
    totals = df.groupBy(*keys, "_range").agg(*[F.sum(v).alias(f"_{v}_tot") for v in values])
    w_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[
        F.coalesce(F.sum(f"_{v}_tot").over(w_ranges), F.lit(0)).alias(f"_{v}_off")
        for v in values])
    w_in = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(F.broadcast(offsets), [*keys, "_range"])
    return out.withColumns({
        f"{v}_cum": F.col(f"_{v}_off") + F.sum(v).over(w_in) for v in values
    }).drop(*[f"_{v}_off" for v in values])


def sums_before(df: DataFrame, key: str, at: str, values: Sequence[str], span: int) -> DataFrame:
    """Add ``<v>_before``: the sum of each ``values`` column over rows of the same ``key`` with a smaller ``at``.

    ``at`` is a whole number, such as a time in microseconds. A key's rows are cut into ranges of
    ``span``, each summed up first, so that a key with very many rows is spread over as many tasks as
    it has ranges. Rows with an equal ``at`` don't count each other. Rows without key or ``at`` are dropped.
    """
    df = df.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("_range", F.floor(F.col(at) / span))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(key, "_range").agg(*(F.sum(v).alias(f"_{v}") for v in values)).select(
        key, "_range", *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    smaller = Window.partitionBy(key, "_range").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return df.join(offsets, [key, "_range"]).withColumns({
        f"{v}_before": F.col(f"_{v}") + F.coalesce(F.sum(v).over(smaller), F.lit(0)) for v in values
    }).drop("_range", *(f"_{v}" for v in values))
