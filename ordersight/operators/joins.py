"""Joins with a checked broadcast side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast explicitly. Catalogue
# tables (products, sellers) stay far below it at every size; tables that grow
# with the orders exceed it and are left to a shuffle join, where AQE can still
# switch to broadcast from measured sizes.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Row counts of input files already measured by this process, by file list.
_COUNTED: dict[tuple[str, ...], int] = {}


def forget_row_counts() -> None:
    """Count input files anew from now on, because they may have been replaced."""
    _COUNTED.clear()


def row_bound(df: DataFrame) -> int:
    """Row count of ``df``; for a plain file scan it is remembered per file list,
    so repeated jobs over the same input count it once."""
    files = tuple(sorted(df.inputFiles()))
    plain = files and df.columns and not df.isStreaming
    if plain and files in _COUNTED:
        return _COUNTED[files]
    n = df.count()
    if plain:
        _COUNTED[files] = n
    return n


def bounded_broadcast(side: DataFrame, bound: DataFrame | None = None,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast only when its row count is proven small.

    ``bound`` is a cheap upper bound of ``side`` (for example the raw export a
    clean table is deduplicated from); its count comes from Parquet footers.
    """
    n = row_bound(bound) if bound is not None else side.count()
    return F.broadcast(side) if n <= max_rows else side


def semi_join(child: DataFrame, parent_keys: DataFrame, on: Sequence[str] | str,
              anti: bool = False) -> DataFrame:
    """Keep (or with ``anti`` drop) child rows whose key exists in the parent.

    Columns keep the child's order.
    """
    out = child.join(parent_keys, on=on, how="left_anti" if anti else "left_semi")
    return out.select(child.columns)
