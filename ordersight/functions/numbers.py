"""Numeric rules: clipping, safe percentages and the two rounding conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip_fill(c: str | Column, floor) -> Column:
    """Values below ``floor`` and NULL (or NaN) become ``floor``."""
    return F.coalesce(F.greatest(nan_to_null(c), F.lit(floor)), F.lit(floor))


def safe_percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * 100.0, _col(den).cast("double"))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero, as SQL ROUND on exact numbers does."""
    return F.round(_col(c), places)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round the scaled double to the nearest integer, halves to even, then unscale.

    This is how a data-frame library rounds a float column, which differs from
    SQL rounding: 1.015 is stored just below 1.015 and gives 1.01 here.
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * scale) / scale
