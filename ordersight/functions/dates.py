"""Date rules for delivery timing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` of two zone-less timestamps.

    Uses the plain difference of the wall-clock values (an interval), so the
    result never depends on the session time zone or its daylight-saving gaps.
    """
    iv = _col(end) - _col(start)
    days = F.extract(F.lit("DAY"), iv).cast("long")
    hours = F.extract(F.lit("HOUR"), iv).cast("long")
    minutes = F.extract(F.lit("MINUTE"), iv).cast("long")
    seconds = F.extract(F.lit("SECOND"), iv)  # decimal(8,6), sign follows the interval
    return (days * 86_400 + hours * 3_600 + minutes * 60) * 1_000_000 + (
        seconds * 1_000_000).cast("long")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down towards minus infinity.

    6 days 21 hours gives 6 and minus one hour gives -1. NULL in, NULL out.
    """
    micros = elapsed_micros(start, end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def late_flag(delivered: str | Column, estimated: str | Column) -> Column:
    """True when delivery is strictly after the estimate; false when either is NULL."""
    return F.coalesce(_col(delivered) > _col(estimated), F.lit(False))


def format_timestamp(ts: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a zone-less timestamp, whatever the session zone."""
    return F.substring(_col(ts).cast("string"), 1, 19)
