"""Column expressions: date arithmetic, text cleaning, numeric rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from ordersight.functions.dates import elapsed_days, format_timestamp, late_flag
from ordersight.functions.numbers import (
    clip_fill,
    nan_to_null,
    round_half_even,
    round_half_up,
    safe_percent,
)
from ordersight.functions.text import abbreviate_id, normalize_category

__all__ = [
    "elapsed_days", "format_timestamp", "late_flag", "clip_fill", "nan_to_null",
    "round_half_even", "round_half_up", "safe_percent", "abbreviate_id", "normalize_category",
]
