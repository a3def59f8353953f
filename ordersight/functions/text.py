"""Text rules: category normalisation and id abbreviation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder category for a product without one.
NO_CATEGORY = "sin_categoria"

# Accented letters folded to plain ones by the category rule, and their replacements.
ACCENTS_FROM = "óéáü"
ACCENTS_TO = "oeau"

# Any Unicode white space, plus the ASCII separator controls a Python strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_category(c: str | Column, missing: str = NO_CATEGORY) -> Column:
    """Lower-case, strip edge white space, spaces to '_', fold four accents.

    NULL becomes ``missing``; an empty string stays empty; inner tabs and other
    accents stay. Applying it twice gives the same result.
    """
    s = F.lower(_col(c))
    s = F.regexp_replace(s, _EDGE_SPACE, "")
    s = F.translate(s, " " + ACCENTS_FROM, "_" + ACCENTS_TO)
    return F.coalesce(s, F.lit(missing))


def abbreviate_id(c: str | Column, keep: int = 8) -> Column:
    """First ``keep`` characters followed by '...'."""
    return F.concat(F.substring(_col(c), 1, keep), F.lit("..."))
