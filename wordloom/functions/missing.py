"""Missing-value markers.

Exports from spreadsheet tools and pandas write missing values as marker
strings. A field that equals one of them exactly (case and blanks count) is
treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 strings pandas reads as missing by default, the empty field included.
NULL_MARKERS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_missing(col: Column | str) -> Column:
    """True when the value is null or exactly one of the null markers."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*NULL_MARKERS)


def is_present(col: Column | str) -> Column:
    return ~is_missing(col)


def null_markers(col: Column | str) -> Column:
    """The value, or null when it is a null marker."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(c)
