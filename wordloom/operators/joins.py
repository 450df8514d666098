"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are shipped to every executor; larger
# ones are joined with a shuffle, except for the keys that are frequent.
DEFAULT_BROADCAST_ROWS = 2_000_000
# A key is frequent from this share of the rows on, so there are at most 1000 of them.
FREQUENT_SHARE = 0.001


_checked: dict[tuple, bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1).

    The answer is remembered per session and plan, so a lookup table used by
    several jobs is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a lookup table with one row per key.

    The lookup is broadcast when its size is checked small. Otherwise only its
    rows for the most frequent keys of ``big`` are, and the other keys are shuffled.
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on=on, how=how)
    keys = [on] if isinstance(on, str) else on
    least = FREQUENT_SHARE * big.count()
    frequent = F.broadcast(big.groupBy(*keys).count().where(F.col("count") > least).select(*keys))
    return big.join(frequent, keys, "left_semi").join(
        F.broadcast(small.join(frequent, keys, "left_semi")), keys, how
    ).unionByName(big.join(frequent, keys, "left_anti").join(small, keys, how))


def maybe_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small
