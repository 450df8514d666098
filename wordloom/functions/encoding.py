"""Text whose UTF-8 bytes were once read as ISO-8859-1, put right again."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Two or three characters that are, as bytes, one character of U+0080 to U+00FF or of U+2000 to U+21FF.
GARBLED = re.compile("[ÂÃ][\u0080-¿]|â[\u0080-\u0087][\u0080-¿]")


def repair_text(text: str) -> str:
    """``text`` with every garbled piece replaced by its character, until none is left.

    Pieces never overlap, so one pass suffices: a character that completes a
    piece takes its place at once, and may complete the next.
    """
    if not GARBLED.search(text):
        return text
    kept: list[str] = []
    for char in text:
        while "\u0080" <= char <= "¿":
            size = next((n for n in (1, 2) if GARBLED.fullmatch("".join(kept[-n:]) + char)), 0)
            if not size:
                break
            char = ("".join(kept[-size:]) + char).encode("latin-1").decode("utf-8")
            del kept[-size:]
        kept.append(char)
    return "".join(kept)


def repaired(text: Column | str) -> Column:
    """``repair_text`` of a column; null stays null."""
    def repair(texts: pd.Series) -> pd.Series:
        return texts.map(repair_text, na_action="ignore")

    return F.pandas_udf(repair, "string")(text)
