"""Lines that many documents share, such as menus, notices and footers: all but one document lose them.

Every text is exploded into its lines, and a line is known by a hash of its normal
form: without blanks at its ends, A to Z in lower case. Documents are counted per
hash with partial sums before the shuffle, so a line that stands in a third of all
documents costs no task more than others. The table of common lines is looked up by
broadcast while it is small, otherwise only its most frequent ones are. What is left of a
document is put together again by the lines' places.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.operators.joins import lookup_join

BLANKS = " \t\n\v\f\r"
# Two independent hashes, 96 bits together.
LINE_HASH = ["_hash", "_check"]


def exploded_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line: its document, place and hashes; the first line carries the document's other columns."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_doc"),
                       others.alias("_others"), F.split(F.coalesce(text_col, F.lit("")), "\n", -1).alias("_lines"))
    lines = rows.select("_row", "_doc", "_others", F.posexplode("_lines").alias("_place", "_line"))
    key = F.translate(F.btrim("_line", F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    return (lines.withColumn("_key", key)
            .select("_row", "_doc", F.when(F.col("_place") == 0, F.col("_others")).alias("_others"), "_place", "_line",
                    F.char_length("_key").alias("_length"), F.xxhash64("_key").alias("_hash"),
                    F.hash("_key").alias("_check")))


def common_lines(lines: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hashes of the lines that are long enough and stand in enough documents, with the document that keeps them."""
    return (lines.where(F.col("_length") >= min_chars).groupBy(*LINE_HASH)
            .agg(F.countDistinct("_doc").alias("_docs"), F.max("_doc").alias("_keeper"))
            .where(F.col("_docs") >= min_docs).select(*LINE_HASH, "_keeper"))


def cleaned(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """(others, text, n_lines, n_dropped) per row of ``docs``; ``others`` holds its columns but the text.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the one with the largest id, there as often as it
    stands. A null text is one empty line. Repeated rows count as one document and are
    treated alike; rows without an id aren't counted and never keep a common line.
    """
    lines = exploded_lines(docs, id_col, text_col)
    common = materialize(common_lines(lines, min_chars, min_docs), "common-lines")
    found = lookup_join(lines, common.withColumn("_common", F.lit(True)), LINE_HASH)
    dropped = F.col("_common").isNotNull() & ~F.col("_doc").eqNullSafe(F.col("_keeper"))
    kept = F.when(~dropped, F.struct("_place", "_line"))
    return found.groupBy("_row").agg(
        F.first("_others", ignorenulls=True).alias("others"),
        F.array_join(F.array_sort(F.collect_list(kept))["_line"], "\n").alias("text"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(dropped).alias("n_dropped")).drop("_row")


def without_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with their texts cleaned, all other columns as they came; see ``cleaned``."""
    rows = cleaned(docs, min_chars, min_docs, id_col, text_col)
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns])


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because many others hold them, and a digest of what is left."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cleaned(docs).select("others.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
