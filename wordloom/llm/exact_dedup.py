"""Exact duplicates by recipes of content-defined chunks.

A text without its white space is cut where its own bytes say so, in any script, and after
an insertion the cuts soon fall on the same places again. Each chunk is replaced by a 64-bit identifier. The text's recipe, the ordered list of
identifiers, is some hundred times shorter, and only recipes are compared. The
identifiers are verified: every distinct chunk travels once, to find identifiers
that stand for different chunks. Recipes holding such an identifier are told
apart by a digest of the whole text too.

All steps are Spark SQL functions. Counting a group and choosing the row that
stays are combined before the shuffle, and the choice is joined back from a
written table, so that a group holding a third of all rows can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.operators.joins import maybe_broadcast

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# At least 128 bytes, on to the end of the next six odd ones in a row, 4096 at most; some 400 on average.
ODD_BYTE = "[" + "".join(f"\\x{byte:02x}" for byte in range(1, 256, 2)) + "]"
CHUNK = f"(?s).{{128,4090}}?{ODD_BYTE}{{6}}|.{{1,4096}}"


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks_of(text: Column) -> Column:
    """The text's bytes, a character each, as an array of chunks whose ends depend on what stands there; empty for an empty text."""
    return F.regexp_extract_all(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"), F.lit(CHUNK), F.lit(0))


def chunk_identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def with_recipes(docs: DataFrame, id_col: str, text_col: str, identifier=chunk_identifier,
                 row_id: Column | None = None) -> DataFrame:
    """(row_id, doc_id, n_chars, sha256, recipe) per row, written once; ``row_id`` tells repeated rows apart."""
    bare = docs.select((F.monotonically_increasing_id() if row_id is None else row_id).alias("row_id"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
                       without_blanks(F.col(text_col)).alias("bare"))
    return materialize(bare.select("row_id", "doc_id", "n_chars", F.sha2("bare", 256).alias("sha256"),
                                   F.transform(chunks_of(F.col("bare")), identifier).alias("recipe")), "recipes")


def ambiguous_identifiers(docs: DataFrame, text_col: str, identifier=chunk_identifier) -> DataFrame:
    """Identifiers that stand for more than one distinct chunk."""
    chunks = docs.select(F.explode(chunks_of(without_blanks(F.col(text_col)))).alias("chunk"))
    distinct = chunks.select(identifier(F.col("chunk")).alias("identifier"), "chunk").distinct()
    return distinct.groupBy("identifier").count().where("count > 1").select("identifier")


def grouped_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   identifier=chunk_identifier, row_id: Column | None = None) -> DataFrame:
    """Per row: the row that stays for its text, the group's size, and whether it is that row.

    Texts are equal when they are identical without their white space; null
    counts as empty. The row with the most characters stays, then the one with the
    smallest id (null last); of repeated rows exactly one stays.
    """
    recipes = with_recipes(docs, id_col, text_col, identifier, row_id)
    ambiguous = materialize(ambiguous_identifiers(docs, text_col, identifier), "ambiguous-chunks")
    proof = F.lit("")
    if not ambiguous.isEmpty():
        doubtful = (recipes.select("row_id", F.explode("recipe").alias("identifier"))
                    .join(ambiguous, "identifier", "left_semi").select("row_id").distinct()
                    .withColumn("doubtful", F.lit(True)))
        recipes = recipes.join(doubtful, "row_id", "left")
        proof = F.when(F.col("doubtful"), F.col("sha256")).otherwise(F.lit(""))
    recipes = recipes.withColumn("proof", proof)
    order = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    groups = materialize(
        recipes.groupBy("recipe", "proof").agg(F.min(order).alias("stays"), F.count(F.lit(1)).alias("group_size")),
        "copy-groups")
    return recipes.join(groups, ["recipe", "proof"]).select(
        "row_id", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("stays.row_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, columns as they came."""
    tagged = materialize(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")), "tagged")
    rows = tagged.select("row_id", "doc.doc_id", "doc.text")
    dropped = materialize(grouped_copies(rows, row_id=F.col("row_id")).where(~F.col("kept")).select("row_id"), "dropped")
    return tagged.join(maybe_broadcast(dropped), "row_id", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return grouped_copies(docs).drop("row_id")
