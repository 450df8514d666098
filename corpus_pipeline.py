"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir), and works on
what the one before it kept, written as Parquet and read again. A stage first deletes the tables
that the one before it made on the way, so write each result before the next stage starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wordloom.llm import exact_dedup, mixing, packing, quality, similar_documents
from wordloom.llm.common import corpus_table, in_written_order, materialize, recording, remove_recorded, tokenizer_text

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_on_the_way: list[str] = []


def stage(work: Stage) -> Stage:
    """Makes room before the stage's work, and records the tables that it writes on the way."""

    @wraps(work)
    def in_turn(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        remove_recorded(spark, _on_the_way)
        with recording(_on_the_way):
            return work(spark, docs, tables_dir)

    return in_turn


@stage
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.good_documents(docs, corpus_table(spark, tables_dir, "labels"))


@stage
def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts one document stays."""
    return exact_dedup.without_copies(docs)


@stage
def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts linked by a similarity of 0.8 on five-word shingles one document stays."""
    return similar_documents.without_similar(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents are laid out so that every stretch has the sources' target shares."""
    return mixing.interleaved(docs)


@stage
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in sequences of at most 2048 ids, in the order of the mix."""
    return packing.pack_documents(in_written_order(docs), tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables; the packed sequences."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, work in STAGES[:-1]:
        docs = materialize(work(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
