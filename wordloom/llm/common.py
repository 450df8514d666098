"""Shared plumbing of the corpus operators: the tables they read, and those they write on the way."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import scratch_path
from wordloom.sources.tables import table_path

_recorders: list[list[str]] = []


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_text(path: str) -> str:
    """The JSON of a tokenizer file; a relative name is looked up in the folder TOKENIZER_DIR names."""
    if not os.path.isabs(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as file:
        return file.read()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new path in the shared checkpoint folder, and read from there."""
    path = scratch_path(df.sparkSession, name)
    for recorder in _recorders:
        recorder.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a Parquet table in the order in which Spark wrote them: by the files' numbers, then as in the file.

    A plain read takes the files by falling size.
    """
    file = F.col("_metadata.file_name")
    number = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    placed = docs.select("*", F.struct(number, file, F.col("_metadata.row_index")).alias("_written"))
    return placed.repartitionByRange("_written").sortWithinPartitions("_written").select(*docs.columns)


@contextmanager
def recording(paths: list[str]) -> Iterator[None]:
    """Adds to ``paths`` those of the tables materialized inside."""
    _recorders.append(paths)
    try:
        yield
    finally:
        _recorders.remove(paths)


def remove_recorded(spark: SparkSession, paths: list[str]) -> None:
    """Delete the recorded tables, which nothing may read any more, and empty the list."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
