"""Shared plumbing for the ready-made queries: reuse of fitted models within a session."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from wordloom.sources.tables import table_path

_lock = threading.Lock()
_fitted: dict[tuple, Any] = {}

NEWS_KEY = ["article_id", "ingested_at"]


def table_state(spark: SparkSession, path: str) -> int:
    """A hash of the paths, sizes and modification times of all files of a table, with one call per folder level."""
    found, level = [], spark._jvm.org.apache.hadoop.fs.Path(path)
    files = level.getFileSystem(spark._jsc.hadoopConfiguration())
    while entries := files.globStatus(level):
        # The whole level as one text; when a file was last read doesn't matter.
        listing = spark._jvm.scala.runtime.ScalaRunTime.stringOf(entries)
        found.append(re.sub(r"access_time=\d+", "", listing))
        if "isDirectory=true" not in listing:
            break
        level = spark._jvm.org.apache.hadoop.fs.Path(level, "*")
    return hash(tuple(found))


def fitted(spark: SparkSession, tables_dir: str, table: str, name: str, fit: Callable[[], Any]) -> Any:
    """Fit once per session and state of the table that it is fitted on, then reuse; changed files lead to a new fit."""
    path = table_path(tables_dir, table)
    key = (spark.sparkContext.applicationId, path, table_state(spark, path), name)
    with _lock:
        if key in _fitted:
            return _fitted[key]
    value = fit()
    with _lock:
        _fitted.setdefault(key, value)
        return _fitted[key]
