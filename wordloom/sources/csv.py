"""CSV corpus readers and writers.

Text exports quote fields that hold the delimiter, quotes or line breaks and
double embedded quotes, so records may span lines. The reader declares the
schema, honours that quoting, decodes the declared character set, and turns
the usual spreadsheet/pandas null markers into nulls in string columns.

``multi_line`` must stay on for exports with embedded line breaks; it makes
each file one split, so large corpora should be written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.missing import null_markers

# ISO-8601 with microseconds and offset, e.g. 2024-01-31T12:00:00.123456Z
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Charset names Spark accepts for the common legacy encodings.
LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = UTF8,
             multi_line: bool = True, null_marker_strings: bool = True) -> DataFrame:
    """Read a headed CSV export with an explicit schema; string fields equal to a null marker become null."""
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("multiLine", multi_line)
          .option("quote", '"')
          .option("escape", '"')
          .option("encoding", encoding)
          .option("timestampFormat", TIMESTAMP_FORMAT)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST")
          .csv(path))
    if not null_marker_strings:
        return df
    return df.select(*[
        null_markers(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str, encoding: str = UTF8, rows_per_file: int = 100_000) -> None:
    """Write a headed CSV export: quotes doubled, fields with delimiters, quotes or newlines quoted, nulls empty.

    A file with line breaks in its fields is read by one task, so no file gets more than ``rows_per_file`` rows.
    """
    (df.write.option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("encoding", encoding)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", rows_per_file)
     .csv(path))
