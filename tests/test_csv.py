"""CSV round trips: quotes, doubled quotes, embedded newlines, null markers and Latin-1."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from wordloom.sources.csv import LATIN1, UTF8, read_csv, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("at", T.TimestampType()),
])

# Made-up export rows covering quoting, line breaks, markers and accented text.
ROWS = [
    (1, 'a "quoted", text', "NA", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, "two\nlines, and\r\nmore", " NA", None),
    (3, "", "null", dt.datetime(2024, 5, 6)),
    (4, None, "#N/A N/A", dt.datetime(2024, 5, 6)),
    (5, "café £5 Ã© â\x80\x99", "Positive", dt.datetime(2024, 5, 6)),
    (6, "  padded  ", "n/a", dt.datetime(2024, 5, 6)),
]


def test_utf8_round_trip(spark, tmp_path):
    path = str(tmp_path / "utf8")
    write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), path, UTF8)
    got = {r.id: tuple(r) for r in read_csv(spark, path, SCHEMA, UTF8).collect()}
    assert got[1] == (1, 'a "quoted", text', None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456))
    assert got[2] == (2, "two\nlines, and\r\nmore", " NA", None)
    assert got[3][1:3] == (None, None)
    assert got[4][1:3] == (None, None)
    assert got[5][1] == "café £5 Ã© â\x80\x99"
    assert got[6][1:3] == ("  padded  ", None)


def test_latin1_round_trip(spark, tmp_path):
    path = str(tmp_path / "latin1")
    write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), path, LATIN1)
    raw = b"".join(p.read_bytes() for p in (tmp_path / "latin1").glob("part-*"))
    assert "café".encode("latin-1") in raw
    got = {r.id: r.text for r in read_csv(spark, path, SCHEMA, LATIN1).collect()}
    assert got[5] == "café £5 Ã© â\x80\x99"
    assert all("�" not in (t or "") for t in got.values())


def test_a_long_export_is_shared_out_over_files(spark, tmp_path):
    path = str(tmp_path / "files")
    write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), path, UTF8, rows_per_file=2)
    assert len(list((tmp_path / "files").glob("part-*"))) == 3
    assert sorted(r.id for r in read_csv(spark, path, SCHEMA, UTF8).collect()) == [1, 2, 3, 4, 5, 6]
