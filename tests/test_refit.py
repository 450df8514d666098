"""A fit is reused while the tables stay as they are, and made anew when a file is added."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordloom.plans import common


def test_new_file_leads_to_a_new_fit(spark, tmp_path):
    table = str(tmp_path / "posts.parquet")
    spark.range(3).write.parquet(table)
    count = lambda: common.fitted(spark, str(tmp_path), "posts", "rows", lambda: spark.read.parquet(table).count())
    assert (count(), count()) == (3, 3)
    spark.range(2).write.mode("append").parquet(table)
    assert count() == 5


def test_other_tables_and_reading_change_nothing(spark, tmp_path):
    for name in ("posts", "news"):
        spark.range(3).withColumn("part", F.col("id")).write.partitionBy("part").parquet(str(tmp_path / f"{name}.parquet"))
    state = lambda: common.table_state(spark, str(tmp_path / "posts.parquet"))
    before = state()
    spark.read.parquet(str(tmp_path / "posts.parquet")).collect()
    spark.range(2).write.mode("append").parquet(str(tmp_path / "news.parquet"))
    assert state() == before
    spark.range(1).write.parquet(str(tmp_path / "posts.parquet" / "part=9"))
    assert state() != before
