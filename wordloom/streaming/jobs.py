"""Structured Streaming jobs over the news feed and the post export.

Sources are read with ``readStream`` and an explicit schema. Stateless
profiling and scoring run inside ``foreachBatch`` on each micro-batch (the
batch is an ordinary DataFrame, so the corpus operators apply unchanged) and
land in exactly-once commit logs keyed by batch id. Where state must be kept
across batches, Spark's state store holds it (``dropDuplicates`` on post ids,
the per-key aggregation behind the category volumes, the watermarked hourly
windows); the running language totals are a versioned state table advanced
once per batch id. Every job uses a checkpoint location, so stopping and
restarting resumes from the last committed offsets without loss or doubles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.functions.text import normalize_label
from wordloom.functions.time import utc_date
from wordloom.operators.language import LanguageProfiles
from wordloom.operators.profile import profile_corpus
from wordloom.streaming.commit import CommitLog, fs_path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (watched through its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint: str, each_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now through ``each_batch``, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def profile_stream(stream: DataFrame, model: LanguageProfiles, key_cols: list[str], text_col: str,
                   columns: list[str], sink: CommitLog, checkpoint: str) -> None:
    """Profile arriving rows (fixed language profiles) and append them to ``sink`` exactly once."""
    def each(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        profiled = profile_corpus(batch, model, key_cols, text_col).select(*columns)
        sink.write(profiled, batch_id)
    run_until_caught_up(stream, checkpoint, each)


def language_totals_stream(stream: DataFrame, model: LanguageProfiles, key_cols: list[str], text_col: str,
                           state: CommitLog, checkpoint: str) -> None:
    """Running (detected_language, n_rows, n_words) totals; version b is the state after batch b."""
    def each(batch: DataFrame, batch_id: int) -> None:
        if state.is_committed(batch_id):
            return
        profiled = profile_corpus(batch, model, key_cols, text_col)
        counts = profiled.groupBy("detected_language").agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("word_count"), F.lit(0)).alias("n_words"))
        earlier = [i for i in state.committed_ids() if i < batch_id]
        if earlier:
            counts = state.read_unit(earlier[-1]).unionByName(counts)
        totals = counts.groupBy("detected_language").agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_words").cast("bigint").alias("n_words"))
        state.write(totals.coalesce(1), batch_id)
    run_until_caught_up(stream, checkpoint, each)


def latest_state(state: CommitLog, schema) -> DataFrame:
    ids = state.committed_ids()
    return state.read_unit(ids[-1]) if ids else state.spark.createDataFrame([], schema)


def key_count_stream(stream: DataFrame, keys: list[str], sink: CommitLog, checkpoint: str) -> None:
    """Per-key running counts kept in Spark's state store; each batch appends the keys it updated."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def each(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.withColumn("_batch", F.lit(batch_id)), batch_id)
    run_until_caught_up(counts, checkpoint, each, output_mode="update")


def latest_key_counts(sink: CommitLog, keys: list[str], schema) -> DataFrame:
    """The final count of every key: its row from the last batch that updated it."""
    log = sink.read(schema)
    return log.groupBy(*keys).agg(F.max_by("n", "_batch").alias("n"))


def category_day_volume(news_stream: DataFrame, sink: CommitLog, checkpoint: str) -> None:
    keyed = news_stream.select(normalize_label("category").alias("category"),
                               utc_date("published_at").alias("day"), "article_id")
    key_count_stream(keyed, ["category", "day", "article_id"], sink, checkpoint)


def hourly_volume_watermarked(news_stream: DataFrame, sink_path: str, checkpoint: str,
                              delay: str = "1 day") -> None:
    """Hourly counts per category by publication time, written when the watermark closes the hour.

    Rows older than the watermark when they arrive are dropped, so each
    emitted hour is final. Uses Spark's exactly-once Parquet file sink.
    """
    windows = (news_stream.where(F.col("published_at").isNotNull())
               .withWatermark("published_at", delay)
               .groupBy(F.window("published_at", "1 hour"), normalize_label("category").alias("category"))
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .select("category", F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                       "n_rows"))
    query = (windows.writeStream.format("parquet").outputMode("append").option("path", sink_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def score_new_posts_stream(post_stream: DataFrame, score: Callable[[DataFrame], DataFrame], sink: CommitLog,
                           checkpoint: str, key: str = "post_id") -> None:
    """Score each post id once: Spark's state store drops ids seen in earlier batches."""
    first_seen = post_stream.dropDuplicates([key])

    def each(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        sink.write(score(batch), batch_id)
    run_until_caught_up(first_seen, checkpoint, each)
