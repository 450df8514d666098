"""A table with every version of each item, kept up as batches arrive.

Each merge works out the versions of the items with new rows in its batch anew,
copies the others, and commits the result as a new unit. Rows may come late, twice
or in any order: the same rows always lead to the same history. A batch without
new rows adds no unit. A stopped merge leaves no trace and simply runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.missing import is_present
from wordloom.functions.text import term_tokens
from wordloom.session import materialize
from wordloom.streaming.commit import CommitLog

SECONDS_A_DAY = 86_400
# Items with more versions than this are worked on by several tasks.
LONG_HISTORY = 100_000


def numbered(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Adds ``version``, from 1 by ``order_col`` within each key; a long history is numbered day by day."""
    dated = rows.withColumn("_day", F.floor(F.unix_seconds(order_col) / SECONDS_A_DAY))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy(key, "_day").orderBy(order_col))
    return (dated.withColumn("_place", place).join(days, [key, "_day"])
            .select(*rows.columns, (F.col("_earlier") + F.col("_place")).cast("int").alias("version")))


def neighbouring(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Adds ``version``, ``_before`` (the columns of the version before) and ``valid_to``, the start of the next one.

    ``rows`` has one row per key and order. The versions of one item are read in one go; only those of items with a
    long history are numbered first and then joined to each other, so that no item has to pass through one task.
    """
    columns = F.struct(*[c for c in rows.columns if c not in (key, order_col)])

    def in_order(some: DataFrame) -> DataFrame:
        item = Window.partitionBy(key).orderBy(order_col)
        return some.select("*", F.row_number().over(item).alias("version"), F.lag(columns).over(item).alias("_before"),
                           F.lead(order_col).over(item).alias("valid_to"))

    long = materialize(rows.groupBy(key).count().where(F.col("count") > LONG_HISTORY).select(key), "long_histories")
    if long.isEmpty():
        return in_order(rows)
    versions = materialize(numbered(rows.join(F.broadcast(long), key, "left_semi"), key, order_col), "numbered_versions")
    before = versions.select(key, (F.col("version") + 1).alias("version"), columns.alias("_before"))
    after = versions.select(key, (F.col("version") - 1).alias("version"), F.col(order_col).alias("valid_to"))
    joined = versions.join(before, [key, "version"], "left").join(after, [key, "version"], "left")
    return in_order(rows.join(F.broadcast(long), key, "left_anti")).unionByName(joined)


def with_changed_words(versions: DataFrame, text_col: str) -> DataFrame:
    """Adds ``words_removed`` and ``words_added`` since the version before, worked out inside each row.

    The k-th place of a word in a text is written as "word k", so that repeated words are told apart.
    Each step has its own projection, so that expressions that read it several times do not re-run it.
    """
    old = F.col(f"_before.{text_col}")
    sorted_words = lambda text: F.when((F.col("version") > 1) & is_present(text), F.sort_array(term_tokens(text)))
    words = versions.select("*", old.alias("_old_text")).select(
        "*", sorted_words("_old_text").alias("_old"), sorted_words(text_col).alias("_new"))

    def starts(side: str) -> Column:
        return F.array_compact(F.transform(side, lambda w, i: F.when((i == 0) | (w != F.get(side, i - 1)), i)))

    def places(side: str) -> Column:
        end = lambda i: F.coalesce(F.get(f"{side}_starts", i + 1), F.size(side))
        runs = F.transform(f"{side}_starts", lambda start, i: F.transform(
            F.slice(side, start + 1, end(i) - start), lambda w, k: F.concat(w, F.lit(" "), k.cast("string"))))
        return F.coalesce(F.flatten(runs), F.array().cast("array<string>"))

    words = words.select("*", starts("_old").alias("_old_starts"), starts("_new").alias("_new_starts"))
    words = words.select("*", places("_old").alias("_old_places"), places("_new").alias("_new_places"))
    only = lambda side, other: F.transform(F.array_except(side, other), lambda place: F.substring_index(place, " ", 1))
    return words.select(*versions.columns, only("_old_places", "_new_places").alias("words_removed"),
                        only("_new_places", "_old_places").alias("words_added"))


def with_changes(rows: DataFrame, key: str, order_col: str, text_col: str) -> DataFrame:
    """All versions with the end of their validity and what each changed; ``rows`` has one row per key and order."""
    versions = with_changed_words(neighbouring(rows, key, order_col), text_col)
    changed = F.array_compact(F.array(*[
        F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c))
        for c in rows.columns if c not in (key, order_col)]))
    return versions.select(*rows.columns, "version", "valid_to", changed.alias("changed_columns"), "words_removed",
                           "words_added")


def merge_history(batch: DataFrame, history: CommitLog, key: str, order_col: str, text_col: str) -> int | None:
    """Add ``batch`` to the history table. Rows equal in ``key`` and ``order_col`` are copies of one version.

    Returns the new unit, or None when the batch brings no new version and the table stays as it is.
    """
    ids, same = history.committed_ids(), [key, order_col]
    new = batch.dropna(subset=same).dropDuplicates(same)
    if not ids:
        merged = with_changes(materialize(new, "new_versions"), key, order_col, text_col)
    else:
        known = history.read_unit(ids[-1])
        new = materialize(new.join(known.select(*same), same, "left_anti"), "new_versions")
        if new.isEmpty():
            return None
        touched = new.select(key).distinct()
        rows = known.join(touched, key, "left_semi").select(*batch.columns).unionByName(new)
        merged = known.join(touched, key, "left_anti").unionByName(with_changes(rows, key, order_col, text_col))
    unit = ids[-1] + 1 if ids else 0
    return unit if history.write(merged, unit) else None
