"""The moment at which a measured value changed most clearly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_A_DAY = 86_400


def clearest_shift(rows: DataFrame, who: str, when: str, tie: str, value: str) -> DataFrame:
    """(who, changed_at, n_before, n_after, before, after, change) for each ``who`` whose values differ.

    Rows are in order of ``when``, then ``tie``. Each cut into the first a and
    the other b rows has the strength ``|after - before| * sqrt(a b / (a + b))``,
    with the parts' mean values; the strongest one counts, of equals the earliest.

    Sums up to a row are those of the days before and those within its day, so
    a history of any length is spread over its days. Values count to nine decimals.
    """
    timed = rows.select(who, when, tie, F.col(value).cast("decimal(18,9)").alias("v"),
                        F.floor(F.unix_seconds(when) / SECONDS_A_DAY).alias("day"))
    days = timed.groupBy(who, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.min("v").alias("low"),
                                         F.max("v").alias("high"))
    whole = Window.partitionBy(who)
    past = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        who, "day", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n_past"),
        F.coalesce(F.sum("s").over(past), F.lit(0)).alias("s_past"), F.sum("n").over(whole).alias("n_all"),
        F.sum("s").over(whole).alias("s_all"), (F.min("low").over(whole) < F.max("high").over(whole)).alias("differ"))

    earlier = Window.partitionBy(who, "day").orderBy(when, tie).rowsBetween(Window.unboundedPreceding, -1)
    cuts = timed.join(history.where("differ"), [who, "day"]).select(
        who, F.col(when).alias("changed_at"), "n_all", "s_all",
        (F.col("n_past") + F.count(F.lit(1)).over(earlier)).alias("n_before"),
        (F.col("s_past") + F.coalesce(F.sum("v").over(earlier), F.lit(0))).alias("s_before")).where("n_before > 0")
    cuts = cuts.withColumn("n_after", F.col("n_all") - F.col("n_before")).select(
        who, "changed_at", "n_before", "n_after", (F.col("s_before").cast("double") / F.col("n_before")).alias("before"),
        ((F.col("s_all") - F.col("s_before")).cast("double") / F.col("n_after")).alias("after"))
    change = F.col("after") - F.col("before")
    strength = F.abs(change) * F.sqrt(F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")))
    found = F.struct("changed_at", "n_before", "n_after", "before", "after", change.alias("change"))
    best = F.max_by(found, F.struct(F.round(strength, 9), -F.col("n_before")))
    return cuts.groupBy(who).agg(best.alias("best")).select(who, "best.*")
