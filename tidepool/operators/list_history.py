"""The history of a list of users: when each was on it and why, built from one state of the list after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY = "distinct_id string, manual boolean, listed_from date, listed_until date"


def update_history(history: DataFrame | None, listed: DataFrame, on) -> DataFrame:
    """``history`` after the list became ``listed`` (distinct_id, manual) on the date ``on``.

    A row is a time on the list, from ``listed_from`` up to the day before ``listed_until``, which is NULL while it lasts.  A
    user who leaves ends theirs, and one who comes back or is listed for another reason starts a new one.  The same list
    again on the same or a later day changes nothing.
    """
    day, never = F.lit(on).cast("date"), F.lit(None).cast("date")
    names = ["distinct_id", "manual", "listed_from", "listed_until"]
    if history is None:
        return listed.select("distinct_id", "manual", day.alias("listed_from"), never.alias("listed_until"))
    now = listed.select("distinct_id", F.col("manual").alias("now"))
    both = history.where("listed_until IS NULL").join(now, "distinct_id", "full")
    stays = F.col("manual").eqNullSafe(F.col("now"))
    row = lambda manual, start, end: F.struct(F.col(manual).alias("manual"), start.alias("listed_from"), end.alias("listed_until"))
    start = F.col("listed_from")
    old = F.when(F.col("manual").isNotNull() & (stays | (start < day)), row("manual", start, F.when(~stays, day)))
    new = F.when(F.col("now").isNotNull() & ~stays, row("now", day, never))
    changed = both.select("distinct_id", F.explode(F.array_compact(F.array(old, new))).alias("time")).select("distinct_id", "time.*")
    return history.where("listed_until IS NOT NULL").unionByName(changed).select(*names)


def listing_trend(history: DataFrame, until, days: int = 90) -> DataFrame:
    """Per date of the last ``days`` up to ``until``: users listed for the first time, by hand or not, and all on the list."""
    last = F.lit(until).cast("date")
    dates = history.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("date"))
    firsts = history.groupBy("distinct_id").agg(F.min("listed_from").alias("date"), F.min_by("manual", "listed_from").alias("manual"))
    added = firsts.groupBy("date").agg(F.count_if("manual").alias("manual"), F.count_if(~F.col("manual")).alias("automated"))
    change = lambda c, n: F.struct(F.col(c).alias("date"), F.lit(n).cast("long").alias("change"))
    changes = history.select(F.explode(F.array(change("listed_from", 1), change("listed_until", -1))).alias("at")).select("at.*").where("date IS NOT NULL")
    changes = changes.unionByName(dates.withColumn("change", F.lit(0).cast("long"))).groupBy("date").agg(F.sum("change").alias("change"))
    # one row a date, so the running sum is short
    on_list = changes.withColumn("on_list", F.sum("change").over(Window.orderBy("date"))).select("date", "on_list")
    return dates.join(added, "date", "left").fillna(0).join(on_list, "date")
