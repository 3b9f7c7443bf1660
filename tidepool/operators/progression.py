"""How far players get in the story: per chapter who reaches it, how long that takes, who stops there and what it earns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import PURCHASE, clean_events, lit_date, not_test_price, pct
from tidepool.operators.quality import exact_median

LAST_CHAPTER = 118
DAY_MS = 86_400_000.0


def story_chapter(c: Column) -> Column:
    """The whole chapter of an event; NULL when it is missing, not a number or outside the story."""
    return F.when(~F.isnan(c) & c.between(1, LAST_CHAPTER), F.floor(c).cast("int"))


def chapter_progression(installs: DataFrame, events: DataFrame, as_of, idle_days: int = 45) -> DataFrame:
    """One row for each chapter up to the highest that anyone reached.

    A chapter is reached with the first event in it or a later one, so skipped chapters count.  The log is summed up by user
    and chapter, at most 119 rows each, before anything else.
    """
    log = events.where(F.col("date") < lit_date(as_of)).withColumn("chapter", story_chapter(F.col("chapter")))
    first_seen = log.groupBy("distinct_id", "chapter").agg(F.min("res_timestamp").alias("seen"), F.max("date").alias("last_date"))
    first_seen = first_seen.join(installs.select("distinct_id", "install_time"), "distinct_id")
    own = Window.partitionBy("distinct_id")
    by_chapter = own.orderBy("chapter")
    # the rows of later chapters count for the time, the chapter before tells which ones were skipped
    steps = first_seen.withColumns({"last_date": F.max("last_date").over(own), "highest": F.max("chapter").over(own)}).where("chapter IS NOT NULL")
    steps = steps.withColumns({
        "reached": F.min("seen").over(by_chapter.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        "before": F.coalesce(F.lag("chapter").over(by_chapter), F.lit(0)),
    })
    reached = steps.select(
        F.explode(F.sequence(F.col("before") + 1, F.col("chapter"))).alias("at"),
        ((F.col("reached") - F.unix_micros("install_time") / 1000) / DAY_MS).alias("days"),
        "highest",
        (F.datediff(lit_date(as_of), "last_date") > idle_days).alias("idle"),
    ).withColumnRenamed("at", "chapter")
    counts = reached.groupBy("chapter").agg(F.count(F.lit(1)).alias("users_reached"), F.count_if((F.col("highest") == F.col("chapter")) & F.col("idle")).alias("users_stopped"))
    bought = clean_events(events.where((F.col("mp_event_name") == PURCHASE) & (F.col("date") < lit_date(as_of)) & not_test_price()), ["distinct_id", "chapter", "price_usd"])
    bought = bought.join(installs.select("distinct_id"), "distinct_id", "left_semi")
    revenue = bought.groupBy(story_chapter(F.col("chapter")).alias("chapter")).agg(F.sum("price_usd").alias("revenue"))
    found = counts.join(exact_median(reached, "chapter", "days"), "chapter").join(revenue, "chapter", "left")
    return found.select(
        "chapter", "users_reached", F.col("median").alias("median_days"), "users_stopped",
        pct(F.col("users_stopped"), F.col("users_reached")).alias("stopped_pct"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
