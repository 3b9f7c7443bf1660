"""Rollup tables built from the event log: user-day, user-day-chapter,
user-event-day summaries, the user dimension and segmentation features.

First and last values use ``min_by`` / ``max_by`` over an ordering struct, so
they are ordinary aggregates with map-side partial results: a hot user is
combined inside each task before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import (
    AD_REVENUE,
    BUBBLE_PURCHASE,
    GENERATION,
    PURCHASE,
    clean_events,
    event_time,
    lit_date,
    not_test_price,
    whole,
)

def order_key() -> Column:
    """Order inside a user's events: time, then the client's counter (NULL lowest)."""
    return F.struct(
        F.col("res_timestamp"), F.coalesce(F.col("counter_per_session_game_side"), F.lit(-(2**62)))
    )


def first_value(value: str, where: Column | None = None) -> Column:
    """Value at the earliest event (by time and counter) among rows where ``value`` is not NULL."""
    cond = F.col(value).isNotNull() if where is None else where & F.col(value).isNotNull()
    return F.min_by(F.when(cond, F.col(value)), F.when(cond, order_key()))


def last_value(value: str, where: Column | None = None) -> Column:
    cond = F.col(value).isNotNull() if where is None else where & F.col(value).isNotNull()
    return F.max_by(F.when(cond, F.col(value)), F.when(cond, order_key()))


def spend_credits() -> Column:
    """Credits spent by one event: generation cost (negative deltas) plus bubble cost."""
    return F.when(F.col("mp_event_name") == GENERATION, -F.coalesce("delta_credits", F.lit(0.0))).when(
        F.col("mp_event_name") == BUBBLE_PURCHASE, F.coalesce(F.col("bubble_cost").cast("double"), F.lit(0.0))
    ).otherwise(F.lit(0.0))


USER_DAY_COLS = [
    "distinct_id", "date", "mp_event_name", "res_timestamp", "counter_per_session_game_side",
    "price_usd", "revenue", "delta_credits", "bubble_cost", "chapter",
]


def user_daily(events: DataFrame) -> DataFrame:
    """Per user and date: events, purchases, revenue split, credits spent, first and last chapter."""
    ev = clean_events(events, USER_DAY_COLS)
    purchase = F.col("mp_event_name") == PURCHASE
    g = ev.groupBy("distinct_id", "date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(purchase, True)).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("price_usd"))), F.lit(0.0)).alias("purchase_revenue"),
        F.coalesce(F.sum(F.when(F.col("mp_event_name") == AD_REVENUE, F.col("revenue"))), F.lit(0.0)).alias("ad_revenue"),
        F.sum(spend_credits()).alias("credits_spent"),
        first_value("chapter").alias("first_chapter"),
        last_value("chapter").alias("last_chapter"),
    )
    return g.select(
        "distinct_id",
        "date",
        "events",
        "purchases",
        "purchase_revenue",
        "ad_revenue",
        (F.col("purchase_revenue") + F.col("ad_revenue")).alias("total_revenue"),
        "credits_spent",
        "first_chapter",
        "last_chapter",
    )


def chapter_daily(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per user, date and whole chapter: events, purchases, revenue, credits spent, first/last balance."""
    ev = events.filter(F.col("chapter").isNotNull())
    ev = clean_events(ev, [*USER_DAY_COLS, "credit_balance"]) if dedupe else ev
    purchase = F.col("mp_event_name") == PURCHASE
    revenue = F.when(purchase, F.coalesce("price_usd", F.lit(0.0))).when(
        F.col("mp_event_name") == AD_REVENUE, F.coalesce("revenue", F.lit(0.0))
    ).otherwise(F.lit(0.0))
    return ev.groupBy("distinct_id", "date", whole("chapter").alias("chapter")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(purchase, True)).alias("purchases"),
        F.sum(revenue).alias("revenue"),
        F.sum(F.when(F.col("mp_event_name") == GENERATION, -F.coalesce("delta_credits", F.lit(0.0))).otherwise(0.0)).alias(
            "credits_spent"
        ),
        first_value("credit_balance").alias("first_credit_balance"),
        last_value("credit_balance").alias("last_credit_balance"),
    )


def event_daily_summary(events: DataFrame) -> DataFrame:
    """Per date, user and event name: count, first/last time and the most frequent OS."""
    ev = clean_events(events, ["distinct_id", "date", "mp_event_name", "res_timestamp", "mp_os"])
    by_os = ev.groupBy("date", "distinct_id", "mp_event_name", "mp_os").agg(
        F.count(F.lit(1)).alias("n"), F.min("res_timestamp").alias("t0"), F.max("res_timestamp").alias("t1")
    )
    known = F.col("mp_os").isNotNull()
    # Most frequent OS; ties go to the alphabetically smallest: minimum of (-count, name).
    g = by_os.groupBy("date", "distinct_id", "mp_event_name").agg(
        F.sum("n").alias("event_count"),
        F.min("t0").alias("t0"),
        F.max("t1").alias("t1"),
        F.min_by(F.when(known, F.col("mp_os")), F.when(known, F.struct(-F.col("n"), F.col("mp_os")))).alias("_os"),
    )
    return g.select(
        "date",
        "distinct_id",
        "mp_event_name",
        "event_count",
        event_time("t0").alias("first_event_time"),
        event_time("t1").alias("last_event_time"),
        F.col("_os").alias("platform"),
    )


def user_dimension(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Current-state user table: install attributes, first/last seen attributes, lifetime totals, day-N flags."""
    ev = clean_events(
        events,
        ["distinct_id", "date", "mp_event_name", "res_timestamp", "counter_per_session_game_side", "mp_country_code",
         "device_id", "price_usd", "price_original", "revenue", "chapter"],
    )
    purchase = F.col("mp_event_name") == PURCHASE
    per_user = ev.groupBy("distinct_id").agg(
        first_value("mp_country_code").alias("_fc"),
        last_value("mp_country_code").alias("_lc"),
        first_value("device_id").alias("_fd"),
        last_value("device_id").alias("_ld"),
        F.max("res_timestamp").alias("_last_ts"),
        F.sum(F.when(purchase & not_test_price(), F.coalesce("price_usd", F.lit(0.0)))
              .when(F.col("mp_event_name") == AD_REVENUE, F.coalesce("revenue", F.lit(0.0))).otherwise(0.0)).alias("_ltv"),
        F.count(F.when(purchase, True)).alias("_purchases"),
        F.min(F.when(purchase, F.col("res_timestamp"))).alias("_first_purchase"),
        last_value("chapter").alias("_last_chapter"),
    )
    days = ev.select("distinct_id", "date").distinct().join(installs.select("distinct_id", "install_date"), "distinct_id")
    flags = days.groupBy("distinct_id").agg(
        *[F.max(F.when(F.datediff("date", "install_date") == n, 1).otherwise(0)).alias(f"d{n}_retention") for n in (1, 7, 30)]
    )
    u = installs.join(per_user, "distinct_id", "left").join(flags, "distinct_id", "left")
    return u.select(
        "distinct_id",
        "install_date",
        "mediasource",
        "platform",
        F.coalesce("_fc", "country").alias("first_country"),
        F.coalesce("_lc", "country").alias("last_country"),
        F.coalesce("_fd", "device_id").alias("first_device_id"),
        F.coalesce("_ld", "device_id").alias("last_device_id"),
        event_time("_last_ts").alias("last_event_time"),
        F.coalesce("_ltv", F.lit(0.0)).alias("ltv_revenue"),
        F.coalesce("_purchases", F.lit(0)).cast("long").alias("purchases"),
        event_time("_first_purchase").alias("first_purchase_time"),
        whole("_last_chapter").alias("last_chapter"),
        *[F.coalesce(f"d{n}_retention", F.lit(0)).cast("int").alias(f"d{n}_retention") for n in (1, 7, 30)],
    )


def segment_features(events: DataFrame, as_of, last_days: int = 14) -> DataFrame:
    """Median spend over the latest 14 spending days, spending days, last whole chapter, idle days."""
    d = lit_date(as_of)
    ev = clean_events(events.filter(F.col("date") < d), USER_DAY_COLS)
    daily = ev.groupBy("distinct_id", "date").agg(
        F.sum(spend_credits()).alias("spend"), F.max(whole("chapter")).alias("_ch")
    )
    spending = daily.filter(F.col("spend") > 0)
    # Rank spending days newest first; a user has at most one row per calendar day,
    # so each partition holds at most the number of days in the table.
    w = Window.partitionBy("distinct_id").orderBy(F.col("date").desc())
    recent = spending.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= last_days)
    med = recent.groupBy("distinct_id").agg(F.median("spend").alias("median_14"))
    counts = spending.groupBy("distinct_id").agg(F.count(F.lit(1)).alias("spend_days"))
    base = daily.groupBy("distinct_id").agg(F.max("_ch").alias("last_chapter"), F.max("date").alias("_last"))
    out = base.join(med, "distinct_id", "left").join(counts, "distinct_id", "left")
    return out.select(
        "distinct_id",
        "median_14",
        F.coalesce("spend_days", F.lit(0)).cast("long").alias("spend_days"),
        F.col("last_chapter").cast("long").alias("last_chapter"),
        F.datediff(d, F.col("_last")).alias("days_idle"),
    )


def assign_segments(features: DataFrame, min_days: int = 1, max_idle: int = 45) -> DataFrame:
    """Five spend segments by median spend, spending days and chapter; ``default`` otherwise."""
    m, n, ch = F.col("median_14"), F.col("spend_days"), F.col("last_chapter")
    eligible = (n >= min_days) & (F.col("days_idle") <= max_idle)
    seg = (
        F.when(~eligible | eligible.isNull(), F.lit("default"))
        .when((m > 5500) & (n > 4), F.when(ch < 12, "whale_early").otherwise("whale_late"))
        .when(m.between(3500, 5500) & (n > 4), F.when(ch < 12, "dolphin_early").otherwise("dolphin_late"))
        .when((m < 3500) & (ch >= 12), F.lit("minnow_late"))
        .otherwise(F.lit("default"))
    )
    return features.select("distinct_id", seg.alias("segment"))
