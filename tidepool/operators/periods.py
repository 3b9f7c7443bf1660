"""Measures over dates and over periods that overlap, all from one row for each user and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import AD_REVENUE, PURCHASE, not_test_price, ratio, row_fingerprint
from tidepool.functions.joins import small_or_shuffled


def user_days(events: DataFrame, counts_as_paid: Column | None = None) -> DataFrame:
    """distinct_id, date, whether the user paid that day, ``purchase_revenue`` and ``ad_revenue``.

    Exact duplicate rows count once.  Only rows with an amount need to be told apart for that; all others of a user and day
    collapse before the first shuffle.
    """
    bought = (F.col("mp_event_name") == PURCHASE) & (not_test_price() if counts_as_paid is None else counts_as_paid)
    earned = F.col("mp_event_name") == AD_REVENUE
    rows = events.select(
        "distinct_id",
        "date",
        F.when(bought | earned, F.struct("res_timestamp", row_fingerprint(events).alias("row"))).alias("own"),
        bought.alias("bought"),
        F.when(bought, F.col("price_usd")).when(earned, F.col("revenue")).alias("amount"),
    )
    once = rows.groupBy("distinct_id", "date", "own").agg(F.bool_or("bought").alias("bought"), F.max("amount").alias("amount"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0.0))
    return once.groupBy("distinct_id", "date").agg(
        F.bool_or("bought").alias("paid"), total(F.col("bought")).alias("purchase_revenue"), total(~F.col("bought")).alias("ad_revenue")
    )


def liveops_performance(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Users, payers and revenue of each calendar entry with an end, while it ran and in the equally long time before.

    Entries overlap, and each counts its days in full.  Its days meet the user-day table by date, so the log is read once.
    """
    key = ["page_id", "date_start", "date_end"]
    entries = calendar.where("date_end >= date_start").select(*key).distinct()
    before = F.date_sub("date_start", F.datediff("date_end", "date_start") + 1)
    days = entries.select(*key, F.explode(F.sequence(before, F.col("date_end"))).alias("date"))
    met = user_days(events).join(small_or_shuffled(days), "date").withColumn("during", F.col("date") >= F.col("date_start"))
    met = met.groupBy(*key, "during", "distinct_id").agg(F.bool_or("paid").alias("paid"), F.sum(F.col("purchase_revenue") + F.col("ad_revenue")).alias("revenue"))
    measures = []
    for prefix, phase in (("", F.col("during")), ("before_", ~F.col("during"))):
        measures += [F.count_if(phase).alias(f"{prefix}active_users"), F.count_if(phase & F.col("paid")).alias(f"{prefix}payers")]
        measures.append(F.sum(F.when(phase, F.col("revenue"))).alias(f"{prefix}revenue"))
    found = entries.join(met.groupBy(*key).agg(*measures), key, "left").fillna(0)
    return found.withColumn("revenue_change", ratio(F.col("revenue"), F.col("before_revenue")) - 1)


def daily_kpis(events: DataFrame, users: DataFrame, until) -> DataFrame:
    """Per date before ``until``: active users, installs, revenue and revenue per active user of ``users``.

    ``users`` has distinct_id, install_date, ``suspect`` and ``listed``.  Suspects are no active users and no installs; only
    those listed lose their revenue, and the users that it is divided by.
    """
    paid = not_test_price() & ~F.col("currency").eqNullSafe("UAH")
    active = user_days(events.where(F.col("date") < until), paid).join(users, "distinct_id")
    kept = lambda c: F.sum(F.when(~F.col("listed"), F.col(c)).otherwise(0.0))
    active = active.groupBy("date").agg(
        F.count_if(~F.col("suspect")).alias("dau"), kept("purchase_revenue").alias("purchase_revenue"), kept("ad_revenue").alias("ad_revenue"), F.count_if(~F.col("listed")).alias("shared_by")
    )
    installs = users.where(F.col("install_date") < until).groupBy(F.col("install_date").alias("date")).agg(F.count_if(~F.col("suspect")).alias("installs"))
    days = active.join(installs, "date", "full").fillna(0)
    arpdau = F.round(ratio(F.col("purchase_revenue") + F.col("ad_revenue"), F.col("shared_by")), 4)
    return days.select("date", "dau", "installs", "purchase_revenue", "ad_revenue", arpdau.alias("arpdau"))
