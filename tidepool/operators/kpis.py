"""Product KPIs: active users, revenue, retention, engagement and breakdowns.

All are one or two aggregation levels over the event log; exact distinct
counts use ``count_distinct`` after a user-level pre-aggregation where that
keeps the shuffle small, and ``approx_count_distinct`` (HyperLogLog++) for
the dashboard variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import (
    AD_REVENUE,
    PURCHASE,
    SESSION_START,
    clean_events,
    lit_date,
    not_test_price,
    pct,
    ratio,
)


def active_users(events: DataFrame, as_of) -> DataFrame:
    """DAU per date up to ``as_of``; WAU (8 dates) and MAU (31 dates) ending at ``as_of``."""
    d = lit_date(as_of)
    days = events.filter(F.col("date") <= d).select("date", "distinct_id").distinct()
    dau = days.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    window = days.filter(F.col("date") >= F.date_sub(d, 30)).groupBy("distinct_id").agg(F.max("date").alias("last"))
    totals = window.agg(
        F.count(F.when(F.col("last") >= F.date_sub(d, 7), True)).alias("wau"), F.count(F.lit(1)).alias("mau")
    )
    # ``totals`` is a single aggregate row; attach it to every date as a scalar.
    one = F.lit(1).alias("_one")
    return dau.select("*", one).join(F.broadcast(totals.select("*", one)), "_one").select("date", "dau", "wau", "mau")


def approx_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return events.groupBy("date").agg(F.approx_count_distinct("distinct_id", rsd).alias("dau_approx"))


def stickiness(events: DataFrame, as_of) -> DataFrame:
    d = lit_date(as_of)
    users = (
        events.filter((F.col("date") >= F.date_sub(d, 30)) & (F.col("date") <= F.date_sub(d, 1)))
        .groupBy("distinct_id")
        .agg(F.max("date").alias("last"))
    )
    g = users.agg(
        F.count(F.when(F.col("last") == F.date_sub(d, 1), True)).alias("dau"), F.count(F.lit(1)).alias("mau")
    )
    return g.select("dau", "mau", ratio(F.col("dau"), F.col("mau")).alias("stickiness"))


def daily_revenue(events: DataFrame) -> DataFrame:
    ev = clean_events(events, ["distinct_id", "date", "mp_event_name", "price_usd", "price_original", "revenue"])
    g = ev.groupBy("date").agg(
        F.coalesce(
            F.sum(F.when((F.col("mp_event_name") == PURCHASE) & not_test_price(), F.coalesce("price_usd", F.lit(0.0)))),
            F.lit(0.0),
        ).alias("purchase_revenue"),
        F.coalesce(F.sum(F.when(F.col("mp_event_name") == AD_REVENUE, F.col("revenue"))), F.lit(0.0)).alias("ad_revenue"),
        F.count_distinct("distinct_id").alias("dau"),
    )
    total = F.col("purchase_revenue") + F.col("ad_revenue")
    return g.select(
        "date",
        "purchase_revenue",
        "ad_revenue",
        total.alias("total_revenue"),
        "dau",
        F.round(total / F.col("dau"), 4).alias("arpdau"),
    )


def installs_activation(installs: DataFrame, events: DataFrame, final_step: str = "ftue_step_8") -> DataFrame:
    done = events.filter(F.col("mp_event_name") == final_step).select("distinct_id", F.col("date").alias("install_date")).distinct()
    u = installs.select("distinct_id", "install_date").join(
        done.withColumn("_a", F.lit(1)), ["distinct_id", "install_date"], "left"
    )
    g = u.groupBy("install_date").agg(F.count(F.lit(1)).alias("new_users"), F.count("_a").alias("activated"))
    return g.select("install_date", "new_users", "activated", pct(F.col("activated"), F.col("new_users")).alias("activation_pct"))


def day_n_retention(installs: DataFrame, events: DataFrame, as_of, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    d = lit_date(as_of)
    users = installs.select("distinct_id", "install_date")
    active = events.select("distinct_id", "date").distinct()
    offsets = (
        active.join(users, "distinct_id")
        .select("distinct_id", "install_date", F.datediff("date", "install_date").alias("day_n"))
        .filter(F.col("day_n").isin(list(days)))
    )
    cohort = users.groupBy("install_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    kept = offsets.groupBy("install_date", "day_n").agg(F.count_distinct("distinct_id").alias("retained"))
    grid = cohort.select("*", F.explode(F.array(*[F.lit(n) for n in days])).alias("day_n"))
    grid = grid.filter(F.col("install_date") < F.date_sub(d, F.col("day_n")))
    j = grid.join(kept, ["install_date", "day_n"], "left")
    return j.select(
        "install_date",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        pct(F.coalesce("retained", F.lit(0)), F.col("cohort_size")).alias("retention_pct"),
    )


def rolling_retention(events: DataFrame, as_of) -> DataFrame:
    d = lit_date(as_of)
    base = F.col("date").between(F.date_sub(d, 14), F.date_sub(d, 8))
    after = (F.col("date") >= F.date_sub(d, 7)) & (F.col("date") < d)
    u = (
        events.filter(base | after)
        .groupBy("distinct_id")
        .agg(F.max(base.cast("int")).alias("b"), F.max(after.cast("int")).alias("a"))
        .filter(F.col("b") == 1)
    )
    g = u.agg(F.count(F.lit(1)).alias("base_users"), F.sum("a").cast("long").alias("returned_users"))
    return g.select(
        "base_users",
        F.coalesce("returned_users", F.lit(0)).cast("long").alias("returned_users"),
        ratio(F.col("returned_users"), F.col("base_users")).alias("rolling_retention"),
    )


def retention_matrix(installs: DataFrame, events: DataFrame) -> DataFrame:
    users = installs.select("distinct_id", F.trunc("install_date", "month").alias("signup_month"))
    active = events.select("distinct_id", "date").distinct()
    j = active.join(users, "distinct_id").select(
        "distinct_id", "signup_month", F.datediff("date", "signup_month").alias("day_offset")
    ).filter(F.col("day_offset") >= 0)
    g = j.groupBy("signup_month", "day_offset").agg(F.count_distinct("distinct_id").alias("active_users"))
    size = users.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return g.join(size, "signup_month").select(
        "signup_month", F.col("day_offset").cast("int").alias("day_offset"), "active_users", "cohort_size"
    )


def engagement(events: DataFrame, power_events: int = 100) -> DataFrame:
    ev = clean_events(events, ["distinct_id", "date", "mp_event_name", "res_timestamp"])
    ud = ev.groupBy("distinct_id", "date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("mp_event_name") == SESSION_START, True)).alias("sessions"),
        ((F.max("res_timestamp") - F.min("res_timestamp")) / 60000.0).alias("span"),
    )
    g = ud.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("events").alias("_events"),
        F.avg(F.when(F.col("span") > 0, F.col("span"))).alias("avg_span_minutes"),
        F.count(F.when(F.col("events") > power_events, True)).alias("power_users"),
    )
    return g.select(
        "date",
        "active_users",
        "sessions",
        (F.col("_events") / F.col("active_users")).alias("events_per_user"),
        "avg_span_minutes",
        "power_users",
    )


def user_values(events: DataFrame) -> DataFrame:
    """Per user: real purchase revenue, ad revenue, payer flag and event count (duplicates once)."""
    ev = clean_events(events, ["distinct_id", "date", "mp_event_name", "price_usd", "price_original", "revenue"])
    purchase = (F.col("mp_event_name") == PURCHASE) & not_test_price()
    return ev.groupBy("distinct_id").agg(
        F.coalesce(F.sum(F.when(purchase, F.col("price_usd"))), F.lit(0.0)).alias("purchase_value"),
        F.coalesce(F.sum(F.when(F.col("mp_event_name") == AD_REVENUE, F.col("revenue"))), F.lit(0.0)).alias("ad_value"),
        F.max(purchase).alias("is_payer"),
        F.count(F.lit(1)).alias("events"),
    )


def user_value(installs: DataFrame, events: DataFrame) -> DataFrame:
    v = user_values(events)
    u = installs.select("distinct_id", F.trunc("install_date", "month").alias("signup_month")).join(v, "distinct_id", "left")
    ltv = F.coalesce("purchase_value", F.lit(0.0)) + F.coalesce("ad_value", F.lit(0.0))
    payer = F.coalesce("is_payer", F.lit(False))
    g = u.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(payer, True)).alias("payers"),
        F.sum(ltv).alias("total_revenue"),
        F.sum(F.when(payer, F.col("purchase_value"))).alias("_payer_rev"),
    )
    return g.select(
        "signup_month",
        "users",
        "payers",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("users")).alias("arpu"),
        ratio(F.col("_payer_rev"), F.col("payers")).alias("arppu"),
    )


def user_distribution(installs: DataFrame, events: DataFrame, as_of, top: int = 20) -> DataFrame:
    d = lit_date(as_of)
    v = user_values(events)
    recent = (
        events.filter((F.col("date") >= F.date_sub(d, 7)) & (F.col("date") < d))
        .select("distinct_id")
        .distinct()
        .withColumn("_r", F.lit(1))
    )
    u = installs.select("distinct_id", "country").join(v, "distinct_id", "left").join(recent, "distinct_id", "left")
    g = u.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.count("_r").alias("active_7d"),
        F.avg(F.coalesce("purchase_value", F.lit(0.0)) + F.coalesce("ad_value", F.lit(0.0))).alias("avg_value"),
    )
    return g.orderBy(F.col("users").desc(), F.col("country").asc_nulls_last()).limit(top)


BREAKDOWNS = (("screen", "impression_screen", "screen_name"), ("error", "client_error", "error_code"), ("purchase", PURCHASE, "currency"))


def event_breakdown(events: DataFrame, breakdowns=BREAKDOWNS) -> DataFrame:
    names = [b[1] for b in breakdowns]
    ev = clean_events(
        events.filter(F.col("mp_event_name").isin(names)),
        ["distinct_id", "date", "mp_event_name", "price_usd", *sorted({b[2] for b in breakdowns})],
    )
    label = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for b, name, col in reversed(breakdowns):
        label = F.when(F.col("mp_event_name") == name, F.lit(b)).otherwise(label)
        value = F.when(F.col("mp_event_name") == name, F.col(col).cast("string")).otherwise(value)
    ev = ev.select("distinct_id", "date", "price_usd", label.alias("breakdown"), value.alias("value"))
    return ev.groupBy("breakdown", "date", "value").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("distinct_id").alias("users"),
        F.coalesce(F.sum(F.when(F.col("breakdown") == "purchase", F.coalesce("price_usd", F.lit(0.0)))), F.lit(0.0)).alias(
            "value_sum"
        ),
    )


def dedupe_purchases(events: DataFrame) -> DataFrame:
    p = events.filter((F.col("mp_event_name") == PURCHASE) & F.col("purchase_id").isNotNull())
    return p.groupBy("purchase_id", "date").agg(
        F.max("price_usd").alias("price_usd"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("distinct_id").alias("distinct_users"),
    )


def active_versions(
    events: DataFrame, min_users: int = 1000, min_low_payer_users: int = 100, low_payer_countries: Sequence[str] = ("BR", "MX", "IN", "UA")
) -> DataFrame:
    ev = events.filter(F.col("version_float").isNotNull()).select(
        "date", "version_float", "distinct_id", F.col("mp_country_code").isin(list(low_payer_countries)).alias("_low")
    )
    g = ev.groupBy("date", "version_float").agg(
        F.count_distinct("distinct_id").alias("users"),
        F.count_distinct(F.when(F.col("_low"), F.col("distinct_id"))).alias("low_payer_users"),
    )
    return g.filter((F.col("users") > min_users) | (F.col("low_payer_users") > min_low_payer_users))


def economy_value(tasks: DataFrame, item_values: DataFrame, mode2_factor: float = 0.75) -> DataFrame:
    """Value mission tasks from an item price lookup; mean non-zero task value per chapter and version.

    ``tasks``: distinct_id, chapter, version_float, mode_status, item_id, quantity.
    ``item_values``: item_id, value (a small lookup of the game's items).
    """
    v = tasks.join(F.broadcast(item_values), "item_id", "left").withColumn(
        "task_value",
        F.coalesce(F.col("value"), F.lit(0.0))
        * F.col("quantity")
        * F.when(F.col("mode_status") == 2, F.lit(mode2_factor)).otherwise(F.lit(1.0)),
    )
    g = v.groupBy(F.round("chapter").cast("long").alias("chapter"), "version_float").agg(
        F.avg(F.when(F.col("task_value") > 0, F.col("task_value"))).alias("avg_task_value"),
        F.count(F.when(F.col("task_value") > 0, True)).alias("valued_tasks"),
        F.count(F.lit(1)).alias("tasks"),
    )
    return g


def ad_revenue_report(ad_table: DataFrame, as_of, days: int = 7) -> DataFrame:
    d = lit_date(as_of)
    rows = ad_table.filter(F.col("date") >= F.date_sub(d, days))
    return rows.groupBy("date", "ad_format", "country").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("revenue").alias("revenue")
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

