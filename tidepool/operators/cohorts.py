"""Acquisition cohorts: the cohort cube and the reports read from it.

The cube has one row per install group and horizon N.  A group is
``(install_date, platform, country, mediasource, campaign_name)``; NULL is a
value of its own.  Revenue and payers are cumulative through day N after
install, retention means active on day N exactly.

Plan shape: events are de-duplicated and reduced to one row per (user, day
after install) before anything else, then to one row per (group, day).  Only
that small table is expanded to the 20 horizons with ``explode`` (no join),
so the event log is shuffled once, by user, with map-side partial sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import (
    HORIZONS,
    as_date,
    lit_date,
    ne_safe,
    not_test_price,
    pct,
    ratio,
    week_start_sunday,
)
from tidepool.operators import periods

GROUP = ("install_date", "platform", "country", "mediasource", "campaign_name")
MEASURES = ("installs", "cost", "revenue", "payers", "retained", "retained_payers")
CUBE_COLUMNS = (*GROUP, "horizon", *MEASURES)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on keys where NULL equals NULL; the result keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) if how == "full" else F.col(k) for k in keys],
        *[c for c in out.columns if c not in keys and not c.startswith("_r_")],
    )


def cohort_users(installs: DataFrame, as_of) -> DataFrame:
    return installs.filter(F.col("install_date") < lit_date(as_of)).select("distinct_id", *GROUP)


def spend_by_group(spend: DataFrame, as_of=None) -> DataFrame:
    """Daily cost per group (exact duplicate spend rows count once)."""
    s = spend.dropDuplicates()
    if as_of is not None:
        s = s.filter(F.col("date") < lit_date(as_of))
    return s.groupBy(F.col("date").alias("install_date"), "platform", "country", "mediasource", "campaign_name").agg(
        F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"),
        F.sum(F.coalesce("rt_cost", F.lit(0.0))).alias("rt_cost"),
        F.max(F.col("net_share") == "fixed_15").alias("net_share_fixed_15"),
    )


def user_days(users: DataFrame, events: DataFrame) -> DataFrame:
    """One row per (user, day k >= 0 after install): amounts and a paid flag.  The log is summed up by day first."""
    counts = not_test_price() & ne_safe("currency", "UAH") & F.col("price_usd").isNotNull()
    days = periods.user_days(events, counts).join(users.select("distinct_id", "install_date"), "distinct_id")
    days = days.withColumn("k", F.datediff("date", "install_date")).filter(F.col("k") >= 0)
    return days.select("distinct_id", "k", (F.col("purchase_revenue") + F.col("ad_revenue")).alias("amount"), F.col("paid").alias("paid_day"))


def group_days(users: DataFrame, days: DataFrame) -> DataFrame:
    """(group, k) sums: revenue, first-time payers, active users, active lifetime payers."""
    per_user = days.groupBy("distinct_id").agg(F.min(F.when(F.col("paid_day"), F.col("k"))).alias("first_pay_k"))
    d = days.join(per_user, "distinct_id").join(users, "distinct_id")
    return d.groupBy(*GROUP, "k").agg(
        F.sum("amount").alias("amount"),
        F.count(F.when(F.col("k") == F.col("first_pay_k"), True)).alias("first_payers"),
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("first_pay_k").isNotNull(), True)).alias("active_payers"),
    )


def build_cube(installs: DataFrame, events: DataFrame, spend: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """The cohort cube with extra measures used by the reports.

    Besides the published measures it carries ``rt_cost``, ``lifetime_revenue``
    (all days k >= 0), ``lifetime_payers`` and ``net_share_fixed_15``.
    """
    users = cohort_users(installs, as_of)
    gd = group_days(users, user_days(users, events))
    hz = F.array(*[F.lit(h) for h in horizons])
    per_h = gd.select(
        *GROUP,
        "k",
        "amount",
        "first_payers",
        "active",
        "active_payers",
        F.explode(F.filter(hz, lambda n: n >= F.col("k"))).alias("horizon"),
    )
    measured = per_h.groupBy(*GROUP, "horizon").agg(
        F.sum("amount").alias("revenue"),
        F.sum("first_payers").alias("payers"),
        F.sum(F.when(F.col("k") == F.col("horizon"), F.col("active")).otherwise(0)).alias("retained"),
        F.sum(F.when(F.col("k") == F.col("horizon"), F.col("active_payers")).otherwise(0)).alias("retained_payers"),
    )
    lifetime = gd.groupBy(*GROUP).agg(
        F.sum("amount").alias("lifetime_revenue"), F.sum("first_payers").alias("lifetime_payers")
    )
    sizes = users.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("installs"))
    groups = _null_safe_join(sizes, spend_by_group(spend, as_of), GROUP, "full")
    groups = _null_safe_join(groups, lifetime, GROUP, "left")
    base = groups.select("*", F.explode(hz).alias("horizon"))
    cube = _null_safe_join(base, measured, (*GROUP, "horizon"), "left")
    return cube.select(
        *GROUP,
        F.col("horizon").cast("int").alias("horizon"),
        F.coalesce("installs", F.lit(0)).cast("long").alias("installs"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        F.coalesce("retained_payers", F.lit(0)).cast("long").alias("retained_payers"),
        F.coalesce("rt_cost", F.lit(0.0)).alias("rt_cost"),
        F.coalesce("lifetime_revenue", F.lit(0.0)).alias("lifetime_revenue"),
        F.coalesce("lifetime_payers", F.lit(0)).cast("long").alias("lifetime_payers"),
        F.coalesce("net_share_fixed_15", F.lit(False)).alias("net_share_fixed_15"),
    )


def publish_cube(cube: DataFrame) -> DataFrame:
    return cube.select(*CUBE_COLUMNS)


# ---------------------------------------------------------------- reports ---


def cohort_spend(cube: DataFrame, as_of, dims: Sequence[str] = ("platform", "mediasource"), add_rt_cost: bool = False) -> DataFrame:
    """Cost, installs, CPI, daily averages and youngest-cohort age per group."""
    h0 = cube.filter(F.col("horizon") == 0)
    cost = F.col("cost") + (F.col("rt_cost") if add_rt_cost else F.lit(0.0))
    g = h0.groupBy(*dims).agg(
        F.sum("installs").cast("long").alias("installs"),
        F.sum(cost).alias("cost"),
        F.count_distinct("install_date").alias("_days"),
        F.max("install_date").alias("_latest"),
    )
    return g.select(
        *dims,
        "installs",
        "cost",
        ratio(F.col("cost"), F.col("installs")).alias("cpi"),
        ratio(F.col("cost"), F.col("_days")).alias("avg_daily_cost"),
        ratio(F.col("installs"), F.col("_days")).alias("avg_daily_installs"),
        F.datediff(lit_date(as_of), F.col("_latest")).alias("diff_from_today"),
    )


def net_revenue(method: str = "actual") -> Column:
    """Revenue column under a net-share method: ``fixed_15`` keeps 85 % on rows marked so."""
    if method == "fixed_15":
        return F.when(F.col("net_share_fixed_15"), F.col("revenue") * 0.85).otherwise(F.col("revenue"))
    return F.col("revenue")


def cohort_roas(cube: DataFrame, dims: Sequence[str] = ("mediasource",), net_share_method: str = "actual") -> DataFrame:
    g = cube.groupBy(*dims, "horizon").agg(F.sum("cost").alias("cost"), F.sum(net_revenue(net_share_method)).alias("revenue"))
    return g.select(*dims, "horizon", "cost", "revenue", ratio(F.col("revenue"), F.col("cost")).alias("roas"))


def payer_conversion(cube: DataFrame, dims: Sequence[str] = ("platform", "mediasource")) -> DataFrame:
    g = cube.groupBy(*dims, "horizon").agg(
        F.sum("installs").cast("long").alias("installs"), F.sum("payers").cast("long").alias("payers")
    )
    g = g.filter((F.col("installs") > 0) | (F.col("payers") > 0))
    return g.select(*dims, "horizon", "installs", "payers", pct(F.col("payers"), F.col("installs")).alias("payer_pct"))


def cohort_retention(cube: DataFrame, dims: Sequence[str] = ("platform", "country")) -> DataFrame:
    g = cube.groupBy(*dims, "horizon").agg(
        F.sum("installs").cast("long").alias("installs"), F.sum("retained").cast("long").alias("retained")
    )
    g = g.filter(F.col("installs") > 0)
    return g.select(*dims, "horizon", "installs", "retained", pct(F.col("retained"), F.col("installs")).alias("retention_pct"))


def payer_retention(cube: DataFrame, dims: Sequence[str] = ("mediasource",)) -> DataFrame:
    g = cube.groupBy(*dims, "horizon").agg(
        F.sum("retained_payers").cast("long").alias("retained_payers"),
        F.sum("lifetime_payers").cast("long").alias("lifetime_payers"),
    )
    return g.select(
        *dims,
        "horizon",
        "retained_payers",
        "lifetime_payers",
        pct(F.col("retained_payers"), F.col("lifetime_payers")).alias("payer_retention_pct"),
    )


def cohort_cpa(cube: DataFrame, dims: Sequence[str] = ("campaign_name",)) -> DataFrame:
    g = cube.groupBy(*dims, "horizon").agg(F.sum("cost").alias("cost"), F.sum("payers").cast("long").alias("payers"))
    return g.select(*dims, "horizon", "cost", "payers", ratio(F.col("cost"), F.col("payers")).alias("cpa"))


def ua_report(cube: DataFrame, dims: Sequence[str] = ("mediasource",), days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """One row per group: installs, cost, CPI and ROAS, payer %, retention %, CPA at chosen days."""
    aggs = [
        F.sum(F.when(F.col("horizon") == 0, F.col("installs"))).cast("long").alias("installs"),
        F.sum(F.when(F.col("horizon") == 0, F.col("cost"))).alias("cost"),
    ]
    for n in days:
        at = F.col("horizon") == n
        aggs += [
            F.sum(F.when(at, F.col("revenue"))).alias(f"_rev{n}"),
            F.sum(F.when(at, F.col("payers"))).alias(f"_pay{n}"),
            F.sum(F.when(at, F.col("retained"))).alias(f"_ret{n}"),
        ]
    g = cube.filter(F.col("horizon").isin(0, *days)).groupBy(*dims).agg(*aggs)
    cols = [*dims, "installs", "cost", ratio(F.col("cost"), F.col("installs")).alias("cpi")]
    cols += [ratio(F.col(f"_rev{n}"), F.col("cost")).alias(f"roas_d{n}") for n in days]
    cols += [pct(F.col(f"_pay{n}"), F.col("installs")).alias(f"payer_pct_d{n}") for n in days]
    cols += [pct(F.col(f"_ret{n}"), F.col("installs")).alias(f"retention_d{n}") for n in days]
    cols += [ratio(F.col("cost"), F.col(f"_pay{n}")).alias(f"cpa_d{n}") for n in days]
    return g.select(*cols).orderBy(F.col("cost").desc_nulls_last())


def cohort_series(cube: DataFrame, as_of, grain: str = "week") -> DataFrame:
    """ROAS per period and horizon, masked while the youngest cohort is younger than N.

    Horizon -1 is lifetime (all days), which is never masked.
    """
    if grain == "week":
        period = week_start_sunday("install_date")
    elif grain == "month":
        period = F.trunc("install_date", "month")
    else:
        period = F.col("install_date")
    life = cube.filter(F.col("horizon") == 0).select(
        "install_date", F.lit(-1).alias("horizon"), "cost", F.col("lifetime_revenue").alias("revenue")
    )
    rows = cube.select("install_date", "horizon", "cost", "revenue").unionByName(life)
    g = rows.groupBy(period.alias("week_start"), "horizon").agg(
        F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"), F.max("install_date").alias("_latest")
    )
    diff = F.datediff(lit_date(as_of), F.col("_latest"))
    roas = ratio(F.col("revenue"), F.col("cost"))
    return g.select(
        "week_start",
        F.col("horizon").cast("int").alias("horizon"),
        "cost",
        "revenue",
        diff.alias("diff_from_today"),
        F.when((F.col("horizon") < 0) | (diff >= F.col("horizon")), roas).alias("roas"),
    )


def matured_total(cube: DataFrame, as_of) -> DataFrame:
    """Total ROAS per horizon over install dates old enough to have reached it."""
    complete = F.datediff(lit_date(as_of), F.col("install_date")) >= F.col("horizon")
    g = cube.groupBy("horizon").agg(
        F.coalesce(F.sum(F.when(complete, F.col("cost"))), F.lit(0.0)).alias("matured_cost"),
        F.coalesce(F.sum(F.when(complete, F.col("revenue"))), F.lit(0.0)).alias("matured_revenue"),
    )
    return g.select(
        "horizon",
        "matured_cost",
        "matured_revenue",
        F.coalesce(ratio(F.col("matured_revenue"), F.col("matured_cost")), F.lit(0.0)).alias("matured_roas"),
    )


def test_campaigns(spend: DataFrame) -> DataFrame:
    """Campaign names with any spend row marked as a test campaign."""
    return spend.filter(F.col("is_test_campaign")).select("campaign_name").distinct()


def apply_cohort_filter(
    cube: DataFrame,
    spend: DataFrame,
    as_of,
    date_range=None,
    platforms: Sequence[str] = (),
    countries: Sequence[str] = (),
    mediasources: Sequence[str] = (),
    is_test_campaign: bool | None = False,
) -> DataFrame:
    """Dashboard filter: inclusive date range, in-lists (empty = all), three-state test switch.

    The install date equal to ``as_of`` (today) is always excluded.
    """
    out = cube.filter(F.col("install_date") != lit_date(as_of))
    if date_range is not None:
        lo, hi = date_range
        out = out.filter(F.col("install_date").between(lit_date(lo), lit_date(hi)))
    for col, values in (("platform", platforms), ("country", countries), ("mediasource", mediasources)):
        if values:
            out = out.filter(F.col(col).isin(list(values)))
    if is_test_campaign is not None:
        tests = test_campaigns(spend)
        out = out.join(tests, "campaign_name", "left_anti" if is_test_campaign is False else "left_semi")
    return out


def filtered_roas(cube: DataFrame, dims: Sequence[str] = ("mediasource",)) -> DataFrame:
    g = cube.groupBy(*dims, "horizon").agg(
        F.sum("installs").cast("long").alias("installs"), F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue")
    )
    return g.select(*dims, "horizon", "installs", "cost", "revenue", ratio(F.col("revenue"), F.col("cost")).alias("roas"))


def month_spend_projection(spend: DataFrame, as_of) -> DataFrame:
    """Month-to-date cost per active day times the days in the month, per media source."""
    day = F.date_sub(lit_date(as_of), 1)
    month_start = F.trunc(day, "month")
    s = spend.dropDuplicates().filter((F.col("date") >= month_start) & (F.col("date") < lit_date(as_of)))
    g = s.groupBy("mediasource").agg(
        F.sum(F.coalesce("cost", F.lit(0.0))).alias("mtd_cost"), F.count_distinct("date").alias("active_days")
    )
    days_in_month = F.dayofmonth(F.last_day(day))
    projected = F.col("mtd_cost") / F.col("active_days") * days_in_month
    return g.select(
        "mediasource",
        "mtd_cost",
        "active_days",
        F.round(projected.cast("decimal(38,10)"), 2).cast("double").alias("projected_cost"),
    )


def last_full_month(as_of) -> tuple[Column, Column]:
    start = F.add_months(F.trunc(lit_date(as_of), "month"), -1)
    return start, F.last_day(start)


def period_report(spend: DataFrame, installs: DataFrame, as_of) -> DataFrame:
    """Cost, installs and CPI per media source over the last full calendar month."""
    start, end = last_full_month(as_of)
    s = (
        spend.dropDuplicates()
        .filter(F.col("date").between(start, end))
        .groupBy("mediasource")
        .agg(F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"))
    )
    i = installs.filter(F.col("install_date").between(start, end)).groupBy("mediasource").agg(
        F.count(F.lit(1)).alias("installs")
    )
    j = _null_safe_join(s, i, ["mediasource"], "full")
    return j.select(
        "mediasource",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("installs", F.lit(0)).cast("long").alias("installs"),
        ratio(F.coalesce("cost", F.lit(0.0)), F.coalesce("installs", F.lit(0))).alias("cpi"),
    )


def facet_values(installs: DataFrame, min_default_users: int = 10_000) -> DataFrame:
    """Filter choices for install version and media source, with the default version flagged."""
    v = installs.filter(F.col("install_version").isNotNull()).groupBy("install_version").agg(
        F.count(F.lit(1)).alias("users")
    )
    # One row per app release: a small table, so an unpartitioned window is fine here.
    best = F.max(F.when(F.col("users") > min_default_users, F.col("install_version"))).over(Window.partitionBy())
    versions = v.withColumn("_best", best).select(
        F.lit("install_version").alias("facet"),
        F.format_string("%.3f", F.col("install_version")).alias("value"),
        F.col("users").cast("long").alias("users"),
        F.coalesce(F.col("install_version") == F.col("_best"), F.lit(False)).alias("is_default"),
    )
    sources = (
        installs.filter(F.col("mediasource").isNotNull())
        .groupBy("mediasource")
        .agg(F.count(F.lit(1)).alias("users"))
        .select(
            F.lit("mediasource").alias("facet"),
            F.col("mediasource").alias("value"),
            F.col("users").cast("long").alias("users"),
            F.lit(False).alias("is_default"),
        )
    )
    return versions.unionByName(sources)


def cohort_trends(cube: DataFrame, as_of) -> DataFrame:
    """Payer conversion, retention and payer retention per week of install and horizon.

    A percentage is NULL while the week's youngest cohort is younger than the horizon; the counts are always there.
    """
    counts = ("installs", "payers", "retained", "retained_payers", "lifetime_payers")
    g = cube.groupBy(week_start_sunday("install_date").alias("week_start"), "horizon").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts], F.datediff(lit_date(as_of), F.max("install_date")).alias("diff_from_today")
    )
    shares = {"payer_pct": ("payers", "installs"), "retention_pct": ("retained", "installs"), "payer_retention_pct": ("retained_payers", "lifetime_payers")}
    old_enough = F.col("diff_from_today") >= F.col("horizon")
    return g.select("*", *[F.when(old_enough, pct(F.col(part), F.col(whole))).alias(name) for name, (part, whole) in shares.items()])


def review_periods(as_of, weeks: int, month: str) -> dict[str, tuple[dt.date, dt.date]]:
    """First and last date of the last full month, of the last ``weeks`` weeks from a Sunday on, and of a month like 2025-09."""
    today = as_date(as_of)
    sunday = today - dt.timedelta(days=(today.weekday() + 1) % 7)
    before = lambda first: first - dt.timedelta(days=1)
    last = before(today.replace(day=1))
    named = as_date(f"{month}-01")
    return {
        "last_month": (last.replace(day=1), last),
        "last_weeks": (sunday - dt.timedelta(weeks=weeks), before(today)),
        "named_month": (named, before((named + dt.timedelta(days=31)).replace(day=1))),
    }


def period_review(cube: DataFrame, periods_of_review: dict[str, tuple[dt.date, dt.date]], horizon: int = 7) -> DataFrame:
    """ROAS and retention per period and media source; periods may overlap, and each counts its dates in full.

    ``cube`` needs the horizon only.  Young cohorts count with what they have reached.
    """
    inside = [F.when(F.col("install_date").between(lit_date(first), lit_date(last)), F.lit(name)) for name, (first, last) in periods_of_review.items()]
    rows = cube.where(F.col("horizon") == horizon).withColumn("period", F.explode(F.array_compact(F.array(*inside))))
    g = rows.groupBy("period", "mediasource").agg(
        F.sum("installs").cast("long").alias("installs"), *[F.sum(c).alias(c) for c in ("cost", "revenue", "lifetime_revenue", "retained")]
    )
    return g.select(
        "period", "mediasource", "installs", "cost",
        ratio(F.col("revenue"), F.col("cost")).alias(f"roas_d{horizon}"),
        ratio(F.col("lifetime_revenue"), F.col("cost")).alias("roas_lifetime"),
        pct(F.col("retained"), F.col("installs")).alias(f"retention_d{horizon}_pct"),
    )
