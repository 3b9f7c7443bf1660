"""Onboarding funnels: per-user step flags aggregated by install dimensions.

Every funnel first reduces the event log to one row per user with one 0/1
flag per step (a single partial aggregate keyed by user), so the heavy scan
is shuffled once and everything after it works on users, not events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import FTUE_STEPS, event_time, lit_date, pct, ratio, week_start_sunday

FUNNEL_GROUP = ("install_date", "platform", "mediasource", "country", "install_version")


def step_flags(events: DataFrame, steps: Sequence[str] = FTUE_STEPS) -> DataFrame:
    """One row per user who has any step event: ``s1..sN`` are 1 when reached."""
    ev = events.filter(F.col("mp_event_name").isin(list(steps))).select("distinct_id", "mp_event_name")
    return ev.groupBy("distinct_id").agg(
        *[F.max(F.when(F.col("mp_event_name") == s, 1).otherwise(0)).alias(f"s{i}") for i, s in enumerate(steps, 1)]
    )


def user_steps(installs: DataFrame, events: DataFrame, steps: Sequence[str] = FTUE_STEPS) -> DataFrame:
    """Installed users with their step flags (0 when never reached)."""
    flags = step_flags(events, steps)
    u = installs.join(flags, "distinct_id", "left")
    return u.select(*installs.columns, *[F.coalesce(f"s{i}", F.lit(0)).alias(f"s{i}") for i in range(1, len(steps) + 1)])


def funnel_cube(installs: DataFrame, events: DataFrame, steps: Sequence[str] = FTUE_STEPS) -> DataFrame:
    u = user_steps(installs, events, steps)
    return u.groupBy(*FUNNEL_GROUP).agg(
        F.count(F.lit(1)).alias("total_users"),
        *[F.sum(f"s{i}").cast("long").alias(f"step_{i}_users") for i in range(1, len(steps) + 1)],
    )


def _long_steps(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Unpivot ``step_k_users`` into (step, step_users, prev_users, first_users)."""
    rows = [
        F.struct(
            F.lit(k).alias("step"),
            F.col(f"step_{k}_users").alias("step_users"),
            (F.col(f"step_{k - 1}_users") if k > 1 else F.lit(None).cast("long")).alias("prev_users"),
            F.col("step_1_users").alias("first_users"),
        )
        for k in range(1, n + 1)
    ]
    return df.select(*keys, "total_users", F.explode(F.array(*rows)).alias("_s")).select(
        *keys, "total_users", "_s.*"
    )


def ftue_report(cube: DataFrame, as_of, n: int = 8) -> DataFrame:
    """Per platform and a ``Total`` row: users reaching each step, share of step 1 and of the previous step.

    Read from the funnel cube (already one row per install group), keeping
    install dates before ``as_of``.
    """
    c = cube.filter(F.col("install_date") < lit_date(as_of))
    sums = [F.sum("total_users").cast("long").alias("total_users")] + [
        F.sum(f"step_{k}_users").cast("long").alias(f"step_{k}_users") for k in range(1, n + 1)
    ]
    by_platform = c.groupBy("platform").agg(*sums)
    total = c.agg(*sums).select(F.lit("Total").alias("platform"), "*")
    long = _long_steps(by_platform.unionByName(total), ["platform"], n)
    return long.select(
        "platform",
        F.col("step").cast("int").alias("step"),
        F.coalesce("total_users", F.lit(0)).cast("long").alias("total_users"),
        F.coalesce("step_users", F.lit(0)).cast("long").alias("step_users"),
        pct(F.col("step_users"), F.col("first_users")).alias("pct_of_first"),
        pct(F.col("step_users"), F.col("prev_users")).alias("ratio_to_previous"),
    )


def weighted_funnel(cube: DataFrame, n: int = 8) -> DataFrame:
    """User-weighted step shares per install version, plus a NULL-version total row."""
    c = cube.filter(F.col("platform").isNotNull())
    sums = [F.sum("total_users").cast("long").alias("total_users")] + [
        F.sum(f"step_{k}_users").cast("long").alias(f"step_{k}_users") for k in range(1, n + 1)
    ]
    by_v = c.filter(F.col("install_version").isNotNull()).groupBy("install_version").agg(*sums)
    total = c.agg(*sums).select(F.lit(None).cast("double").alias("install_version"), "*")
    long = _long_steps(by_v.unionByName(total), ["install_version"], n)
    return long.select(
        "install_version",
        F.col("step").cast("int").alias("step"),
        "total_users",
        pct(F.col("step_users"), F.col("first_users")).alias("pct"),
        pct(F.col("step_users"), F.col("prev_users")).alias("ratio"),
    )


def funnel_trend(cube: DataFrame, n: int = 8) -> DataFrame:
    sums = [F.sum("total_users").cast("long").alias("total_users")] + [
        F.sum(f"step_{k}_users").cast("long").alias(f"step_{k}_users") for k in range(1, n + 1)
    ]
    g = cube.groupBy(week_start_sunday("install_date").alias("week_start")).agg(*sums)
    long = _long_steps(g, ["week_start"], n)
    return long.select(
        "week_start",
        F.col("step").cast("int").alias("step"),
        "total_users",
        "step_users",
        pct(F.col("step_users"), F.col("first_users")).alias("pct"),
    )


def install_mix(installs: DataFrame, dim: str = "mediasource") -> DataFrame:
    g = installs.groupBy(F.coalesce(F.col(dim), F.lit("Unknown")).alias(dim)).agg(F.count(F.lit(1)).alias("installs"))
    # One row per media source: a small table, so an unpartitioned window is fine.
    total = F.sum("installs").over(Window.partitionBy())
    return g.select(dim, "installs", pct(F.col("installs"), total).alias("share_pct"))


def step_conversion(events: DataFrame, steps: Sequence[str] = FTUE_STEPS) -> DataFrame:
    """Users at step k = users with events of every step 1..k (order not checked)."""
    f = step_flags(events, steps)
    n = len(steps)
    reach = [F.least(*[F.col(f"s{i}") for i in range(1, k + 1)]) if k > 1 else F.col("s1") for k in range(1, n + 1)]
    g = f.agg(*[F.sum(r).cast("long").alias(f"step_{k}_users") for k, r in enumerate(reach, 1)])
    g = g.withColumn("total_users", F.lit(0))
    long = _long_steps(g, [], n)
    return long.select(
        F.col("step").cast("int").alias("step"),
        F.col("step_users").alias("users"),
        pct(F.col("step_users"), F.col("prev_users")).alias("conversion_pct"),
    )


def funnel_dropoff(events: DataFrame, first: str = "purchase_click", second: str = "purchase_successful", keys: Sequence[str] = ("distinct_id",)) -> DataFrame:
    """Distinct first-step events of users with no second-step event at any time."""
    firsts = events.filter(F.col("mp_event_name") == first).select(*keys, "res_timestamp", "date", "price_usd")
    seconds = events.filter(F.col("mp_event_name") == second).select(*keys)
    out = firsts.join(seconds, list(keys), "left_anti").distinct()
    return out.orderBy(F.col("res_timestamp").desc())


def timed_funnel(events: DataFrame, steps: Sequence[str] = ("ftue_step_1", "ftue_step_4", "ftue_step_8"), within_minutes: float = 30.0) -> DataFrame:
    """Ordered steps: each step's earliest time at or after the previous one; completed within a limit.

    Each step is a per-user ``min`` over the next step's events joined to the
    previous step's time (an equi-join on the user plus a range filter), so
    no pairs are kept beyond one aggregate per user.
    """
    first = events.filter(F.col("mp_event_name") == steps[0]).groupBy("distinct_id").agg(
        F.min("res_timestamp").alias("t1")
    )
    cur = first
    for i, step in enumerate(steps[1:], start=2):
        nxt = events.filter(F.col("mp_event_name") == step).select("distinct_id", F.col("res_timestamp").alias("_t"))
        prev = f"t{i - 1}"
        reached = (
            cur.filter(F.col(prev).isNotNull())
            .select("distinct_id", prev)
            .join(nxt, "distinct_id")
            .filter(F.col("_t") >= F.col(prev))
            .groupBy("distinct_id")
            .agg(F.min("_t").alias(f"t{i}"))
        )
        cur = cur.join(reached, "distinct_id", "left")
    last = f"t{len(steps)}"
    limit_ms = within_minutes * 60_000.0
    done = F.col(last).isNotNull() & ((F.col(last) - F.col("t1")) <= limit_ms)
    reached_n = sum(F.when(F.col(f"t{i}").isNotNull(), 1).otherwise(0) for i in range(1, len(steps) + 1))
    return cur.select(
        "distinct_id",
        event_time("t1").alias("t1"),
        reached_n.cast("int").alias("steps_reached"),
        done.alias("completed"),
        F.when(done, (F.col(last) - F.col("t1")) / 1000.0).alias("elapsed_seconds"),
    )


__all__ = [
    "FUNNEL_GROUP",
    "ftue_report",
    "funnel_cube",
    "funnel_dropoff",
    "funnel_trend",
    "install_mix",
    "ratio",
    "step_conversion",
    "step_flags",
    "timed_funnel",
    "user_steps",
    "weighted_funnel",
]
