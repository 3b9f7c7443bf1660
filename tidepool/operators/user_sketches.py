"""Active users of any period from daily sketches: counts of distinct users that can be combined without the events.

A sketch (HyperLogLog) holds about 16 KB whatever the number of users, and its estimate is within 1 percent two times out of
three.  Users who are active on several days or platforms count once in the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import week_start_sunday

# 2**14 registers: a standard error of 0.8 percent.
PRECISION = 14
PLATFORMS = ("Apple", "Android")


def daily_sketches(events: DataFrame, until) -> DataFrame:
    """date, platform and ``users``, the sketch of the users with an event, for dates up to ``until``."""
    platform = F.when(F.col("mp_os").isin(*PLATFORMS), F.col("mp_os")).otherwise("other")
    dated = events.where(F.col("date") <= F.lit(until).cast("date"))
    return dated.groupBy("date", platform.alias("platform")).agg(F.hll_sketch_agg("distinct_id", PRECISION).alias("users"))


def active_users(sketches: DataFrame) -> DataFrame:
    """period (day, week from Sunday, or calendar month), period_start, platform (or ``all``) and ``users_approx``."""
    starts = {"day": F.col("date"), "week": week_start_sunday("date"), "month": F.trunc("date", "month")}
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()]))
    rows = sketches.select("platform", "users", periods.alias("at")).select("at.*", "users", F.explode(F.array("platform", F.lit("all"))).alias("platform"))
    return rows.groupBy("period", "period_start", "platform").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_approx"))
