"""Company reports that join several sources: store, ad network, live-ops calendar, spend and fraud lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import distinct_rows, pct, ratio
from tidepool.operators import fraud, periods, progression, revenue
from tidepool.operators.monitoring import temporary_users
from tidepool.plans.product_reports import AS_OF
from tidepool.session import job_dir
from tidepool.sources.reports import parse_calendar
from tidepool.sources.sinks import stored_table
from tidepool.sources.tables import Tables

TEST_COUNTRIES = ("UA", "IL", "AM")


def store_revenue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-store sales in dollars at each day's rate, beside the dollar prices that the game client reported."""
    t = Tables(spark, data_dir)
    return revenue.store_revenue(t.store_orders, t.game_events)


def ad_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewarded-video revenue of the client and of the ad network, per day."""
    t = Tables(spark, data_dir)
    return revenue.reconcile_ad_revenue(t.game_events, t.ad_impressions)


def liveops_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live-operations event against the equally long time before it."""
    t = Tables(spark, data_dir)
    return periods.liveops_performance(t.game_events, parse_calendar(t.liveops_calendar))


def marked_users(t: Tables) -> DataFrame:
    """Installed users with ``suspect`` (any fraud detector) and ``listed`` (on the block list)."""
    card = stored_table(fraud.scorecard(fraud.run_detectors(t.game_events, t.installs, t.store_orders)), job_dir(t.spark, "suspects"))
    listed = fraud.block_list(card, t.installs, t.game_events).select("distinct_id", F.lit(True).alias("listed"))
    users = t.installs.join(card.select("distinct_id", F.lit(True).alias("suspect")), "distinct_id", "left").join(listed, "distinct_id", "left")
    return users.fillna(False, ["suspect", "listed"])


def daily_kpi_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily company KPIs without test countries, temporary users and fraud."""
    t = Tables(spark, data_dir)
    users = marked_users(t).where(F.col("country").isNotNull() & ~F.col("country").isin(*TEST_COUNTRIES))
    users = users.join(temporary_users(t.game_events, days_back=None), "distinct_id", "left_anti")
    return periods.daily_kpis(t.game_events, users.select("distinct_id", "install_date", "suspect", "listed"), F.lit(as_of).cast("date"))


def acquisition_fraud_cost(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per campaign: how many of its users are suspects, and the share of its cost that went into them."""
    t, until, key = Tables(spark, data_dir), F.lit(as_of).cast("date"), ["mediasource", "campaign_name", "platform"]
    count = lambda c: F.col(c).cast("long").alias(f"{c}s" if c == "suspect" else c)
    users = marked_users(t).where(F.col("install_date") < until).select(*key, F.lit(1).cast("long").alias("installs"), count("suspect"), count("listed"), F.lit(0.0).alias("cost"))
    spend = distinct_rows(t.campaign_spend.where(F.col("date") < until), [*key, "cost"])
    spend = spend.select(*key, *[F.lit(0).cast("long").alias(c) for c in ("installs", "suspects", "listed")], F.coalesce("cost", F.lit(0.0)).alias("cost"))
    groups = users.unionByName(spend).groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("installs", "suspects", "listed", "cost")])
    share = ratio(F.col("suspects"), F.col("installs"))
    return groups.select(*key, "installs", "suspects", "listed", pct(F.col("suspects"), F.col("installs")).alias("suspect_pct"), "cost", (F.col("cost") * share).alias("suspect_cost"))


def chapter_progression_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per story chapter: who reaches it and how fast, who stops there, and its revenue."""
    t = Tables(spark, data_dir)
    return progression.chapter_progression(t.installs, t.game_events, as_of)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each configuration segment earns while it is loaded in its users' clients."""
    return revenue.segment_revenue(Tables(spark, data_dir).game_events)
