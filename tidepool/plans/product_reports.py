"""Funnel, KPI, rollup and event-sequence reports over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import MISSIONS_STATE, PURCHASE, lit_date, lit_ts
from tidepool.operators import funnels, kpis, relational, rollups
from tidepool.sources.sinks import path_exists, refresh_partitions, replace_table
from tidepool.sources.tables import Tables

AS_OF = "2026-02-01"
LAST_DAY = "2026-01-31"


# ---------------------------------------------------------------- funnels ---


def ftue_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding funnel per platform and in total, from the funnel cube."""
    return funnels.ftue_report(funnel_cube(spark, data_dir), AS_OF)


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and users reaching each onboarding step per install group."""
    t = Tables(spark, data_dir)
    return funnels.funnel_cube(t.installs, t.game_events)


def ftue_funnel_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the funnel cube, then report from the stored cube."""
    cube_path = replace_table(funnel_cube(spark, data_dir), os.path.join(out_dir, "funnel_cube"))
    return funnels.ftue_report(spark.read.parquet(cube_path), AS_OF)


def weighted_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-weighted step shares per install version with a total row."""
    return funnels.weighted_funnel(funnel_cube(spark, data_dir))


def funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of users reaching each onboarding step."""
    return funnels.funnel_trend(funnel_cube(spark, data_dir))


def install_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs and share of installs per media source (missing as Unknown)."""
    return funnels.install_mix(Tables(spark, data_dir).installs)


def step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at each onboarding step among those who reached every earlier step."""
    return funnels.step_conversion(Tables(spark, data_dir).game_events)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase clicks of users who never completed a purchase."""
    return funnels.funnel_dropoff(Tables(spark, data_dir).game_events)


def timed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered onboarding steps 1, 4 and 8 within 30 minutes, with elapsed time."""
    return funnels.timed_funnel(Tables(spark, data_dir).game_events)


# ------------------------------------------------------------------- KPIs ---


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU per date with WAU and MAU ending on the last day of data."""
    return kpis.active_users(Tables(spark, data_dir).game_events, LAST_DAY)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct daily users (HyperLogLog) for dashboards."""
    return kpis.approx_active_users(Tables(spark, data_dir).game_events)


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's active users over the trailing 30-day active users."""
    return kpis.stickiness(Tables(spark, data_dir).game_events, AS_OF)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase, ad and total revenue per day with ARPDAU."""
    return kpis.daily_revenue(Tables(spark, data_dir).game_events)


def installs_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per install date and the share finishing onboarding that day."""
    t = Tables(spark, data_dir)
    return kpis.installs_activation(t.installs, t.game_events)


def day_n_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each install cohort active exactly 1, 7 and 30 days after install."""
    t = Tables(spark, data_dir)
    return kpis.day_n_retention(t.installs, t.game_events, AS_OF)


def rolling_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of last week's base users who were active again this week."""
    return kpis.rolling_retention(Tables(spark, data_dir).game_events, AS_OF)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users by signup month and days since the start of that month."""
    t = Tables(spark, data_dir)
    return kpis.retention_matrix(t.installs, t.game_events)


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day sessions, events per user, mean play span and power users."""
    return kpis.engagement(Tables(spark, data_dir).game_events)


def user_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value, ARPU and ARPPU per signup month."""
    t = Tables(spark, data_dir)
    return kpis.user_value(t.installs, t.game_events)


def user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, events, recently active users and mean value for the top 20 countries."""
    t = Tables(spark, data_dir)
    return kpis.user_distribution(t.installs, t.game_events, AS_OF)


def event_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users and purchase value per day for screens, errors and purchase currencies."""
    return kpis.event_breakdown(Tables(spark, data_dir).game_events)


def purchase_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest USD price per purchase id and date (opt-in de-duplication)."""
    return kpis.dedupe_purchases(Tables(spark, data_dir).game_events)


def active_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App versions with enough daily users (overall or in low-payer countries) to trust."""
    return kpis.active_versions(Tables(spark, data_dir).game_events)


def economy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mission task value per chapter and version.

    Tasks come from the mission snapshots in the event log; each item is
    valued at the mean quantity-weighted reward it is paid out with in the
    mission sheet's reward columns (the game's own price list is not in
    the warehouse, so the sheet's reward counts stand in as unit prices).
    """
    from tidepool.operators.audit import expected_config, mission_tasks

    t = Tables(spark, data_dir)
    ev = t.game_events.filter(F.col("mp_event_name") == MISSIONS_STATE)
    tasks = mission_tasks(ev.select("distinct_id", "chapter", "version_float", "mode_status", "missions_snapshot"))
    tasks = tasks.select(
        "distinct_id", "chapter", "version_float", "mode_status",
        F.col("item_id_1").alias("item_id"), F.col("item_quantity_1").cast("double").alias("quantity"),
    )
    exp = expected_config(t.mission_sheet)
    prices = exp.filter(F.col("reward_id").isNotNull()).groupBy(F.col("reward_id").alias("item_id")).agg(
        F.avg(F.coalesce("reward_count", F.lit(0)).cast("double")).alias("value")
    )
    return kpis.economy_value(tasks, prices)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the main warehouse tables."""
    t = Tables(spark, data_dir)
    names = ["game_events", "installs", "campaign_spend", "ad_impressions", "store_orders"]
    return kpis.table_counts({n: getattr(t, n) for n in names})


# ---------------------------------------------------------------- rollups ---


def chapter_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, day and chapter: events, purchases, revenue, credits spent and balances."""
    return rollups.chapter_daily(Tables(spark, data_dir).game_events)


def event_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, event name and day: count, first and last time and main OS."""
    return rollups.event_daily_summary(Tables(spark, data_dir).game_events)


def user_daily(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-user daily rollup rebuilt from all events before as_of."""
    ev = Tables(spark, data_dir).game_events.filter(F.col("date") < lit_date(as_of))
    return rollups.user_daily(ev)


def dates_to_refresh(events: DataFrame, as_of, trailing_days: int = 3, since=None) -> DataFrame:
    """The trailing dates before ``as_of`` plus every date that received rows after ``since``.

    Late rows (arriving up to days after their event) only change the dates
    they belong to, so rebuilding exactly these partitions keeps the stored
    rollup equal to a full rebuild.
    """
    d = lit_date(as_of)
    trailing = events.filter((F.col("date") >= F.date_sub(d, trailing_days)) & (F.col("date") < d)).select("date")
    if since is not None:
        late = events.filter((F.col("ingested_at") > F.lit(since).cast("timestamp")) & (F.col("date") < d)).select("date")
        trailing = trailing.unionByName(late)
    return trailing.distinct()


def user_daily_refresh_job(spark: SparkSession, events: DataFrame, path: str, as_of: str = AS_OF, trailing_days: int = 3, since=None) -> None:
    """Recompute the trailing days (and any date with newly arrived rows) and replace those date partitions."""
    days = dates_to_refresh(events, as_of, trailing_days, since)
    refresh_partitions(rollups.user_daily(events.join(F.broadcast(days), "date", "left_semi")), path)


def user_daily_refresh(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Build the rollup from rows that had arrived a week before ``as_of``, then refresh it at ``as_of``."""
    from tidepool.session import job_dir

    ev = Tables(spark, data_dir).game_events
    path = os.path.join(job_dir(spark, "user_daily_refresh"), "user_daily")
    first_run = "2026-01-25"
    arrived = ev.filter(F.col("ingested_at") <= F.lit(first_run).cast("timestamp"))
    refresh_partitions(rollups.user_daily(arrived.filter(F.col("date") < lit_date(as_of))), path)
    user_daily_refresh_job(spark, ev, path, as_of, since=first_run)
    return spark.read.parquet(path).select(
        "distinct_id", "date", "events", "purchases", "purchase_revenue", "ad_revenue", "total_revenue",
        "credits_spent", "first_chapter", "last_chapter",
    )


def event_summary_refresh(spark: SparkSession, data_dir: str, path: str, as_of: str = AS_OF, trailing_days: int = 3) -> DataFrame:
    """Replace the last ``trailing_days`` dates before ``as_of`` of the stored event summary, which the first run builds."""
    events = Tables(spark, data_dir).game_events
    if not path_exists(spark, path):
        refresh_partitions(rollups.event_daily_summary(events), path)
    recent = events.filter(F.col("date").between(F.date_sub(lit_date(as_of), trailing_days), F.date_sub(lit_date(as_of), 1)))
    fresh = rollups.event_daily_summary(recent)
    refresh_partitions(fresh, path)
    return spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state user table with first/last attributes, lifetime totals and day-N flags."""
    t = Tables(spark, data_dir)
    return rollups.user_dimension(t.installs, t.game_events)


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending features per user: median of the latest 14 spending days, spending days, chapter, idle days."""
    return rollups.segment_features(Tables(spark, data_dir).game_events, AS_OF)


def segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend segment per user from the spending features."""
    return rollups.assign_segments(segment_features(spark, data_dir))


# ------------------------------------------------------ events in sequence ---


def events_in_range(spark: SparkSession, data_dir: str, start="2026-01-01T00:00:00Z", end="2026-01-08T00:00:00Z", names=None) -> DataFrame:
    from tidepool.sources.events import scan_events

    return scan_events(Tables(spark, data_dir).game_events, start, end, names)


def event_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its position in the user's history and the adjacent event names."""
    return relational.event_neighbours(Tables(spark, data_dir).game_events, PURCHASE)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user split after more than 30 idle minutes."""
    return relational.sessionize(Tables(spark, data_dir).game_events)


def state_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter drops per device between consecutive events."""
    return relational.state_loss(Tables(spark, data_dir).game_events)


def user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest user's events on their latest day, in order."""
    return relational.user_journey(Tables(spark, data_dir).game_events)


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client error with the same user's nearest other event within 10 minutes."""
    return relational.error_context(Tables(spark, data_dir).game_events)


def latest_mission_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest mission snapshot."""
    from tidepool.operators.rollups import order_key

    ev = Tables(spark, data_dir).game_events
    ev = ev.filter((F.col("mp_event_name") == MISSIONS_STATE) & F.col("missions_snapshot").isNotNull())
    return relational.latest_per_key(
        ev, ["distinct_id"], order_key(), ["distinct_id", "res_timestamp", "live_ops_id", "missions_snapshot"]
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-game Android purchases matched to store orders per day: matched, missing, refunded, amount gap."""
    t = Tables(spark, data_dir)
    p = t.game_events.filter((F.col("mp_event_name") == PURCHASE) & F.col("google_order_number").isNotNull())
    game = p.groupBy(F.col("google_order_number").alias("order")).agg(
        F.min("date").alias("game_date"), F.max("price_original").alias("game_price")
    )
    so = t.store_orders
    charged = so.filter(F.col("financial_status") == "Charged").groupBy("order_number").agg(
        F.min_by(F.struct("order_charged_date", "charged_amount"), F.struct("order_charged_timestamp", "order_charged_date")).alias("_c")
    )
    flags = so.groupBy("order_number").agg(F.max(F.col("financial_status").isin("Refund", "Chargeback")).alias("refunded"))
    store = charged.join(flags, "order_number", "left").select(
        "order_number",
        F.col("_c.order_charged_date").alias("store_date"),
        F.col("_c.charged_amount").alias("charged_amount"),
        F.lit(True).alias("charged"),
        "refunded",
    )
    return relational.reconcile_orders(game, store)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the ad report: present in one version only, changed or the same."""
    ads = Tables(spark, data_dir).ad_impressions
    restated = F.col("report_file").endswith("_restated.csv")
    keys = ["user_id", "date_text", "ad_unit_id"]
    cols = ["revenue_text", "country", "placement"]

    def side(df):
        # A key repeated within one side is represented by its smallest revenue text.
        one = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col("revenue_text")).alias("_r"))
        return one.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])

    return relational.diff_tables(side(ads.filter(~restated)), side(ads.filter(restated)), keys, cols)


def segment_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mission snapshot with the segment from the user's last earlier config load."""
    from tidepool.operators.audit import segment_at_event

    return segment_at_event(Tables(spark, data_dir).game_events)


def clean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows left after removing test countries, test purchases and unknown users."""
    from tidepool.operators.audit import clean_population as clean

    t = Tables(spark, data_dir)
    return clean(t.game_events, t.installs)



def extract_properties(spark: SparkSession, data_dir: str, min_points: int = 1000) -> DataFrame:
    """Race snapshots with typed segment, level and target points, filtered on the target points."""
    ev = Tables(spark, data_dir).game_events.filter(F.col("mp_event_name") == "race_state")
    typed = relational.extract_properties(
        ev, "race_snapshot", {"config_segment": "string", "current_level": "bigint", "target_points": "bigint"}
    )
    return typed.filter(F.col("target_points") >= min_points).select(
        "distinct_id", "res_timestamp", "config_segment", "current_level", "target_points"
    )


def event_rollup_refresh(spark: SparkSession, data_dir: str, out_dir: str, since="2026-01-25", as_of=AS_OF) -> DataFrame:
    """Bring the stored event summary up to date with the rows that arrived in ``[since, as_of)``, however old their dates.

    Only the dates that such rows touch are replaced; ``refreshed`` marks them.
    """
    events = Tables(spark, data_dir).game_events.where(F.col("ingested_at") < lit_ts(as_of))
    new, path = F.col("ingested_at") >= lit_ts(since), os.path.join(out_dir, "event_daily_summary")
    before = rollups.event_daily_summary(events.where(~new))
    refresh_partitions(before, path)
    touched = events.where(new).select("date").distinct()
    touched = spark.read.parquet(replace_table(touched, os.path.join(out_dir, "refreshed_dates")))
    refresh_partitions(rollups.event_daily_summary(events.join(F.broadcast(touched), "date", "left_semi")), path)
    summary = spark.read.schema(before.schema).parquet(path).select(*before.columns)
    marks = F.broadcast(touched.withColumn("_new", F.lit(True)))
    return summary.join(marks, "date", "left").select(*before.columns, F.coalesce("_new", F.lit(False)).alias("refreshed"))
