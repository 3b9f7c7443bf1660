"""Alerting and ingestion jobs over the stored tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import lit_date
from tidepool.operators import monitoring
from tidepool.sources import events as event_sources
from tidepool.sources import reports
from tidepool.sources.releases import read_dates, replace_dates
from tidepool.sources.sinks import append_table, path_exists, read_snapshot, replace_table, stored_table
from tidepool.sources.tables import Tables, read_table

AS_OF = "2026-02-01"
ALERT_AS_OF = "2026-01-31T12:00:00Z"
AD_REVENUE_COLUMNS = ("timestamp", "date", "ad_unit_id", "ad_format", "country", "user_id", "revenue", "platform")


def minute_counts(spark: SparkSession, data_dir: str, start="2026-01-31T00:00:00Z", end="2026-01-31T06:00:00Z") -> DataFrame:
    """Events and sample users per event name and minute in a time range."""
    return monitoring.minute_counts(Tables(spark, data_dir).game_events, start, end)


def spike_alerts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, history: DataFrame | None = None) -> DataFrame:
    """Rules whose per-minute count exceeded the threshold recently, outside the cooldown."""
    t = Tables(spark, data_dir)
    rules = reports.event_rules(t.alert_rules, default_threshold=5, default_window=5)
    return monitoring.spike_alerts(t.game_events, rules, history or t.alert_history, as_of)


def trailing_count_alerts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, history: DataFrame | None = None) -> DataFrame:
    """Rules whose trailing-window count exceeded the threshold, outside the cooldown."""
    t = Tables(spark, data_dir)
    rules = reports.event_rules(t.alert_rules, default_threshold=5, default_window=5)
    return monitoring.trailing_count_alerts(t.game_events, rules, history or t.alert_history, as_of)


def affected_user_alerts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, history: DataFrame | None = None) -> DataFrame:
    """Rules reaching too many distinct users in the last 15 minutes, outside the cooldown."""
    t = Tables(spark, data_dir)
    rules = reports.event_rules(t.alert_rules, default_threshold=10, default_window=15)
    return monitoring.affected_user_alerts(t.game_events, rules, history or t.alert_history, as_of)


def run_alert_job(spark: SparkSession, data_dir: str, find: Callable[..., DataFrame], out_dir: str, as_of=ALERT_AS_OF, channel: str = "#alerts") -> DataFrame:
    """Find alerts, append a history row and an outbox message for each, and return them.

    Alerts sent by earlier runs into ``out_dir`` count for the cooldown, so a run that is repeated sends nothing again.
    """
    sent, columns = os.path.join(out_dir, "alert_history"), ["rule_id", "success", "execution_timestamp"]
    history = Tables(spark, data_dir).alert_history.select(*columns)
    if path_exists(spark, sent):
        history = history.unionByName(spark.read.parquet(sent).select(*columns))
    alerts = stored_table(find(spark, data_dir, as_of, history), os.path.join(out_dir, "alerts"))
    append_table(monitoring.alert_history_rows(alerts, as_of, channel=channel), sent)
    append_table(monitoring.alert_outbox(alerts, as_of, channel), os.path.join(out_dir, "alert_outbox"))
    return alerts


def affected_share(spark: SparkSession, data_dir: str, name="client_error", start="2026-01-30T00:00:00Z", end="2026-01-31T00:00:00Z") -> DataFrame:
    """Users hit by an event as a share of all active users in a window."""
    return monitoring.affected_share(Tables(spark, data_dir).game_events, name, start, end)


def alert_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule-sheet row and field, what is wrong with the typed rule."""
    return reports.validate_rule_sheet(Tables(spark, data_dir).alert_rules)


def rule_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event-alert rules with defaults from the hand-typed sheet."""
    return reports.load_rule_sheet(Tables(spark, data_dir).alert_rules)


def alert_daily_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly alerts marked capped once the day's successful sends reach the cap."""
    return monitoring.daily_cap(Tables(spark, data_dir).alert_history)


def alert_cooldown(spark: SparkSession, data_dir: str, seconds: int = 7200) -> DataFrame:
    """Replay of cooldown decisions over the alert ledger (two-hour cooldown)."""
    h = Tables(spark, data_dir).alert_history.filter(F.col("alert_generated"))
    return monitoring.replay_cooldown(h, seconds)


def temporary_users(spark: SparkSession, data_dir: str, as_of="2026-02-01T00:00:00Z", known: DataFrame | None = None) -> DataFrame:
    """Android users whose privacy screen is followed by a state restore on the device within two minutes."""
    return monitoring.temporary_users(Tables(spark, data_dir).game_events, as_of, known)


def temporary_users_job(spark: SparkSession, data_dir: str, out_dir: str, as_of="2026-02-01T00:00:00Z") -> DataFrame:
    """Add new temporary users to the known table and write profile-update batches for them."""
    known_path = os.path.join(out_dir, "temporary_users")
    known = read_snapshot(spark, known_path)
    new = temporary_users(spark, data_dir, as_of, known)
    new_path = replace_table(new, os.path.join(out_dir, "temporary_users_new"))
    new = spark.read.parquet(new_path)
    everyone = new if known is None else known.select("distinct_id").unionByName(new).distinct()
    replace_table(everyone, known_path)
    replace_table(monitoring.audience_batches(new, "is_temporary_user", as_of), os.path.join(out_dir, "temporary_users_outbox"))
    return new


def audience_outbox(spark: SparkSession, data_dir: str, as_of="2026-02-01T00:00:00Z") -> DataFrame:
    """Profile-update batches of at most 200 offerwall users."""
    users = Tables(spark, data_dir).installs.filter(F.col("mediasource") == "freecash").select("distinct_id")
    return monitoring.audience_batches(users, "is_offerwall_user", as_of)


def sql_alert_job(spark: SparkSession, data_dir: str, out_dir: str, run_date="2026-01-31") -> DataFrame:
    """Run the stored sheet of SQL alert rules; returns a row for each usable rule and tier.

    Writes below ``out_dir``: every decision to ``sql_alert_log``, a message per sent alert to ``sql_alert_outbox`` and the
    active rules that cannot be used to ``unusable_rules``.
    """
    views = spark.newSession()  # the rules' table names stay out of the caller's session
    for name in ("game_events", "installs", "store_orders", "campaign_spend"):
        read_table(views, data_dir, name).createOrReplaceTempView(name)
    t = Tables(spark, data_dir)
    decided, unusable = monitoring.evaluate_alert_sheet(views, t.sql_alert_sheet, t.sql_alert_log, run_date)
    decided = spark.read.parquet(replace_table(decided, os.path.join(out_dir, "decisions")))
    logged = decided.withColumns({"alert_generated": F.col("decision") == "sent", "success": F.col("decision") != "failed", "execution_date": lit_date(run_date)})
    append_table(logged, os.path.join(out_dir, "sql_alert_log"))
    messages = decided.where("decision = 'sent'").select("alert_id", "tier", F.format_string("%s: %d rows, for example %s", "name", "row_count", "sample").alias("text"))
    append_table(messages, os.path.join(out_dir, "sql_alert_outbox"))
    replace_table(unusable, os.path.join(out_dir, "unusable_rules"))
    return decided.select("alert_id", "tier", "threshold", "row_count", "decision")


# --------------------------------------------------------------- ingest ---


def event_export_ingest(spark: SparkSession, data_dir: str, as_of="2026-02-01T00:00:00Z") -> DataFrame:
    """Typed envelope rows from the NDJSON export lines, one per event id."""
    return event_sources.ingest_exports(Tables(spark, data_dir).raw_exports, as_of)


def event_export_job(spark: SparkSession, data_dir: str, out_path: str, as_of="2026-02-01T00:00:00Z") -> dict:
    """Append new event ids of the export lines to the envelope table and log lines kept and skipped and rows added."""
    lines = Tables(spark, data_dir).raw_exports
    counts = event_sources.count_skipped(lines).first().asDict()
    added = event_sources.append_new_events(spark, event_sources.ingest_exports(lines, as_of), out_path)
    counts["added"] = added
    append_table(spark.createDataFrame([counts], "skipped long, kept long, added long"), f"{out_path}_loads")
    return counts


def ad_revenue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ad revenue rows parsed from the mediation report."""
    return reports.ingest_ad_revenue(Tables(spark, data_dir).ad_impressions)


def ad_revenue_load_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Store the ad revenue table by date and log how many report rows were kept and how many have no usable time."""
    rows = Tables(spark, data_dir).ad_impressions
    typed = reports.ingest_ad_revenue(rows)
    replace_dates(typed, table)
    append_table(reports.count_undated(rows).withColumn("loaded_at", F.current_timestamp()), os.path.join(table, "loads"))
    return read_dates(spark, table, typed.schema)


def ad_revenue_restatement(spark: SparkSession, data_dir: str, start="2026-01-30", end="2026-01-31") -> DataFrame:
    """The ad revenue table after replacing ``[start, end]`` with the restated report rows."""
    rows = Tables(spark, data_dir).ad_impressions
    existing = reports.ingest_ad_revenue(rows)
    fresh = reports.ingest_ad_revenue(rows.filter(F.col("report_file").endswith("_restated.csv")))
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    kept = existing.filter(~F.col("date").between(lo, hi))
    return kept.unionByName(fresh.filter(F.col("date").between(lo, hi))).select(*AD_REVENUE_COLUMNS)


def ad_revenue_restatement_job(spark: SparkSession, data_dir: str, table: str, start="2026-01-30", end="2026-01-31") -> DataFrame:
    """Replace a date range of the stored ad revenue table by restated rows and log the rows deleted and inserted."""
    rows = Tables(spark, data_dir).ad_impressions
    fresh = reports.ingest_ad_revenue(rows.filter(F.col("report_file").endswith("_restated.csv")))
    counts = replace_dates(fresh, table, start, end)
    log = spark.createDataFrame([(start, end, counts["rows_deleted"], counts["rows_inserted"])], "start string, end string, rows_deleted long, rows_inserted long")
    append_table(log, os.path.join(table, "restatements"))
    return read_dates(spark, table, fresh.schema)


def ad_revenue_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Impressions and revenue per day, format and country for the last seven days."""
    from tidepool.operators.kpis import ad_revenue_report as report

    return report(reports.ingest_ad_revenue(Tables(spark, data_dir).ad_impressions), as_of)


def liveops_calendar_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed live-ops calendar rows parsed from the export."""
    return reports.parse_calendar(Tables(spark, data_dir).liveops_calendar)


def calendar_in_period(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31") -> DataFrame:
    """Calendar entries starting in, or overlapping, a period."""
    cal = liveops_calendar_import(spark, data_dir)
    return reports.overlaps_period(cal, start, end).select("page_id", "name", "liveop_type", "date_start", "date_end")
