"""Jobs that store what they compute: each writes its tables below a fresh job folder and returns the stored rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import fraud, funnels
from tidepool.plans import audit_jobs, cohort_reports, fraud_jobs, monitoring_jobs, product_reports, quality_jobs
from tidepool.session import job_dir
from tidepool.sources.sinks import stored_table
from tidepool.sources.tables import Tables


def spike_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike alerts, with a history row and a message for each."""
    return monitoring_jobs.run_alert_job(spark, data_dir, monitoring_jobs.spike_alerts, job_dir(spark, "spike_alerts"))


def trailing_count_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-count alerts, with a history row and a message for each."""
    return monitoring_jobs.run_alert_job(spark, data_dir, monitoring_jobs.trailing_count_alerts, job_dir(spark, "trailing_count_alerts"))


def affected_user_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affected-user alerts, with a history row and a message for each."""
    return monitoring_jobs.run_alert_job(spark, data_dir, monitoring_jobs.affected_user_alerts, job_dir(spark, "affected_user_alerts"))


def temporary_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New temporary users, added to the known ones and published as profile updates."""
    return monitoring_jobs.temporary_users_job(spark, data_dir, job_dir(spark, "temporary_users"))


def ad_revenue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad revenue table, stored by date."""
    return monitoring_jobs.ad_revenue_load_job(spark, data_dir, job_dir(spark, "ad_revenue"))


def liveops_calendar_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live-ops calendar, replaced as a whole."""
    return stored_table(monitoring_jobs.liveops_calendar_import(spark, data_dir), job_dir(spark, "liveops_calendar"))


def event_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The envelope table after appending the exported events that it lacks."""
    path = os.path.join(job_dir(spark, "event_envelopes"), "events")
    monitoring_jobs.event_export_job(spark, data_dir, path)
    return spark.read.parquet(path)


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort cube, stored by install date."""
    return stored_table(cohort_reports.cohort_cube(spark, data_dir), job_dir(spark, "cohort_cube"), ["install_date"])


def ftue_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The onboarding funnel, read from the stored funnel cube."""
    cube = stored_table(product_reports.funnel_cube(spark, data_dir), job_dir(spark, "funnel_cube"))
    return funnels.ftue_report(cube, product_reports.AS_OF)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table, replaced as a whole."""
    return stored_table(product_reports.user_dimension(spark, data_dir), job_dir(spark, "users"))


def fraud_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suspects table."""
    return stored_table(fraud_jobs.fraud_scorecard(spark, data_dir), job_dir(spark, "suspects"))


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new snapshot of the deletion ledger with missing dates filled in."""
    return stored_table(audit_jobs.ledger_backfill(spark, data_dir), job_dir(spark, "deletion_ledger"))


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new snapshot of the deletion ledger with status updates merged in."""
    return stored_table(audit_jobs.ledger_merge(spark, data_dir), job_dir(spark, "deletion_ledger"))


def privacy_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated deletion requests, with ledger rows, processor tasks and message marks."""
    return audit_jobs.privacy_request_job(spark, data_dir, job_dir(spark, "privacy_requests"))


def recent_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest entries of the stored block list, by the time they were first listed."""
    listed = fraud_jobs.daily_fraud_run(spark, data_dir)
    return fraud.recent_fraud(listed.drop("first_listed_at"), listed.select("distinct_id", "first_listed_at"))


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract checks of the ad report, with the violating rows stored beside the summary."""
    return quality_jobs.column_contract_job(spark, data_dir, job_dir(spark, "column_contracts"))


def event_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract checks of the event log, with the violating rows stored beside the summary."""
    return quality_jobs.event_contract_job(spark, data_dir, job_dir(spark, "event_contracts"))


def sql_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions on the stored SQL alert rules, logged and with a message for each alert."""
    return monitoring_jobs.sql_alert_job(spark, data_dir, job_dir(spark, "sql_alerts"))


def event_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event summary after recomputing the dates that newly arrived rows touch."""
    return product_reports.event_rollup_refresh(spark, data_dir, job_dir(spark, "event_rollup"))


def segments_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of active-segment payloads, with the invalid ones stored beside the summary."""
    return quality_jobs.segments_payload_job(spark, data_dir, job_dir(spark, "segment_payloads"))


def deletion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each deletion ticket, with a stored row for each that changed."""
    return audit_jobs.deletion_status_job(spark, data_dir, os.path.join(job_dir(spark, "deletion_status"), "changes"))


def ad_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ad revenue table after replacing the restated dates."""
    path = job_dir(spark, "ad_revenue")
    monitoring_jobs.ad_revenue_load_job(spark, data_dir, path)
    return monitoring_jobs.ad_revenue_restatement_job(spark, data_dir, path).select(*monitoring_jobs.AD_REVENUE_COLUMNS)


def event_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event summary after its first build and a refresh of the last three dates."""
    path = os.path.join(job_dir(spark, "event_daily_summary"), "summary")
    return product_reports.event_summary_refresh(spark, data_dir, path)
