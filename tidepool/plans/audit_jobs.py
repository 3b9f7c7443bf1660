"""Configuration audit and privacy-request jobs over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import RACE_STATE
from tidepool.operators import audit, privacy
from tidepool.sources.sinks import append_table, replace_table
from tidepool.sources.tables import Tables

AS_OF = "2026-02-01"


# ---------------------------------------------------------------- audit ---


def observed_mission_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest received mission tasks per live-ops id."""
    return audit.observed_missions(Tables(spark, data_dir).game_events)


def expected_mission_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intended mission tasks per live-ops id, segment and position from the sheet."""
    return audit.expected_config(Tables(spark, data_dir).mission_sheet)


def audit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user's received segment is configured for its live-ops id."""
    t = Tables(spark, data_dir)
    return audit.audit_segments(audit.observed_segments(t.game_events), t.mission_sheet)


def audit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-by-position differences between received and intended mission tasks."""
    t = Tables(spark, data_dir)
    return audit.audit_positions(audit.observed_missions(t.game_events), audit.expected_config(t.mission_sheet))


def mission_config_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per user, the most serious one: segment mismatch, missing config, field differences or a match."""
    t = Tables(spark, data_dir)
    seg = audit.audit_segments(audit.observed_segments(t.game_events), t.mission_sheet)
    pos = audit.audit_positions(audit.observed_missions(t.game_events), audit.expected_config(t.mission_sheet))
    return audit.user_verdicts(audit.audit_report(seg, pos))


def audit_race_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race targets and place rewards that users received at board level 1 against the race sheet."""
    t = Tables(spark, data_dir)
    observed = audit.observed_race(t.game_events.filter(F.col("mp_event_name") == RACE_STATE))
    return audit.audit_race_rewards(observed, audit.intended_race(t.race_config))


def audit_reward_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed-task goals and rewards that users received against the pools of the timed-task sheet."""
    t = Tables(spark, data_dir)
    return audit.audit_reward_pool(audit.observed_timed_tasks(t.game_events), audit.intended_pools(t.timed_task_config))


# -------------------------------------------------------------- privacy ---


def request_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id, ticket id and request date parsed from deletion-request messages."""
    return privacy.parse_requests(Tables(spark, data_dir).privacy_messages)


def privacy_requests(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Deletion requests with install and last-activity dates and the proceed/defer decision."""
    t = Tables(spark, data_dir)
    parsed = privacy.parse_requests(privacy.triage_messages(t.privacy_messages))
    gated = privacy.gate_requests(parsed, t.installs, t.game_events, as_of)
    return gated.select("message_id", "distinct_id", "ticket_id", "install_date", "last_activity_date", "decision")


def privacy_request_job(spark: SparkSession, data_dir: str, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Triage, parse and gate requests; append first ledger rows, write processor tasks, mark handled messages."""
    t = Tables(spark, data_dir)
    parsed = privacy.parse_requests(privacy.triage_messages(t.privacy_messages))
    gated = privacy.gate_requests(parsed, t.installs, t.game_events, as_of)
    path = replace_table(gated, os.path.join(out_dir, "requests"))
    gated = spark.read.parquet(path)
    rows = privacy.first_ledger_rows(gated, as_of)
    append_table(rows, os.path.join(out_dir, "deletion_ledger"))
    proceeding = privacy.first_ledger_rows(gated.filter(F.col("decision") == "proceed"), as_of)
    replace_table(privacy.deletion_outbox(proceeding, t.installs), os.path.join(out_dir, "deletion_tasks"))
    replace_table(gated.select("message_id", F.lit("computer").alias("reaction")), os.path.join(out_dir, "message_marks"))
    return gated.select("message_id", "distinct_id", "ticket_id", "install_date", "last_activity_date", "decision")


def deletion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per deletion ticket with sticky completion and pending steps."""
    return privacy.request_status(Tables(spark, data_dir).deletion_ledger)


def deletion_status_job(spark: SparkSession, data_dir: str, ledger_path: str, as_of=AS_OF) -> DataFrame:
    """Append a status row for each ticket whose state changed; returns the current status."""
    ledger = Tables(spark, data_dir).deletion_ledger
    status = privacy.request_status(ledger)
    append_table(privacy.status_changes(ledger, status, as_of), ledger_path)
    return status


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion ledger rows with missing install/activity dates filled from user data."""
    t = Tables(spark, data_dir)
    return privacy.backfill_ledger(t.deletion_ledger, t.installs, t.game_events)


def deletion_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deletion task per processor and ticket, with the advertising ids to delete."""
    t = Tables(spark, data_dir)
    return privacy.deletion_outbox(t.deletion_ledger.filter(F.col("distinct_id").isNotNull()), t.installs)


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status update of each ticket merged into its first ledger row."""
    return privacy.ledger_merge(Tables(spark, data_dir).deletion_ledger)
