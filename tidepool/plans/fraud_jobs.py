"""Fraud detection jobs: detectors, scorecard, block list and the daily job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import fraud
from tidepool.sources.sinks import read_snapshot, replace_table
from tidepool.sources.tables import Tables


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t, t.game_events, t.installs


def _detector(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        t, events, users = _inputs(spark, data_dir)
        if name == "refund_abuse":
            return fraud.refund_abuse(events, users, t.store_orders)
        return getattr(fraud, name)(events, users)

    run.__name__ = name
    run.__doc__ = f"Users flagged by the {name.replace('_', ' ')} detector, with evidence."
    return run


fast_progression = _detector("fast_progression")
excessive_harvests = _detector("excessive_harvests")
suspicious_price = _detector("suspicious_price")
rapid_purchases = _detector("rapid_purchases")
purchase_flow_anomaly = _detector("purchase_flow_anomaly")
high_balance = _detector("high_balance")
negative_balance = _detector("negative_balance")
unexplained_balance_jump = _detector("unexplained_balance_jump")
consent_abandonment = _detector("consent_abandonment")
cheap_progression = _detector("cheap_progression")
refund_abuse = _detector("refund_abuse")
high_tutorial_balance = _detector("high_tutorial_balance")
early_repeat_purchases = _detector("early_repeat_purchases")
duplicate_transactions = _detector("duplicate_transactions")
penny_purchases = _detector("penny_purchases")


def user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud population with resolved source network and device ids."""
    return fraud.user_attributes(Tables(spark, data_dir).installs)


def fraud_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per suspect with the fifteen detector flags and their total."""
    t, events, users = _inputs(spark, data_dir)
    return fraud.scorecard(fraud.run_detectors(events, users, t.store_orders))


def offerwall_cheaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspects except those flagged only for abandoning the privacy screen."""
    return fraud.offerwall_cheaters(fraud_scorecard(spark, data_dir))


def _block_list_full(spark: SparkSession, data_dir: str) -> DataFrame:
    t, events, users = _inputs(spark, data_dir)
    return fraud.block_list(fraud_scorecard(spark, data_dir), users, events)


def block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspects that pass the platform and date policy."""
    return _block_list_full(spark, data_dir).select("distinct_id", "platform", "country", "install_date", "total_fraud_flags")


def fraud_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-listed users by platform and by first country."""
    return fraud.fraud_breakdown(_block_list_full(spark, data_dir))


def fraud_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-listed users by primary reason."""
    return fraud.fraud_reasons(_block_list_full(spark, data_dir))


def recent_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest block-list entries."""
    return fraud.recent_fraud(_block_list_full(spark, data_dir))


def daily_fraud_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = "2026-02-01") -> DataFrame:
    """Detect, score, list, carry manual flags, replace the block list and publish audience updates.

    Writes below ``out_dir``: ``suspects`` (full replacement), ``block_list``
    (replaced through a staging copy, first listing time kept across runs) and
    ``audience_outbox`` (profile-update batches).  Returns the new block list.
    """
    from tidepool.operators.monitoring import audience_batches

    t, events, users = _inputs(spark, data_dir)
    card = fraud.scorecard(fraud.run_detectors(events, users, t.store_orders))
    card = spark.read.parquet(replace_table(card, os.path.join(out_dir, "suspects")))
    new = fraud.block_list(card, users, events)
    list_path = os.path.join(out_dir, "block_list")
    previous = read_snapshot(spark, list_path)
    if previous is not None:
        new = fraud.merge_manual_flags(new, previous)
        listed = previous.select("distinct_id", "first_listed_at")
    else:
        new = new.withColumn("manual_flag", F.lit(0))
        listed = None
    stamp = F.lit(as_of).cast("timestamp")
    if listed is not None:
        new = new.join(listed, "distinct_id", "left").withColumn("first_listed_at", F.coalesce("first_listed_at", stamp))
    else:
        new = new.withColumn("first_listed_at", stamp)
    final = spark.read.parquet(replace_table(new, list_path))
    outbox = audience_batches(fraud.audience_users(final), "is_offerwall_user", as_of)
    replace_table(outbox, os.path.join(out_dir, "audience_outbox"))
    return final


def daily_fraud_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job into a fresh folder under the shared job folder and return the new block list."""
    from tidepool.session import job_dir

    return daily_fraud_job(spark, data_dir, job_dir(spark, "daily_fraud_job"))
