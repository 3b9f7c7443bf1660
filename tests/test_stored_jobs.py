"""Jobs that write tables return the stored rows, and a second run changes nothing."""

import pytest
from pyspark.sql import functions as F

from tidepool.functions.columns import distinct_rows
from tidepool.operators import fraud, monitoring
from tidepool.plans import  fraud_jobs, monitoring_jobs, stored_jobs
from tidepool.sources.sinks import merge_rows


def test_export_job_adds_nothing_twice(spark, small_dir, tmp_path):
    path = str(tmp_path / "events")
    assert monitoring_jobs.event_export_job(spark, small_dir, path)["added"] > 0
    assert monitoring_jobs.event_export_job(spark, small_dir, path)["added"] == 0


def test_rows_that_differ_in_the_null_column_are_kept(spark):
    rows = spark.createDataFrame([("a", 5.0, None), ("a", None, 5.0), ("a", 5.0, None)], "k string, x double, y double")
    assert distinct_rows(rows).count() == 2


def test_daily_fraud_job_twice_keeps_one_row_a_user_and_the_first_listing(spark, small_dir, tmp_path):
    first = fraud_jobs.daily_fraud_job(spark, small_dir, str(tmp_path), "2026-02-01")
    second = fraud_jobs.daily_fraud_job(spark, small_dir, str(tmp_path), "2026-02-02")
    assert second.count() == first.count() == second.select("distinct_id").distinct().count()
    assert second.where(F.col("first_listed_at") > "2026-02-01").count() == 0


def test_scorecard_flag_equals_its_detector(spark, small_dir):
    events, users = spark.read.parquet(f"{small_dir}/game_events.parquet"), spark.read.parquet(f"{small_dir}/installs.parquet")
    shared = fraud.early_repeat_purchases(fraud.shared_events(events, users), users)
    assert sorted(shared.collect()) == sorted(fraud.early_repeat_purchases(events, users).collect())


def test_merged_new_key_keeps_all_its_columns(spark):
    target = spark.createDataFrame([(1, "old", "x")], "k int, status string, note string")
    changes = spark.createDataFrame([(1, "new", "y"), (2, "open", "z")], "k int, status string, note string")
    assert sorted(map(tuple, merge_rows(target, changes, ["k"], ["status"]).collect())) == [(1, "new", "x"), (2, "open", "z")]


def test_stored_alert_rules_fire_stay_quiet_are_capped_or_fail(spark):
    # rules and log made up for the test
    rules = [
        (1, "fires", "SELECT id FROM range(5)", "D", "T", 5, 6, None, None, None, None),
        (2, "capped", "SELECT id FROM range(5)", "H", "T", 1, 1, None, 1, 2, None),
        (3, "zero counts", "SELECT 0 AS error_count FROM range(5)", "D", "T", 1, None, None, None, None, None),
        (4, "broken", "SELEC 1", "D", "T", 1, None, None, None, None, None),
        (5, "unusable", "SELECT 1", "D", "T", 0, None, None, None, None, None),
        (6, "inactive", "SELECT 1", "D", "F", 1, None, None, None, None, None),
    ]
    tiers = ", ".join(f"{kind}_{tier} long" for kind in ("threshold", "max_hourly_alerts") for tier in monitoring.TIERS)
    sheet = spark.createDataFrame(rules, f"alert_id long, name string, sql string, resolution string, is_active string, {tiers}")
    log = spark.sql("SELECT 2L alert_id, explode(array('sandbox', 'non_critical')) tier, date'2026-01-31' execution_date, true alert_generated, true success")
    decided, unusable = monitoring.evaluate_alert_sheet(spark, sheet, log, "2026-01-31")
    assert {(r.alert_id, r.tier): (r.row_count, r.decision) for r in decided.collect()} == {
        (1, "sandbox"): (5, "sent"), (1, "non_critical"): (5, "quiet"), (2, "sandbox"): (5, "capped"), (2, "non_critical"): (5, "sent"),
        (3, "sandbox"): (5, "quiet"), (4, "sandbox"): (None, "failed"),
    }
    assert [r.alert_id for r in unusable.collect()] == [5]


def test_stored_alert_sheet_and_event_contracts_run_on_tables(spark, small_dir):
    assert stored_jobs.sql_alert_rules(spark, small_dir).where("decision = 'failed'").count() > 0
    assert stored_jobs.event_contract_check(spark, small_dir).count() == 17


@pytest.mark.parametrize("find", [monitoring_jobs.spike_alerts, monitoring_jobs.trailing_count_alerts, monitoring_jobs.affected_user_alerts])
def test_a_second_alert_run_sends_nothing_again(spark, data_root, tmp_path, find):
    data_dir = f"{data_root}/sf0.01"
    first = monitoring_jobs.run_alert_job(spark, data_dir, find, str(tmp_path))
    again = monitoring_jobs.run_alert_job(spark, data_dir, find, str(tmp_path))
    assert again.count() == 0 and spark.read.parquet(str(tmp_path / "alert_outbox")).count() == first.count()


def test_a_restatement_touches_only_its_dates(spark, small_dir, tmp_path):
    table = str(tmp_path)
    loaded = monitoring_jobs.ad_revenue_load_job(spark, small_dir, table)
    counts = spark.read.parquet(f"{table}/loads").first()
    report = spark.read.parquet(f"{small_dir}/ad_impressions.parquet")
    assert counts.kept == loaded.count() and counts.kept + counts.dropped == report.count() and counts.dropped > 0
    folders = {str(f) for f in tmp_path.glob("data/*/date=*")}
    before = loaded.count()
    one, two = (monitoring_jobs.ad_revenue_restatement_job(spark, small_dir, table, "2026-01-25", "2026-01-31") for _ in range(2))
    logged = sorted(map(tuple, spark.read.parquet(f"{table}/restatements").select("rows_deleted", "rows_inserted").collect()), reverse=True)
    (deleted, inserted), second = logged
    assert second == (inserted, inserted) and one.count() == two.count() == before - deleted + inserted
    assert folders <= {str(f) for f in tmp_path.glob("data/*/date=*")}
    inside = "date BETWEEN '2026-01-25' AND '2026-01-31'"
    assert two.where(f"NOT {inside}").exceptAll(loaded.where(f"NOT {inside}")).count() == 0
