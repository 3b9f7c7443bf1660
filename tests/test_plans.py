"""Physical plans: filters reach the scan, no cartesian products, no row-at-a-time Python UDFs."""

import re

import pytest

from tidepool.operators import fraud
from tidepool.plans import business_reports, cohort_reports, fraud_jobs, product_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_bound_scan_pushes_date_filter(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = product_reports.events_in_range(spark, small_dir)
    text = plan_text(df)
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(date" in text and "LessThanOrEqual(date" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(product_reports.daily_active_users(spark, small_dir))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("missions_snapshot" not in line for line in read_schema)


@pytest.mark.parametrize(
    "job",
    [cohort_reports.cohort_cube, product_reports.sessionize, product_reports.error_context, product_reports.event_neighbours,
     fraud_jobs.purchase_flow_anomaly, product_reports.segment_asof_join],
)
def test_no_cartesian_or_python_rows(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


@pytest.mark.parametrize("name", fraud.DETECTORS)
def test_the_log_is_summed_up_per_user_before_it_meets_installs(spark, small_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a table of installs too large to broadcast
    try:
        lines = getattr(fraud_jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = [re.search(r"[A-Z]", line).start() for line in lines]
    installs = next(i for i, line in enumerate(lines) if "Relation" in line and "install_time" in line)
    join = max(i for i in range(installs) if "Join" in lines[i] and depth[i] < depth[installs])
    log_side = "\n".join(lines[join + 1 : installs])
    assert re.search(r"Aggregate \[distinct_id#\d+(, _groupingexpression#\d+L?)*\]", log_side), "\n".join(lines)


def test_overlapping_periods_read_the_log_once(spark, small_dir):
    text = plan_text(business_reports.liveops_performance(spark, small_dir))
    assert len([line for line in text.splitlines() if "FileScan" in line and "res_timestamp" in line]) == 1


def test_detectors_do_not_send_all_users_through_the_driver(spark, small_dir):
    from tidepool.operators import fraud
    from tidepool.sources.tables import Tables

    t = Tables(spark, small_dir)
    plan = fraud.suspicious_price(t.game_events, t.installs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
