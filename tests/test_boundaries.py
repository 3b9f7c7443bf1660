"""Hand-built rows on both sides of the default thresholds (all ids and values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tidepool.operators import fraud, monitoring, relational

EVENT_COLS = [
    ("distinct_id", T.StringType()), ("mp_event_name", T.StringType()), ("res_timestamp", T.DoubleType()), ("date", T.DateType()),
    ("counter_per_session_game_side", T.LongType()), ("mp_os", T.StringType()), ("mp_country_code", T.StringType()),
    ("device_id", T.StringType()), ("chapter", T.DoubleType()), ("credit_balance", T.DoubleType()), ("metapoint_balance", T.DoubleType()),
    ("delta_credits", T.DoubleType()), ("price_original", T.DoubleType()), ("price_usd", T.DoubleType()), ("currency", T.StringType()),
    ("purchase_id", T.StringType()), ("google_order_number", T.StringType()), ("checkout_id", T.StringType()),
    ("payment_platform", T.StringType()), ("revenue", T.DoubleType()), ("is_turbo_tip_jar", T.LongType()), ("error_code", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_COLS])
BASE_MS = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc).timestamp() * 1000


def ev(spark, rows):
    full = []
    for r in rows:
        d = {n: None for n, _ in EVENT_COLS}
        d.update(r)
        ms = d["res_timestamp"]
        d["date"] = d["date"] or dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).date()
        d["ingested_at"] = d["ingested_at"] or dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)
        full.append(tuple(d[n] for n, _ in EVENT_COLS))
    return spark.createDataFrame(full, SCHEMA)


def users(spark, ids, platform="Apple", install=dt.date(2025, 4, 1)):
    return spark.createDataFrame([(i, install, platform) for i in ids], "distinct_id string, install_date date, platform string")


def ids(df):
    return sorted(r["distinct_id"] for r in df.select("distinct_id").collect())


def test_excessive_harvests_needs_22_on_three_days(spark):
    rows = []
    for user, excess, days in (("a", 22, 3), ("b", 22, 2), ("c", 21, 3)):
        for d in range(days):
            for i in range(excess):
                rows.append({"distinct_id": user, "mp_event_name": "rewards_harvest_collect", "res_timestamp": BASE_MS + d * 86_400_000 + i * 1000})
    out = fraud.excessive_harvests(ev(spark, rows), users(spark, ["a", "b", "c"]))
    assert ids(out) == ["a"]


@pytest.mark.parametrize("gap_ms,flagged", [(1000.0, True), (7999.0, True), (999.0, False), (8000.0, False)])
def test_rapid_purchase_gap_in_whole_seconds(spark, gap_ms, flagged):
    rows = [
        {"distinct_id": "a", "mp_event_name": "purchase_successful", "res_timestamp": BASE_MS, "mp_os": "Apple"},
        {"distinct_id": "a", "mp_event_name": "purchase_successful", "res_timestamp": BASE_MS + gap_ms, "mp_os": "Apple"},
        {"distinct_id": "b", "mp_event_name": "purchase_successful", "res_timestamp": BASE_MS, "mp_os": "Android"},
        {"distinct_id": "b", "mp_event_name": "purchase_successful", "res_timestamp": BASE_MS + 2000, "mp_os": "Android"},
    ]
    out = fraud.rapid_purchases(ev(spark, rows), users(spark, ["a", "b"]))
    assert ids(out) == (["a"] if flagged else [])


def test_high_balance_is_strictly_above(spark):
    rows = [
        {"distinct_id": "a", "mp_event_name": "merge", "res_timestamp": BASE_MS, "credit_balance": 245_001.0},
        {"distinct_id": "b", "mp_event_name": "merge", "res_timestamp": BASE_MS, "credit_balance": 245_000.0},
    ]
    assert ids(fraud.high_balance(ev(spark, rows), users(spark, ["a", "b"]))) == ["a"]


def test_refund_share_boundaries(spark):
    rows, orders = [], []
    for user, n, refunded in (("a", 6, 2), ("b", 8, 2), ("c", 5, 5)):
        for i in range(n):
            o = f"GPA.{user}{i}"
            rows.append({"distinct_id": user, "mp_event_name": "purchase_successful", "res_timestamp": BASE_MS + i * 1000,
                         "mp_os": "Android", "google_order_number": o})
            if i < refunded:
                orders.append((o, dt.date(2025, 9, 2), "Refund"))
    store = spark.createDataFrame(orders, "order_number string, order_charged_date date, financial_status string")
    out = fraud.refund_abuse(ev(spark, rows), users(spark, ["a", "b", "c"]), store)
    assert ids(out) == ["a"]


def test_unexplained_jump_threshold_and_reward_nearby(spark):
    def seq(user, jump, names=("merge", "merge", "merge", "merge")):
        vals = [1000.0, 1000.0 + jump, 1000.0 + jump, 1000.0 + jump]
        return [{"distinct_id": user, "mp_event_name": n, "res_timestamp": BASE_MS + i * 1000, "credit_balance": v}
                for i, (n, v) in enumerate(zip(names, vals))]
    rows = seq("a", 40_001) + seq("b", 40_000) + seq("c", 40_001, ("merge", "merge", "merge", "reward_claimed"))
    out = fraud.unexplained_balance_jump(ev(spark, rows), users(spark, ["a", "b", "c"]))
    assert ids(out) == ["a"]


@pytest.mark.parametrize("gap_s,found", [(0.0, True), (120.0, True), (120.001, False)])
def test_temporary_user_window(spark, gap_s, found):
    rows = [
        {"distinct_id": "a", "mp_event_name": "impression_privacy", "res_timestamp": BASE_MS, "mp_os": "Android", "device_id": "d1"},
        {"distinct_id": "z", "mp_event_name": "impression_restore_user_state_by_device_id", "res_timestamp": BASE_MS + gap_s * 1000, "device_id": "d1"},
        {"distinct_id": "b", "mp_event_name": "impression_privacy", "res_timestamp": BASE_MS, "mp_os": "Android", "device_id": "d2"},
        {"distinct_id": "y", "mp_event_name": "impression_restore_user_state_by_device_id", "res_timestamp": BASE_MS + 10_000, "device_id": "d3"},
    ]
    out = monitoring.temporary_users(ev(spark, rows), as_of=None, days_back=None)
    assert ids(out) == (["a"] if found else [])


def test_session_breaks_only_after_more_than_thirty_minutes(spark):
    m = 60_000.0
    rows = [
        {"distinct_id": "a", "mp_event_name": "x", "res_timestamp": BASE_MS},
        {"distinct_id": "a", "mp_event_name": "x", "res_timestamp": BASE_MS + 30 * m},
        {"distinct_id": "a", "mp_event_name": "x", "res_timestamp": BASE_MS + 60 * m + 1},
    ]
    out = relational.sessionize(ev(spark, rows)).orderBy("session_index").collect()
    assert [r["events"] for r in out] == [2, 1]


def test_cooldown_suppressed_alerts_do_not_restart_timer(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    hist = spark.createDataFrame(
        [(1, 7, t0), (2, 7, t0 + dt.timedelta(seconds=200)), (3, 7, t0 + dt.timedelta(seconds=300)), (4, 7, t0 + dt.timedelta(seconds=599))],
        "history_id long, rule_id long, execution_timestamp timestamp",
    )
    out = {r["history_id"]: r["sent"] for r in monitoring.replay_cooldown(hist, 300).collect()}
    assert out == {1: True, 2: False, 3: True, 4: False}
