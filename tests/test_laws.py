"""Queries without a fixed output checked by their laws and against brute-force replays."""

import json
import os

from pyspark.sql import functions as F

from tidepool.plans import monitoring_jobs


def test_audience_batches_laws(spark, small_dir):
    rows = monitoring_jobs.audience_outbox(spark, small_dir).collect()
    users = [u["$distinct_id"] for r in rows for u in json.loads(r["payload"])]
    expected = {
        r["distinct_id"]
        for r in spark.read.parquet(os.path.join(small_dir, "installs.parquet")).filter(F.col("mediasource") == "freecash").collect()
    }
    assert sorted(users) == sorted(expected)
    assert all(1 <= r["n_users"] <= 200 and r["n_users"] == len(json.loads(r["payload"])) for r in rows)
    assert len({r["batch_id"] for r in rows}) == len(rows)


def python_cooldown(rows, seconds):
    last, out = {}, {}
    for hid, rule, ts in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        ok = rule not in last or (ts - last[rule]).total_seconds() >= seconds
        out[hid] = ok
        if ok:
            last[rule] = ts
    return out


def test_cooldown_replay_matches_python(spark, small_dir):
    hist = spark.read.parquet(os.path.join(small_dir, "alert_history.parquet")).filter("alert_generated")
    rows = [(r["history_id"], r["rule_id"], r["execution_timestamp"]) for r in hist.collect()]
    got = {r["history_id"]: r["sent"] for r in monitoring_jobs.alert_cooldown(spark, small_dir).collect()}
    assert got == python_cooldown(rows, 7200)


def test_approximate_dau_within_bounds(spark, data_root):
    import os

    from tidepool.plans import product_reports

    d = os.path.join(data_root, "sf0.01")
    ev = spark.read.parquet(os.path.join(d, "game_events.parquet"))
    exact = {r["date"]: r["n"] for r in ev.groupBy("date").agg(F.count_distinct("distinct_id").alias("n")).collect()}
    approx = {r["date"]: r["dau_approx"] for r in product_reports.approx_active_users(spark, d).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n >= 100:
            assert abs(approx[day] - n) <= 0.05 * n
        else:
            assert abs(approx[day] - n) <= 5


def test_segment_asof_join_matches_brute_force(spark, data_root):
    import datetime as dt
    import json as js
    import os

    import pyarrow.parquet as pq

    from tidepool.plans import product_reports

    d = os.path.join(data_root, "sf0.01")
    ev = pq.read_table(os.path.join(d, "game_events.parquet")).to_pandas()
    left = ev[(ev.mp_event_name == "missions_state") & ev.missions_snapshot.notna()]
    right = []
    for r in ev[ev.mp_event_name == "config_loaded"].itertuples():
        try:
            arr = js.loads(r.active_segments) if r.active_segments is not None else None
        except ValueError:
            continue
        if isinstance(arr, list):
            right.append((r.distinct_id, r.res_timestamp, r.date, arr))
    by_user = {}
    for u, t, day, arr in right:
        by_user.setdefault(u, []).append((t, day, arr))
    expected = set()
    for r in left.itertuples():
        snap = js.loads(r.missions_snapshot)
        cands = [c for c in by_user.get(r.distinct_id, []) if c[0] < r.res_timestamp and c[1] >= r.date - dt.timedelta(days=7)]
        seg = snap.get("config_segment")
        if cands:
            best = max(c[0] for c in cands)
            tied = [c for c in cands if c[0] == best]
            if len(tied) > 1:
                continue
            live = None if r.live_ops_id is None or r.live_ops_id != r.live_ops_id else int(r.live_ops_id)
            match = [e for e in tied[0][2] if isinstance(e, dict) and e.get("config_type") == "missions" and e.get("liveops_id") == live]
            if match and match[0].get("config_segment"):
                seg = match[0]["config_segment"]
        expected.add((r.distinct_id, r.res_timestamp, seg))
    got = {(x.distinct_id, x.res_timestamp, x.segment) for x in product_reports.segment_asof_join(spark, d).collect()}
    assert expected <= got
