"""Compare a Spark query result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "game_events", "raw_exports", "installs", "campaign_spend", "ad_impressions", "store_orders", "liveops_calendar",
    "alert_rules", "alert_history", "mission_sheet", "privacy_messages", "deletion_ledger", "documents", "embeddings", "benchmark",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, columns=None) -> list[str]:
    """Multiset comparison with float tolerance; returns a list of problems (empty when equal)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    got_rows = spark_df.collect()
    cols = columns or [c for c in spark_df.columns if c in names]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in got_rows), key=repr)
    exp_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in exp_raw), key=repr)
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != expected {len(exp)}")
    gi = {}
    for r in got:
        gi.setdefault(tuple(repr(x) if not isinstance(x, float) else "f" for x in r), []).append(r)
    missing = 0
    for r in exp:
        key = tuple(repr(x) if not isinstance(x, float) else "f" for x in r)
        cands = gi.get(key, [])
        hit = next((i for i, c in enumerate(cands) if _close(c, r)), None)
        if hit is None:
            missing += 1
            if missing <= 3:
                problems.append(f"expected row not found: {r}")
        else:
            cands.pop(hit)
    extra = sum(len(v) for v in gi.values())
    if extra:
        left = [r for v in gi.values() for r in v][:3]
        problems.append(f"{extra} unexpected rows, e.g. {left}")
    return problems
