"""Monitoring: per-minute counts, rule-driven alerts, cooldowns, daily caps,
temporary-user detection and audience outboxes.

Rules are a small sheet (tens of rows) and are broadcast; events are scanned
once per job with the time bound pushed into the scan.  Cooldown replays are
sequential per rule and run as grouped pandas functions: one group holds
the alert ledger of one rule, whose size is bounded by the ledger's
retention and the alert schedule, not by the event volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.columns import (
    PRIVACY_IMPRESSION,
    STATE_RESTORE,
    as_timestamp,
    clean_events,
    epoch_ms,
    lit_date,
)
from tidepool.sources.events import scan_events


def _ms_to_ts(ms: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000.0, tz=dt.timezone.utc)


def first_values(df: DataFrame, keys: Sequence[str], value: str, k: int, name: str = "samples") -> DataFrame:
    """Up to ``k`` smallest distinct values per key, as a sorted array.

    ``row_number() <= k`` becomes a window group limit, which keeps only k
    rows per key in each task before the shuffle, so a hot key never ships
    or collects more than k values.
    """
    from pyspark.sql import Window

    d = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(value)
    top = d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return top.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(name))


def minute_counts(events: DataFrame, start, end, samples: int = 3) -> DataFrame:
    """Count and up to ``samples`` user ids per event name and UTC minute in ``[start, end)``."""
    ev = scan_events(events, start, end)
    ev = clean_events(ev, ["distinct_id", "res_timestamp", "mp_event_name", "date"])
    ev = ev.withColumn("minute", F.date_trunc("minute", F.timestamp_millis(F.floor("res_timestamp").cast("long"))))
    counts = ev.groupBy("mp_event_name", "minute").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.join(first_values(ev, ["mp_event_name", "minute"], "distinct_id", samples), ["mp_event_name", "minute"], "left")


def recently_sent(history: DataFrame, as_of, seconds: int) -> DataFrame:
    """Rule ids with a successful send in ``(as_of - seconds, as_of]``."""
    t = as_timestamp(as_of)
    lo = F.lit(t) - F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return (
        history.filter(F.col("success") & (F.col("execution_timestamp") > lo) & (F.col("execution_timestamp") <= F.lit(t)))
        .select("rule_id")
        .distinct()
    )


def _match_events(events: DataFrame, rules: DataFrame, lo_ms: float, hi_ms: float, prefix: bool) -> DataFrame:
    """Events in ``[lo, hi)`` paired with the rules they match (exact, or prefix when allowed).

    Exact rules are an equi-join on the name; prefix rules a broadcast join
    with ``startswith`` against the handful of prefix rules.
    """
    ev = events.filter((F.col("res_timestamp") >= lo_ms) & (F.col("res_timestamp") < hi_ms))
    exact_rules = rules.filter(F.col("match_type") != "prefix") if prefix else rules
    exact = ev.join(F.broadcast(exact_rules.select("rule_id", F.col("name").alias("mp_event_name"))), "mp_event_name")
    if not prefix:
        return exact
    pr = F.broadcast(rules.filter(F.col("match_type") == "prefix").select("rule_id", F.col("name").alias("_prefix")))
    pre = ev.join(pr, F.col("mp_event_name").startswith(F.col("_prefix"))).drop("_prefix")
    return exact.unionByName(pre)


def _window_bounds(as_of, minutes_back: float) -> tuple[float, float]:
    hi = epoch_ms(as_of)
    return hi - minutes_back * 60_000.0, hi


def spike_alerts(events: DataFrame, rules: DataFrame, history: DataFrame, as_of, slack_minutes: int = 5, cooldown_s: int = 300) -> DataFrame:
    """Rules whose per-minute count exceeded the threshold in the last ``window + 5`` minutes."""
    hi = epoch_ms(as_of)
    max_window = rules.agg(F.max("window_minutes")).first()[0] or 0
    lo_all = hi - (max_window + slack_minutes) * 60_000.0
    ev = scan_events(events, _ms_to_ts(lo_all), _ms_to_ts(hi))
    ev = clean_events(ev, ["distinct_id", "res_timestamp", "mp_event_name", "date"])
    m = ev.join(F.broadcast(rules.select("rule_id", F.col("name").alias("mp_event_name"), "threshold", "window_minutes")), "mp_event_name")
    m = m.filter(F.col("res_timestamp") >= F.lit(hi) - (F.col("window_minutes") + slack_minutes) * 60_000.0)
    per_min = m.groupBy("rule_id", F.floor(F.col("res_timestamp") / 60_000.0).alias("_min")).agg(
        F.count(F.lit(1)).alias("n"), F.first("threshold").alias("threshold")
    )
    spikes = per_min.filter(F.col("n") > F.col("threshold"))
    g = spikes.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("spike_minutes"), F.sum("n").cast("long").alias("total"), F.max("n").cast("long").alias("peak")
    )
    g = g.join(recently_sent(history, as_of, cooldown_s), "rule_id", "left_anti")
    return g.join(F.broadcast(rules.select("rule_id", "name")), "rule_id").select("rule_id", "name", "spike_minutes", "total", "peak")


def trailing_count_alerts(
    events: DataFrame, rules: DataFrame, history: DataFrame, as_of, slack_minutes: int = 1, cooldown_s: int = 120, samples: int = 3
) -> DataFrame:
    """Rules whose event count over the trailing ``window + 1`` minutes exceeds the threshold."""
    hi = epoch_ms(as_of)
    max_window = rules.agg(F.max("window_minutes")).first()[0] or 0
    lo_all = hi - (max_window + slack_minutes) * 60_000.0
    ev = scan_events(events, _ms_to_ts(lo_all), _ms_to_ts(hi))
    ev = clean_events(ev, ["distinct_id", "res_timestamp", "mp_event_name", "date"])
    m = ev.join(F.broadcast(rules.select("rule_id", F.col("name").alias("mp_event_name"), "threshold", "window_minutes")), "mp_event_name")
    m = m.filter(F.col("res_timestamp") >= F.lit(hi) - (F.col("window_minutes") + slack_minutes) * 60_000.0)
    g = m.groupBy("rule_id").agg(F.count(F.lit(1)).alias("event_count"), F.first("threshold").alias("threshold"))
    g = g.filter(F.col("event_count") > F.col("threshold")).join(recently_sent(history, as_of, cooldown_s), "rule_id", "left_anti")
    g = g.join(first_values(m, ["rule_id"], "distinct_id", samples), "rule_id", "left")
    return g.join(F.broadcast(rules.select("rule_id", "name")), "rule_id").select("rule_id", "name", "event_count", "samples")


def affected_user_alerts(events: DataFrame, rules: DataFrame, history: DataFrame, as_of, minutes: int = 15, cooldown_s: int = 7200) -> DataFrame:
    """Rules whose matching events (exact or prefix) reach too many distinct users in the last 15 minutes."""
    lo, hi = _window_bounds(as_of, minutes)
    ev = scan_events(events, _ms_to_ts(lo), _ms_to_ts(hi)).select("distinct_id", "mp_event_name", "res_timestamp")
    m = _match_events(ev, rules, lo, hi, prefix=True)
    g = m.groupBy("rule_id").agg(F.count_distinct("distinct_id").alias("affected_users"))
    g = g.join(F.broadcast(rules.select("rule_id", "name", "threshold")), "rule_id")
    g = g.filter(F.col("affected_users") > F.col("threshold")).join(recently_sent(history, as_of, cooldown_s), "rule_id", "left_anti")
    return g.select("rule_id", "name", "affected_users")


def affected_share(events: DataFrame, name: str, start, end) -> DataFrame:
    ev = scan_events(events, start, end).select("distinct_id", "mp_event_name")
    u = ev.groupBy("distinct_id").agg(F.max(F.col("mp_event_name") == name).alias("_hit"))
    g = u.agg(F.count(F.when(F.col("_hit"), True)).alias("affected_users"), F.count(F.lit(1)).alias("active_users"))
    return g.select(
        "affected_users", "active_users", F.try_divide(F.col("affected_users").cast("double"), F.when(F.col("active_users") > 0, F.col("active_users"))).alias("affected_share")
    )


def alert_history_rows(alerts: DataFrame, as_of, resolution: str = "M", channel: str = "#alerts") -> DataFrame:
    """Ledger rows for sent alerts, keyed by rule and evaluation time so replays do not duplicate."""
    t = as_timestamp(as_of)
    return alerts.select(
        F.col("rule_id"),
        F.col("name").alias("alert_name"),
        F.lit(channel).alias("channel"),
        F.lit(resolution).alias("resolution"),
        F.lit(True).alias("alert_generated"),
        F.lit(True).alias("success"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(t).alias("execution_timestamp"),
        F.lit(t.date()).alias("execution_date"),
        F.to_json(F.struct(*[F.col(c) for c in alerts.columns])).alias("payload"),
    )


def alert_outbox(alerts: DataFrame, as_of, channel: str = "#alerts") -> DataFrame:
    """One message per alert, keyed by (rule, time) so a replayed batch writes the same key."""
    t = as_timestamp(as_of)
    return alerts.select(
        F.concat_ws(":", F.col("rule_id").cast("string"), F.lit(t.isoformat())).alias("message_key"),
        F.lit(channel).alias("channel"),
        F.to_json(F.struct(*[F.col(c) for c in alerts.columns])).alias("text"),
    )


# ----------------------------------------------------------- replays ---

_COOLDOWN_OUT = T.StructType([
    T.StructField("history_id", T.LongType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("sent", T.BooleanType()),
])


def _cooldown_group(seconds: float, strict: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["execution_timestamp", "history_id"], kind="mergesort")
        last = None
        sent = []
        for ts in pdf["execution_timestamp"]:
            ok = last is None or ((ts - last).total_seconds() >= seconds if strict else (ts - last).total_seconds() > seconds)
            sent.append(ok)
            if ok:
                last = ts
        return pd.DataFrame({"history_id": pdf["history_id"].astype("int64"), "rule_id": pdf["rule_id"].astype("int64"), "sent": sent})

    return run


def replay_cooldown(candidates: DataFrame, seconds: float = 7200, strict_window: bool = True) -> DataFrame:
    """Sent when no earlier *sent* candidate of the rule lies within the cooldown.

    Suppressed candidates do not restart the timer, so the decision depends
    on the previous decision: a sequential scan per rule.
    ``strict_window``: an earlier send exactly ``seconds`` before still blocks
    only when it is *less* than ``seconds`` earlier.
    """
    c = candidates.select("history_id", "rule_id", "execution_timestamp")
    return c.groupBy("rule_id").applyInPandas(_cooldown_group(seconds, strict_window), _COOLDOWN_OUT)


def daily_cap(history: DataFrame, cap: int = 3) -> DataFrame:
    """Hourly alerts capped once the day's earlier successful sends for (rule, channel) reach ``cap``."""
    from pyspark.sql import Window

    h = history.filter(F.col("alert_generated") & (F.col("resolution") == "H"))
    # One (rule, channel, day) holds at most 24 hourly evaluations.
    w = Window.partitionBy("rule_id", "channel", "execution_date").orderBy("execution_timestamp", "history_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = F.coalesce(F.sum(F.col("success").cast("int")).over(w), F.lit(0))
    return h.select("history_id", "rule_id", "execution_date", (earlier >= cap).alias("capped"))


# ------------------------------------------------------------ sql rules ---


TIERS = ("sandbox", "non_critical", "critical")


def rule_problem(rule: Row) -> str | None:
    """Why a stored rule cannot be used, or None."""
    thresholds = [rule[f"threshold_{tier}"] for tier in TIERS if rule[f"threshold_{tier}"] is not None]
    if rule["resolution"] not in ("H", "D"):
        return "resolution is neither H nor D"
    if not thresholds:
        return "no threshold"
    return "threshold of 0 or less" if min(thresholds) <= 0 else None


def measure_rule(spark: SparkSession, sql: str) -> Row:
    """``n`` rows of a rule's result, whether all its count columns are 0, and one row as JSON, in one pass."""
    result = spark.sql(sql)
    counts = [f for f in result.schema.fields if "count" in f.name.lower()]
    zero = [F.coalesce(F.col(f"`{f.name}`") == 0, F.lit(False)) if isinstance(f.dataType, T.NumericType) else F.lit(False) for f in counts]
    silent = F.bool_and(reduce(Column.__and__, zero)) if zero else F.lit(False)
    return result.agg(F.count(F.lit(1)).alias("n"), F.coalesce(silent, F.lit(False)).alias("silent"), F.min(F.to_json(F.struct("*"))).alias("sample")).first()


def evaluate_alert_sheet(spark: SparkSession, rules: DataFrame, log: DataFrame, run_date) -> tuple[DataFrame, DataFrame]:
    """Decide for each usable rule and tier whether to alert; also returns the active rules that cannot be used.

    ``rules`` is a sheet that people keep by hand; each statement in it runs once, on the views of ``spark``, and only its
    count and one row come back.  A statement that fails is reported and does not stop the others.  An hourly rule is capped
    once ``log`` has as many alerts of the day as its tier allows.
    """
    active = rules.where(F.col("is_active") == "T").collect()
    measured: dict[str, tuple] = {}
    found, unusable = [], []
    for rule in active:
        if problem := rule_problem(rule):
            unusable.append((rule["alert_id"], rule["name"], problem))
            continue
        if rule["sql"] not in measured:
            try:
                measured[rule["sql"]] = (*measure_rule(spark, rule["sql"]), None)
            except PySparkException as error:
                measured[rule["sql"]] = (None, False, None, str(error)[:1000])
        for tier in TIERS:
            if rule[f"threshold_{tier}"] is not None:
                cap = rule[f"max_hourly_alerts_{tier}"] if rule["resolution"] == "H" else None
                found.append((rule["alert_id"], rule["name"], tier, rule[f"threshold_{tier}"], cap, *measured[rule["sql"]]))
    schema = "alert_id long, name string, tier string, threshold long, cap long, row_count long, silent boolean, sample string, error string"
    session = log.sparkSession
    sent = log.where((F.col("execution_date") == lit_date(run_date)) & F.col("alert_generated") & F.col("success"))
    sent = sent.groupBy("alert_id", "tier").agg(F.count(F.lit(1)).alias("sent"))
    decision = (
        F.when(F.col("row_count").isNull(), "failed")
        .when((F.col("row_count") < F.col("threshold")) | F.col("silent"), "quiet")
        .when((F.col("cap") > 0) & (F.coalesce("sent", F.lit(0)) >= F.col("cap")), "capped")
        .otherwise("sent")
    )
    decided = session.createDataFrame(found, schema).join(sent, ["alert_id", "tier"], "left")
    decided = decided.select("alert_id", "name", "tier", "threshold", "row_count", decision.alias("decision"), "sample", "error")
    return decided, session.createDataFrame(unusable, "alert_id long, name string, reason string")


# ------------------------------------------------------- temporary users ---


def temporary_users(events: DataFrame, as_of=None, known: DataFrame | None = None, within_s: float = 120.0, days_back: int | None = 2) -> DataFrame:
    """Android users whose privacy screen is followed within two minutes by a state restore on the same device.

    A semi join on (device, time bucket) with the range as a residual: each
    privacy event looks at the restore events of its device in the buckets
    its window touches, so no pair set is materialized beyond that.
    """
    from tidepool.operators.relational import interval_pairs

    priv = events.filter(
        (F.col("mp_event_name") == PRIVACY_IMPRESSION) & (F.col("mp_os") == "Android") & F.col("device_id").isNotNull()
    )
    if days_back is not None and as_of is not None:
        lo = epoch_ms(as_of) - days_back * 86_400_000.0
        priv = priv.filter((F.col("date") >= F.lit(_ms_to_ts(lo).date())) & (F.col("res_timestamp") >= lo))
    priv = priv.select("distinct_id", "device_id", F.col("res_timestamp").alias("l_ts"))
    restores = events
    if days_back is not None and as_of is not None:
        restores = restores.filter((F.col("date") >= F.lit(_ms_to_ts(lo).date())) & (F.col("res_timestamp") >= lo))
    restores = (
        restores.filter((F.col("mp_event_name") == STATE_RESTORE) & F.col("device_id").isNotNull())
        .select("device_id", F.col("res_timestamp").alias("r_ts"))
        .distinct()
    )
    pairs = interval_pairs(priv, restores, "device_id", 0.0, within_s * 1000.0)
    users = pairs.select("distinct_id").distinct()
    if known is not None:
        users = users.join(known.select("distinct_id"), "distinct_id", "left_anti")
    return users


def audience_batches(users: DataFrame, marker: str, as_of, batch_size: int = 200) -> DataFrame:
    """Profile-update payloads of at most ``batch_size`` users each.

    Users are hashed into ``ceil(n / batch_size) * 2`` buckets (expected
    half-full), numbered within each bucket, and split into batches of at
    most ``batch_size``; no batch depends on a global order.
    """
    t = as_timestamp(as_of).strftime("%Y-%m-%dT%H:%M:%SZ")
    u = users.filter(F.col("distinct_id").isNotNull()).select("distinct_id").distinct()
    n = u.count()
    buckets = max(1, -(-n // batch_size) * 2)
    from pyspark.sql import Window

    u = u.withColumn("_bucket", F.pmod(F.xxhash64("distinct_id"), F.lit(buckets)))
    w = Window.partitionBy("_bucket").orderBy("distinct_id")
    u = u.withColumn("_slot", F.floor((F.row_number().over(w) - 1) / batch_size))
    item = F.struct(
        F.col("distinct_id").alias("$distinct_id"),
        F.struct(F.lit(True).alias(marker), F.lit(t).alias(f"{marker}_updated_at")).alias("$set"),
    )
    g = u.groupBy("_bucket", "_slot").agg(F.collect_list(item).alias("_items"))
    return g.select(
        (F.col("_bucket") * 1_000_000 + F.col("_slot")).cast("long").alias("batch_id"),
        F.size("_items").cast("long").alias("n_users"),
        F.to_json("_items").alias("payload"),
    )
