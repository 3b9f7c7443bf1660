"""Configuration audit: what each user received versus what was intended.

Observed configuration comes from JSON snapshots in the event log (parsed
once with ``from_json`` into typed structs); intended configuration comes
from the wide mission sheet, reshaped to long form.  Both sides are joined on
(live-ops id, segment, position) - small dimension tables against per-user
rows - and compared field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import (
    CONFIG_LOADED,
    MISSIONS_STATE,
    PURCHASE,
    RACE_STATE,
    strip_all,
)
from tidepool.operators.rollups import order_key

MISSIONS_SCHEMA = (
    "struct<config_segment: string, mission_tasks: array<struct<position: bigint, item_id_1: bigint,"
    " item_quantity_1: bigint, mission_type: string, target_amount: bigint>>>"
)
RACE_SCHEMA = (
    "struct<config_segment: string, current_level: bigint, target_points: bigint, place_rewards: array<struct<place: bigint,"
    " item_id_1: bigint, item_quantity_1: bigint, item_id_2: bigint, item_quantity_2: bigint>>>"
)
TIMED_TASK_SCHEMA = (
    "struct<liveops_id: bigint, task_id: bigint, item_id_1: bigint, item_quantity_1: bigint, item_id_2: bigint,"
    " item_quantity_2: bigint, item_id_3: bigint, item_quantity_3: bigint, is_progressive: boolean>"
)
SEGMENTS_SCHEMA = (
    "array<struct<config_id: bigint, config_segment: string, config_type: string, liveops_id: bigint, liveops_segment: string>>"
)
POSITIONS = 8


def is_json_object(col: str) -> F.Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(F.col(col))).startswith("OBJECT"), F.lit(False))


def is_json_array(col: str) -> F.Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(F.col(col))).startswith("ARRAY"), F.lit(False))


def mission_tasks(events: DataFrame) -> DataFrame:
    """Explode ``missions_snapshot`` into one row per task (bad JSON skipped)."""
    ev = events.filter(F.col("missions_snapshot").isNotNull() & is_json_object("missions_snapshot"))
    snap = F.from_json("missions_snapshot", MISSIONS_SCHEMA)
    keep = [c for c in ev.columns if c != "missions_snapshot"]
    out = ev.select(*keep, snap["config_segment"].alias("config_segment"), F.explode_outer(snap["mission_tasks"]).alias("_t"))
    return out.filter(F.col("_t").isNotNull()).select(*keep, "config_segment", "_t.*")


def latest_snapshots(events: DataFrame, name: str, key_col: str, payload: str) -> DataFrame:
    """Per (user, live-ops id) the newest event of ``name`` with a JSON-object payload."""
    ev = events.filter(
        (F.col("mp_event_name") == name) & F.col(key_col).isNotNull() & F.col(payload).isNotNull() & is_json_object(payload)
    )
    g = ev.groupBy("distinct_id", key_col).agg(F.max_by(F.col(payload), order_key()).alias(payload))
    return g


def observed_missions(events: DataFrame) -> DataFrame:
    latest = latest_snapshots(events, MISSIONS_STATE, "live_ops_id", "missions_snapshot")
    t = mission_tasks(latest)
    return t.select(
        "distinct_id", "live_ops_id", "config_segment", "position", "mission_type", "target_amount", "item_id_1", "item_quantity_1"
    )


def observed_segments(events: DataFrame) -> DataFrame:
    latest = latest_snapshots(events, MISSIONS_STATE, "live_ops_id", "missions_snapshot")
    return latest.select(
        "distinct_id", "live_ops_id", F.from_json("missions_snapshot", MISSIONS_SCHEMA)["config_segment"].alias("observed_segment")
    )


def _sheet_whole(c: str) -> F.Column:
    t = strip_all(F.col(c))
    return F.when(t.rlike(r"^-?\d+(\.0+)?$"), F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"))


def expected_config(sheet: DataFrame, positions: int = POSITIONS) -> DataFrame:
    """Wide mission sheet to one row per (live-ops id, segment, position); the later sheet row wins."""
    seg = F.lower(strip_all(F.col("segment_id")))
    latest = sheet.withColumn("segment", seg).groupBy("live_ops_id", "segment").agg(
        F.max_by(F.struct(*[F.col(c) for c in sheet.columns]), F.col("sheet_row")).alias("_r")
    )
    rows = [
        F.struct(
            F.lit(p).alias("position"),
            F.col(f"_r.sub{p}_type").alias("t"),
            F.col(f"_r.sub{p}_amount").alias("a"),
            F.col(f"_r.sub{p}_reward_id").alias("i"),
            F.col(f"_r.sub{p}_reward_count").alias("c"),
        )
        for p in range(1, positions + 1)
    ]
    long = latest.select("live_ops_id", "segment", F.explode(F.array(*rows)).alias("_p")).select("live_ops_id", "segment", "_p.*")
    long = long.filter(F.col("t").isNotNull() & (strip_all(F.col("t")) != ""))
    return long.select(
        "live_ops_id",
        "segment",
        F.col("position").cast("int").alias("position"),
        strip_all(F.col("t")).alias("mission_type"),
        _sheet_whole("a").alias("target_amount"),
        _sheet_whole("i").alias("reward_id"),
        _sheet_whole("c").alias("reward_count"),
    )


def audit_segments(observed: DataFrame, sheet: DataFrame) -> DataFrame:
    exp = sheet.select("live_ops_id", F.lower(strip_all(F.col("segment_id"))).alias("_seg")).distinct().withColumn("_hit", F.lit(True))
    o = observed.withColumn("_seg", F.lower(strip_all(F.col("observed_segment"))))
    j = o.join(F.broadcast(exp), ["live_ops_id", "_seg"], "left")
    return j.select("distinct_id", "live_ops_id", "observed_segment", F.coalesce("_hit", F.lit(False)).alias("matches"))


def _same_text(a: F.Column, b: F.Column) -> F.Column:
    na = F.coalesce(F.lower(strip_all(a)), F.lit(""))
    nb = F.coalesce(F.lower(strip_all(b)), F.lit(""))
    return na == nb


def audit_positions(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Position-by-position differences between received and intended mission tasks."""
    o = observed.withColumn("segment", F.lower(strip_all(F.col("config_segment")))).filter(F.col("position").between(1, POSITIONS))
    users = o.select("distinct_id", "live_ops_id", "segment").distinct()
    # Expected rows for each observed user's segment (users whose segment has no expected rows drop out).
    exp_u = users.join(F.broadcast(expected), ["live_ops_id", "segment"])
    oo = o.select("distinct_id", "live_ops_id", "segment", F.col("position").cast("int").alias("position"),
                  "mission_type", "target_amount", "item_id_1", "item_quantity_1", F.lit(True).alias("_o"))
    ee = exp_u.select("distinct_id", "live_ops_id", "segment", "position",
                      F.col("mission_type").alias("e_type"), "reward_id", "reward_count", F.col("target_amount").alias("e_amount"),
                      F.lit(True).alias("_e"))
    has_exp = exp_u.select("distinct_id", "live_ops_id", "segment").distinct()
    oo = oo.join(has_exp, ["distinct_id", "live_ops_id", "segment"], "left_semi")
    j = oo.join(ee, ["distinct_id", "live_ops_id", "segment", "position"], "full")
    fields = F.array_compact(F.array(
        F.when(~_same_text(F.col("mission_type"), F.col("e_type")), F.lit("mission_type")),
        F.when(~F.col("target_amount").eqNullSafe(F.col("e_amount")), F.lit("target_amount")),
        F.when(~F.col("item_id_1").eqNullSafe(F.col("reward_id")), F.lit("item_id_1")),
        F.when(~F.col("item_quantity_1").eqNullSafe(F.col("reward_count")), F.lit("item_quantity_1")),
    ))
    diff = (
        F.when(F.col("_o").isNull(), F.lit("missing_observed"))
        .when(F.col("_e").isNull(), F.lit("missing_expected"))
        .when(F.size(fields) > 0, F.array_join(F.array_sort(fields), ","))
    )
    return j.select("distinct_id", "live_ops_id", "position", diff.alias("differences")).filter(F.col("differences").isNotNull())


def observed_race(events: DataFrame) -> DataFrame:
    """Latest race snapshot per (user, race live-ops id) at board level 1, one row per place."""
    ev = events.filter(F.col("race_board_level") == 1)
    latest = latest_snapshots(ev, RACE_STATE, "race_live_ops_id", "race_snapshot")
    snap = F.from_json("race_snapshot", RACE_SCHEMA)
    out = latest.select(
        "distinct_id", "race_live_ops_id", snap["config_segment"].alias("config_segment"),
        snap["target_points"].alias("target_points"), F.explode_outer(snap["place_rewards"]).alias("_p"),
    )
    return out.select("distinct_id", "race_live_ops_id", "config_segment", "target_points", "_p.*")


def audit_race_rewards(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare race target points and 3 places x 2 rewards with the intended race configuration.

    ``expected``: live_ops_id, segment, target_points, place, item_id_1..2,
    item_quantity_1..2.  An expected 0 or NULL equals a missing reward; a
    reward ID and its count are each checked.
    """
    o = observed.withColumn("segment", F.lower(strip_all(F.col("config_segment")))).withColumnRenamed("race_live_ops_id", "live_ops_id")
    e = expected.select(
        "live_ops_id", "segment", "place", F.col("target_points").alias("e_points"),
        *[F.col(f"item_id_{r}").alias(f"e_id_{r}") for r in (1, 2)],
        *[F.col(f"item_quantity_{r}").alias(f"e_q_{r}") for r in (1, 2)],
    )
    j = o.join(F.broadcast(e), ["live_ops_id", "segment", "place"], "left")

    def norm(c):
        return F.when(F.coalesce(c, F.lit(0)) == 0, F.lit(None)).otherwise(c)

    diffs = F.array_compact(F.array(
        F.when(F.col("e_points").isNull(), F.lit("missing_expected")),
        F.when(F.col("e_points").isNotNull() & ~F.col("target_points").eqNullSafe(F.col("e_points")), F.lit("target_points")),
        *[F.when(F.col("e_points").isNotNull() & ~norm(F.col(f"item_id_{r}")).eqNullSafe(norm(F.col(f"e_id_{r}"))), F.lit(f"item_id_{r}")) for r in (1, 2)],
        *[F.when(F.col("e_points").isNotNull() & ~norm(F.col(f"item_quantity_{r}")).eqNullSafe(norm(F.col(f"e_q_{r}"))), F.lit(f"item_quantity_{r}")) for r in (1, 2)],
    ))
    return j.select(
        "distinct_id", "live_ops_id", "place", (F.size(diffs) > 0).alias("is_difference"), F.array_join(diffs, ",").alias("differences")
    )


def observed_timed_tasks(events: DataFrame) -> DataFrame:
    ev = events.filter((F.col("cycle") == 1) & F.col("tbt_snapshot").isNotNull() & is_json_object("tbt_snapshot"))
    snap = F.from_json("tbt_snapshot", TIMED_TASK_SCHEMA)
    ev = ev.withColumn("_s", snap).filter(F.col("_s.liveops_id").isNotNull())
    latest = ev.groupBy("distinct_id", F.col("_s.liveops_id").alias("liveops_id")).agg(F.max_by(F.col("_s"), order_key()).alias("_s"))
    return latest.select(
        "distinct_id", "liveops_id", F.col("_s.task_id").alias("task_id"),
        *[F.col(f"_s.item_id_{k}").alias(f"item_id_{k}") for k in (1, 2, 3)],
        F.col("_s.item_quantity_1").alias("item_quantity_1"),
    )


def intended_race(sheet: DataFrame) -> DataFrame:
    """Race sheet as one row per (live-ops id, segment, place); the later sheet row wins."""
    fields = ("target_points", "reward_1_id", "reward_1_count", "reward_2_id", "reward_2_count")
    keys = [F.col("race_live_ops_id").alias("live_ops_id"), F.lower(strip_all(F.col("segment_id"))).alias("segment"), F.col("place")]
    latest = sheet.groupBy(*keys).agg(F.max_by(F.struct(*fields), "config_row").alias("_r"))
    return latest.select(
        "live_ops_id", "segment", "place", "_r.target_points",
        *[F.col(f"_r.reward_{r}_id").alias(f"item_id_{r}") for r in (1, 2)],
        *[F.col(f"_r.reward_{r}_count").alias(f"item_quantity_{r}") for r in (1, 2)],
    )


def intended_pools(sheet: DataFrame, rewards: int = 5) -> DataFrame:
    """Timed-task sheet as one reward pool per (live-ops id, goal item); the later sheet row wins."""
    ids = F.array_compact(F.array(*[F.col(f"reward_{k}_id") for k in range(1, rewards + 1)]))
    counts = F.array_compact(F.array(*[F.col(f"reward_{k}_count") for k in range(1, rewards + 1)]))
    pool = F.struct(ids.alias("reward_ids"), counts.alias("reward_counts"))
    latest = sheet.groupBy(F.col("live_ops_id").alias("liveops_id"), "goal_item_id").agg(F.max_by(pool, "config_row").alias("_r"))
    return latest.select("liveops_id", "goal_item_id", "_r.*")


def audit_reward_pool(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Timed tasks: the task must be a goal item of its live-ops id; items 1-3 and quantity 1 must be in that goal's pool.

    ``expected``: liveops_id, goal_item_id, reward_ids (array), reward_counts (array).  An item 0 or NULL is no reward.
    """
    known = expected.select("liveops_id").distinct().withColumn("_known", F.lit(True))
    pools = expected.withColumnRenamed("goal_item_id", "task_id").withColumn("_goal", F.lit(True))
    j = observed.join(F.broadcast(known), "liveops_id", "left").join(F.broadcast(pools), ["liveops_id", "task_id"], "left")
    items = F.filter(F.array(*[F.col(f"item_id_{k}") for k in (1, 2, 3)]), lambda i: F.coalesce(i, F.lit(0)) != 0)
    in_pool = F.array_contains("reward_counts", F.col("item_quantity_1")) | (F.coalesce("item_quantity_1", F.lit(0)) == 0)
    diffs = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("missing_expected")),
        F.when(F.col("_known") & F.col("_goal").isNull(), F.lit("task_id")),
        F.when(F.col("_goal") & (F.size(F.array_except(items, "reward_ids")) > 0), F.lit("items")),
        F.when(F.col("_goal") & ~F.coalesce(in_pool, F.lit(False)), F.lit("item_quantity_1")),
    ))
    return j.select(
        "distinct_id", "liveops_id", (F.size(diffs) > 0).alias("is_difference"), F.array_join(diffs, ",").alias("differences")
    )


def audit_report(segments: DataFrame, positions: DataFrame, feature: str = "missions", segment_only: bool = False) -> DataFrame:
    """One verdict per user and live-ops id: segment mismatch first, then missing config, then field differences."""
    pos = positions.groupBy("distinct_id", "live_ops_id").agg(
        F.max(F.col("differences").isin("missing_observed", "missing_expected")).alias("_missing"),
        F.array_join(F.array_sort(F.collect_set(F.concat(F.lit("p"), F.col("position").cast("string"), F.lit(":"), F.col("differences")))), "; ").alias("_detail"),
    )
    j = segments.join(pos, ["distinct_id", "live_ops_id"], "left")
    kind = (
        F.when(~F.col("matches"), F.lit("segment_mismatch"))
        .when(F.lit(segment_only), F.lit(None))
        .when(F.coalesce("_missing", F.lit(False)), F.lit("missing_config"))
        .when(F.col("_detail").isNotNull(), F.lit("field_difference"))
    )
    return j.select(
        "distinct_id",
        F.lit(feature).alias("feature"),
        "live_ops_id",
        kind.isNotNull().alias("is_difference"),
        kind.alias("difference_type"),
        F.when(~F.col("matches"), F.concat(F.lit("segment "), F.coalesce("observed_segment", F.lit("NULL")), F.lit(" not configured")))
        .otherwise(F.col("_detail")).alias("detailed_difference"),
    )


def user_verdicts(report: DataFrame) -> DataFrame:
    """The most serious verdict of each user; of equal ones, that of the smallest live-ops id."""
    kind = F.col("difference_type")
    rank = F.when(kind == "segment_mismatch", 0).when(kind == "missing_config", 1).when(kind == "field_difference", 2).otherwise(3)
    row = F.struct(*[c for c in report.columns if c != "distinct_id"])
    return report.groupBy("distinct_id").agg(F.min_by(row, F.struct(rank, "live_ops_id")).alias("_r")).select("distinct_id", "_r.*")


def segment_at_event(events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Attach to each mission snapshot the segment from the user's last earlier config load."""
    from tidepool.operators.relational import asof_segment

    left = events.filter((F.col("mp_event_name") == MISSIONS_STATE) & F.col("missions_snapshot").isNotNull()).select(
        "distinct_id", F.col("res_timestamp").alias("ts"), "date",
        F.col("res_timestamp").alias("l_res_timestamp"), F.col("live_ops_id").alias("l_live_ops_id"),
        F.from_json("missions_snapshot", MISSIONS_SCHEMA)["config_segment"].alias("l_segment"),
    )
    right = events.filter((F.col("mp_event_name") == CONFIG_LOADED) & is_json_array("active_segments")).select(
        "distinct_id", F.col("res_timestamp").alias("ts"), "date", F.from_json("active_segments", SEGMENTS_SCHEMA).alias("r_segments")
    )
    m = asof_segment(left, right, "distinct_id", lookback_days)
    match = F.filter("r_segments", lambda s: (s["config_type"] == "missions") & (s["liveops_id"] == F.col("l_live_ops_id")))
    loaded = F.try_element_at(match, F.lit(1))["config_segment"]
    seg = F.when(F.coalesce(loaded, F.lit("")) != "", loaded).otherwise(F.col("l_segment"))
    return m.select(
        "distinct_id", F.col("l_res_timestamp").alias("res_timestamp"), F.col("l_live_ops_id").alias("live_ops_id"), seg.alias("segment")
    )


TEST_COUNTRIES = ("UA", "IL", "AM")


def clean_population(events: DataFrame, installs: DataFrame, suspects: DataFrame | None = None, countries=TEST_COUNTRIES) -> DataFrame:
    """Drop test countries, test purchases, unknown users and (optionally) suspects."""
    ev = events.filter(F.col("mp_country_code").isNotNull() & ~F.col("mp_country_code").isin(list(countries)))
    purchase = F.col("mp_event_name") == PURCHASE
    bad_purchase = purchase & (F.col("currency").eqNullSafe(F.lit("UAH")) | F.col("price_original").eqNullSafe(F.lit(0.01)))
    ev = ev.filter(~bad_purchase)
    ev = ev.join(installs.select("distinct_id"), "distinct_id", "left_semi")
    if suspects is not None:
        ev = ev.join(suspects.select("distinct_id"), "distinct_id", "left_anti")
    return ev
