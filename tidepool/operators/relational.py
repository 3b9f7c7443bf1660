"""Joins and ordered-window operators over the event log.

* as-of join: union of left and right rows, then the last right row before
  each left row in one ordered pass (no pair explosion);
* interval joins: equi-join on the key plus a time *bucket*, so each task only
  pairs rows within one short time span even for a hot key;
* neighbours, sessions and state loss: the bucketed sequence helpers from
  :mod:`tidepool.functions.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import CLIENT_ERROR, PURCHASE, clean_events, event_time, row_fingerprint
from tidepool.functions.sequence import add_neighbours, add_running_sum, time_bucket


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """Newest row per key as one aggregate: ``max_by`` over an ordering struct."""
    packed = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols if c not in keys])


def event_order(df: DataFrame) -> list[Column]:
    """Total order within a user: time, counter (NULL first), then a row fingerprint."""
    return [
        F.col("res_timestamp").asc(),
        F.col("counter_per_session_game_side").asc_nulls_first(),
        F.col("_fp").asc(),
    ]


def with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("_fp", row_fingerprint(df))


def event_neighbours(events: DataFrame, target: str = PURCHASE) -> DataFrame:
    """Each target event with its 1-based position and the adjacent event names (NULLs kept)."""
    ev = clean_events(events, ["distinct_id", "res_timestamp", "counter_per_session_game_side", "mp_event_name"])
    ev = with_fingerprint(ev)
    seq = add_neighbours(ev, ["distinct_id"], event_order(ev), ["mp_event_name"], back=1, ahead=1, seq="seq")
    out = seq.filter(F.col("mp_event_name") == target)
    return out.select(
        "distinct_id",
        "res_timestamp",
        "seq",
        F.col("prev1_mp_event_name").alias("prev_event"),
        F.col("next1_mp_event_name").alias("next_event"),
    )


def sessionize(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions per user: a new one after strictly more than ``gap`` idle minutes."""
    ev = clean_events(events, ["distinct_id", "res_timestamp", "mp_event_name"])
    ev = with_fingerprint(ev)
    order = [F.col("res_timestamp").asc(), F.col("_fp").asc()]
    n = add_neighbours(ev, ["distinct_id"], order, ["res_timestamp"], back=1, ahead=0)
    gap_ms = gap_minutes * 60_000.0
    n = n.withColumn(
        "_new",
        F.when(
            F.col("prev1_res_timestamp").isNull() | ((F.col("res_timestamp") - F.col("prev1_res_timestamp")) > gap_ms), 1
        ).otherwise(0),
    )
    s = add_running_sum(n, ["distinct_id"], order, "_new", "session_index")
    return s.groupBy("distinct_id", "session_index").agg(
        event_time(F.min("res_timestamp")).alias("session_start"),
        event_time(F.max("res_timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).select(F.col("distinct_id"), F.col("session_index").cast("long"), "session_start", "session_end", "events")


def state_loss(events: DataFrame) -> DataFrame:
    """Chapter drops per device between consecutive events, with the users on both sides.

    ``restored`` marks a drop seen on a state-restore event, and ``permanent``
    a drop where the device's latest chapter is still below the chapter it
    had before the drop.
    """
    ev = events.filter(F.col("device_id").isNotNull() & F.col("chapter").isNotNull()).select(
        "device_id", "distinct_id", "res_timestamp", "counter_per_session_game_side", "chapter", "mp_event_name"
    )
    ev = clean_events(ev, ev.columns)
    ev = with_fingerprint(ev)
    n = add_neighbours(ev, ["device_id"], event_order(ev), ["chapter", "distinct_id"], back=1, ahead=0)
    drops = n.filter(F.col("chapter") < F.col("prev1_chapter"))
    later_max = ev.groupBy("device_id").agg(F.max_by("chapter", "res_timestamp").alias("_final_chapter"))
    d = drops.join(later_max, "device_id", "left")
    return d.select(
        "device_id",
        event_time("res_timestamp").alias("drop_time"),
        F.col("prev1_chapter").alias("chapter_before"),
        F.col("chapter").alias("chapter_after"),
        F.col("prev1_distinct_id").alias("user_before"),
        F.col("distinct_id").alias("user_after"),
        (F.col("mp_event_name") == "impression_restore_user_state_by_device_id").alias("restored"),
        (F.col("_final_chapter") < F.col("prev1_chapter")).alias("permanent"),
    )


def user_journey(events: DataFrame, user: str | None = None, day=None) -> DataFrame:
    """One user's events on one day in time order (defaults: busiest user, their latest day)."""
    ev = events
    if user is None:
        top = ev.groupBy("distinct_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("distinct_id")).limit(1)
        ev = ev.join(top.select("distinct_id"), "distinct_id", "left_semi")
    else:
        ev = ev.filter(F.col("distinct_id") == user)
    if day is None:
        last = ev.agg(F.max("date").alias("date"))
        ev = ev.join(last, "date", "left_semi")
    else:
        ev = ev.filter(F.col("date") == F.lit(day).cast("date"))
    return ev.select(
        "res_timestamp", "counter_per_session_game_side", "mp_event_name", "chapter", "credit_balance"
    ).orderBy("res_timestamp", F.col("counter_per_session_game_side").asc_nulls_first())


def interval_pairs(
    left: DataFrame, right: DataFrame, key: str, lo_ms: float, hi_ms: float, lt: str = "l_ts", rt: str = "r_ts"
) -> DataFrame:
    """Pairs on ``key`` where ``right.ts`` lies in ``[left.ts + lo, left.ts + hi]``.

    Both sides get a time bucket of width ``hi - lo``; each left row is
    matched against the right buckets its window touches, so the join is an
    equi-join on (key, bucket) with a range residual.
    """
    width = max(hi_ms - lo_ms, 1.0)
    l = left.withColumn("_lb", F.floor((F.col(lt) + lo_ms) / width).cast("long"))
    l = l.withColumn("_b", F.explode(F.array(F.col("_lb"), F.col("_lb") + 1)))
    r = right.withColumn("_b", F.floor(F.col(rt) / width).cast("long"))
    j = l.join(r, [key, "_b"])
    return j.filter((F.col(rt) >= F.col(lt) + lo_ms) & (F.col(rt) <= F.col(lt) + hi_ms)).drop("_b", "_lb")


def error_context(events: DataFrame, tolerance_minutes: float = 10.0, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each client error with the same user's nearest other event within the tolerance.

    The nearest other event is the last one at or before the error or the
    first one at or after it.  Both are found with range-framed windows inside
    (user, hour) partitions; the neighbouring hours contribute their first and
    last other event through a small per-(user, hour) summary, so no pairs are
    formed and a hot user is spread over its hours.
    """
    tol = tolerance_minutes * 60_000.0
    ev = clean_events(events, ["distinct_id", "res_timestamp", "mp_event_name", "error_code"])
    ev = ev.withColumn("_b", time_bucket("res_timestamp", bucket_ms)).withColumn(
        "_is_err", F.col("mp_event_name") == CLIENT_ERROR
    )
    other = F.when(~F.col("_is_err"), F.struct(F.col("res_timestamp").alias("t"), F.col("mp_event_name").alias("n")))
    w = Window.partitionBy("distinct_id", "_b").orderBy("res_timestamp")
    # the same growing frame in falling order; a frame that shrinks is computed anew for each row
    later_first = Window.partitionBy("distinct_id", "_b").orderBy(F.col("res_timestamp").desc())
    ev = ev.withColumn("_before", F.last(other, ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, 0)))
    ev = ev.withColumn("_after", F.last(other, ignorenulls=True).over(later_first.rangeBetween(Window.unboundedPreceding, 0)))
    edge = ev.filter(~F.col("_is_err")).groupBy("distinct_id", "_b").agg(
        F.max_by(other, F.col("res_timestamp")).alias("_last"), F.min_by(other, F.col("res_timestamp")).alias("_first")
    )
    errs = ev.filter(F.col("_is_err"))
    prev_b = edge.select("distinct_id", (F.col("_b") + 1).alias("_b"), F.col("_last").alias("_prev_last"))
    next_b = edge.select("distinct_id", (F.col("_b") - 1).alias("_b"), F.col("_first").alias("_next_first"))
    errs = errs.join(prev_b, ["distinct_id", "_b"], "left").join(next_b, ["distinct_id", "_b"], "left")
    before = F.coalesce(F.col("_before"), F.col("_prev_last"))
    after = F.coalesce(F.col("_after"), F.col("_next_first"))
    gap_b = F.col("res_timestamp") - before["t"]
    gap_a = after["t"] - F.col("res_timestamp")
    ok_b = before.isNotNull() & (gap_b <= tol)
    ok_a = after.isNotNull() & (gap_a <= tol)
    pick_b = ok_b & (~ok_a | (gap_b <= gap_a))
    name = F.when(pick_b, before["n"]).when(ok_a, after["n"])
    gap = F.when(pick_b, gap_b).when(ok_a, gap_a)
    return errs.select("distinct_id", "res_timestamp", "error_code", name.alias("nearest_event"), gap.alias("gap_ms"))


def asof_segment(
    left: DataFrame, right: DataFrame, key: str = "distinct_id", lookback_days: int | None = 7
) -> DataFrame:
    """For each left row, the latest right row with a strictly smaller time (within the lookback, if there is one).

    ``left``: key, ts, date, plus payload columns ``l_*``; ``right``: key,
    ts, date, payload ``r_*``.  Both are unioned and scanned once in time
    order per (key, bucket); the last right row before the bucket is carried
    in from a per-(key, day) summary.  Equal times never match: right rows sort
    after left rows at the same time.
    """
    l_cols = [c for c in left.columns if c.startswith("l_")]
    r_cols = [c for c in right.columns if c.startswith("r_")]
    lf = left.select(key, "ts", "date", *l_cols, *[F.lit(None).alias(c) for c in r_cols], F.lit(0).alias("_side"))
    rt = right.select(
        key, "ts", "date", *[F.lit(None).alias(c) for c in l_cols], *r_cols, F.lit(1).alias("_side")
    )
    u = lf.unionByName(rt, allowMissingColumns=True)
    u = u.withColumn("_fp", F.xxhash64(*[F.col(c) for c in u.columns]))
    packed = F.struct(F.col("ts").alias("r_ts"), F.col("date").alias("r_date"), *[F.col(c) for c in r_cols])
    w = Window.partitionBy(key, "date").orderBy("ts", "_side", "_fp").rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_last_in_day", F.last(F.when(F.col("_side") == 1, packed), ignorenulls=True).over(w))
    # Last right row of each earlier day, looked up through a small per-(key, day) table.
    days = u.filter(F.col("_side") == 1).groupBy(key, "date").agg(F.max_by(packed, F.struct("ts", "_fp")).alias("_day_last"))
    # Per key one row per day; a left day sorts before the right summary of the same day.
    wd = Window.partitionBy(key).orderBy("date", F.col("_is_left").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    left_days = u.filter(F.col("_side") == 0).select(key, "date").distinct().withColumn("_is_left", F.lit(True))
    cal = days.select(key, "date", "_day_last").unionByName(left_days, allowMissingColumns=True)
    cal = cal.withColumn("_prev_day_last", F.last("_day_last", ignorenulls=True).over(wd))
    cal = cal.filter(F.col("_is_left")).select(key, "date", "_prev_day_last")
    lefts = u.filter(F.col("_side") == 0).join(cal, [key, "date"], "left")
    best = F.coalesce(F.col("_last_in_day"), F.col("_prev_day_last"))
    recent = F.lit(True) if lookback_days is None else F.datediff(F.col("date"), best["r_date"]) <= lookback_days
    lefts = lefts.withColumn("_m", F.when(F.col("date").isNotNull() & recent, best))
    return lefts.select(key, "ts", "date", *l_cols, *[F.col(f"_m.{c}").alias(c) for c in r_cols], F.col("_m.r_ts").alias("r_ts"))


def diff_tables(prod: DataFrame, stage: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key: present on one side only, changed (NULL equals NULL) or the same."""
    p = prod.select(*[F.col(k).alias(f"pk_{k}") for k in keys], *[F.col(c).alias(f"p_{c}") for c in cols], F.lit(True).alias("_p"))
    s = stage.select(*[F.col(k).alias(f"sk_{k}") for k in keys], *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_s"))
    cond = None
    for k in keys:
        c = F.col(f"pk_{k}").eqNullSafe(F.col(f"sk_{k}"))
        cond = c if cond is None else cond & c
    j = p.join(s, cond, "full")
    same = None
    for c in cols:
        e = F.col(f"p_{c}").eqNullSafe(F.col(f"s_{c}"))
        same = e if same is None else same & e
    status = (
        F.when(F.col("_s").isNull(), "prod_only").when(F.col("_p").isNull(), "stage_only").when(same, "same").otherwise("changed")
    )
    return j.select(
        *[F.when(F.col("_p").isNotNull(), F.col(f"pk_{k}")).otherwise(F.col(f"sk_{k}")).alias(k) for k in keys],
        status.alias("status"),
    )


def reconcile_orders(game: DataFrame, store: DataFrame) -> DataFrame:
    """Full outer match of in-game orders to store orders; one row per day of matched/missing/refunded."""
    cond = game["order"] == store["order_number"]
    j = game.join(store, cond, "full")
    date = F.coalesce(F.col("game_date"), F.col("store_date"))
    both = F.col("order").isNotNull() & F.col("order_number").isNotNull() & F.col("charged")
    return j.groupBy(date.alias("date")).agg(
        F.count(F.when(both, True)).alias("matched"),
        F.count(F.when(F.col("order").isNotNull() & ~F.coalesce(both, F.lit(False)), True)).alias("game_only"),
        F.count(F.when(F.col("order").isNull(), True)).alias("store_only"),
        F.count(F.when(both & F.col("refunded"), True)).alias("refunded"),
        F.coalesce(F.sum(F.when(both, F.col("game_price") - F.col("charged_amount"))), F.lit(0.0)).alias("amount_diff"),
    )


__all__ = [
    "asof_segment",
    "diff_tables",
    "error_context",
    "event_neighbours",
    "interval_pairs",
    "latest_per_key",
    "reconcile_orders",
    "sessionize",
    "state_loss",
    "time_bucket",
    "user_journey",
]


def json_scalar(col: str, path: str, kind: str) -> Column:
    """A typed scalar from JSON text: ``bigint`` only for JSON integers, ``string`` only for JSON strings.

    Text that does not parse, a missing key or a value of another JSON type
    gives NULL.  The text is parsed once per row into a variant.
    """
    v = F.try_variant_get(F.try_parse_json(F.col(col)), f"$.{path}", "variant")
    t = F.schema_of_variant(v)
    if kind == "bigint":
        return F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    if kind == "double":
        return F.when(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))


def extract_properties(events: DataFrame, col: str, fields: dict[str, str]) -> DataFrame:
    """Project typed scalars out of a JSON payload column (one column per field)."""
    return events.select("*", *[json_scalar(col, name, kind).alias(name) for name, kind in fields.items()])
