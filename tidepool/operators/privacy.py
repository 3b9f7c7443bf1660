"""Privacy requests: triage chat messages, parse deletion requests, gate them
by user inactivity, open per-processor deletion tasks and track status.

Message parsing is a fixed list of regular expressions evaluated with
``regexp_extract`` (first pattern that matches wins), so it runs inside the
JVM on every executor; the ledger is append-only and read through
per-ticket aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import lit_date, strip_all

# User id patterns, tried in order (case-insensitive); the last is a fallback
# that takes any word of 8+ letters or digits and is held for review.
USER_PATTERNS = (
    r"(?:user[_\s]?id|distinct[_\s]?id|id)[:\s=]+([a-zA-Z0-9_-]+)",
    r"(?:user[_\s]?id|distinct[_\s]?id)[:\s=]+([a-zA-Z0-9_-]+)",
    r"\bdistinct[_\s]?id[:\s=]+([a-zA-Z0-9_-]+)",
    r"\b([a-zA-Z0-9]{8,})\b",
)
# Ticket id patterns, tried in order (case-insensitive).
TICKET_PATTERNS = (
    r"ticket\s+number\s+(\d+)",
    r"ticket\s+(\d+)",
    r"(?:ticket[_\s]?id|ticket)[:\s=]+(\d+)",
    r"#(\d+)",
    r"ticket[:\s=]+([a-zA-Z0-9_-]+)",
)
# Request date patterns and their formats, tried in order.
DATE_PATTERNS = (
    (r"(\d{4}-\d{2}-\d{2})", "yyyy-MM-dd"),
    (r"(\d{2}/\d{2}/\d{4})", "MM/dd/yyyy"),
    (r"(\d{2}-\d{2}-\d{4})", "MM-dd-yyyy"),
)
IN_PROGRESS_REACTIONS = ("computer", "white_check_mark")
IN_PROGRESS_MARKS = (":computer:", ":white_check_mark:", "💻", "✅")
STATUS_COLUMNS = ("status_profiles", "status_attribution", "status_ads", "status_support", "status_warehouse")
PROCESSORS = (("analytics", "status_profiles"), ("attribution", "status_attribution"), ("ads", "status_ads"))


def _first_match(text: Column, patterns) -> tuple[Column, Column]:
    """Value and 1-based index of the first pattern that matches."""
    value = F.lit(None).cast("string")
    index = F.lit(None).cast("int")
    for i, p in reversed(list(enumerate(patterns, start=1))):
        rx = "(?i)" + p
        hit = text.rlike(rx)
        value = F.when(hit, F.regexp_extract(text, rx, 1)).otherwise(value)
        index = F.when(hit, F.lit(i)).otherwise(index)
    return value, index


def is_request(text: Column) -> Column:
    t = F.lower(text)
    return t.contains("delete") & t.contains("user") & t.contains("ticket")


def in_progress(text: Column, reactions: Column) -> Column:
    marked = F.lit(False)
    for m in IN_PROGRESS_MARKS:
        marked = marked | text.contains(m)
    reacted = F.coalesce(F.exists(reactions, lambda r: r["name"].isin(*IN_PROGRESS_REACTIONS)), F.lit(False))
    return marked | reacted


def triage_messages(messages: DataFrame) -> DataFrame:
    """Deletion requests that are not already being handled."""
    return messages.filter(is_request(F.col("text")) & ~in_progress(F.col("text"), F.col("reactions")))


def parse_requests(messages: DataFrame) -> DataFrame:
    """User id, ticket id and request date per message; messages without a user id are dropped."""
    text = F.col("text")
    user, user_pattern = _first_match(text, USER_PATTERNS)
    ticket, _ = _first_match(text, TICKET_PATTERNS)
    parsed = [F.try_to_date(F.regexp_extract(text, rx, 1), fmt) for rx, fmt in DATE_PATTERNS]
    ts_date = F.to_date(F.timestamp_seconds(F.col("ts").try_cast("double")))
    out = messages.select(
        "message_id",
        user.alias("distinct_id"),
        ticket.alias("ticket_id"),
        F.coalesce(*parsed, ts_date).alias("request_date"),
        user_pattern.alias("user_pattern"),
    )
    return out.filter(F.col("distinct_id").isNotNull()).withColumn("needs_review", F.col("user_pattern") == 4)


def last_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("distinct_id").agg(F.max("date").alias("last_activity_date"))


def gate_requests(requests: DataFrame, installs: DataFrame, events: DataFrame, as_of, idle_days: int = 14) -> DataFrame:
    """Proceed when the user is unknown or idle for at least ``idle_days``; otherwise defer."""
    ids = requests.select("distinct_id").distinct()
    act = last_activity(events.join(ids, "distinct_id", "left_semi"))
    j = requests.join(installs.select("distinct_id", "install_date"), "distinct_id", "left").join(act, "distinct_id", "left")
    idle = F.datediff(lit_date(as_of), F.col("last_activity_date"))
    decision = F.when(F.col("last_activity_date").isNull() | (idle >= idle_days), "proceed").otherwise("defer")
    return j.withColumn("decision", decision)


def first_ledger_rows(gated: DataFrame, as_of) -> DataFrame:
    """The first ledger row of each request (all steps pending)."""
    t = F.lit(as_of).cast("timestamp")
    return gated.select(
        "distinct_id",
        "ticket_id",
        F.lit(None).cast("string").alias("processor_request_id_1"),
        F.lit(None).cast("string").alias("processor_request_id_2"),
        *[F.lit("pending").alias(c) for c in STATUS_COLUMNS],
        t.alias("message_time"),
        "request_date",
        "install_date",
        "last_activity_date",
        F.lit(False).alias("is_request_completed"),
        t.alias("inserted_at"),
        F.lit(None).cast("timestamp").alias("last_check_time"),
    )


def status_word(c: Column) -> Column:
    """Vendor status words to ``completed`` / ``pending`` (NULL is pending)."""
    return F.when(F.lower(strip_all(c)).isin("completed", "done"), "completed").otherwise("pending")


def request_status(ledger: DataFrame) -> DataFrame:
    """Current status per ticket; completion of a step sticks once any row shows it."""
    done = [F.max((status_word(F.col(c)) == "completed").cast("int")).alias(c) for c in STATUS_COLUMNS]
    g = ledger.groupBy("ticket_id").agg(F.max_by("distinct_id", "inserted_at").alias("distinct_id"), *done)
    completed = sum(F.col(c) for c in STATUS_COLUMNS)
    pending = F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(c.replace("status_", ""))) for c in STATUS_COLUMNS]))
    return g.select(
        "ticket_id",
        "distinct_id",
        completed.cast("int").alias("completed_steps"),
        ((F.col("status_profiles") + F.col("status_attribution") + F.col("status_ads")) == 3).alias("milestone"),
        (completed == len(STATUS_COLUMNS)).alias("closed"),
        F.array_join(pending, ",").alias("pending"),
    )


def status_changes(ledger: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """One new ledger row per ticket whose latest row differs from its current status."""
    latest = ledger.groupBy("ticket_id").agg(F.max_by(F.struct(*[F.col(c) for c in ledger.columns]), "inserted_at").alias("_r"))
    latest = latest.select("ticket_id", *[F.col(f"_r.{c}").alias(c) for c in ledger.columns if c != "ticket_id"])
    cur = current.select("ticket_id", "pending")
    j = latest.join(cur, "ticket_id")
    names = [c.replace("status_", "") for c in STATUS_COLUMNS]
    row_pending = F.array_join(F.array_compact(F.array(*[F.when(status_word(F.col(c)) == "pending", F.lit(n)) for c, n in zip(STATUS_COLUMNS, names)])), ",")
    changed = j.filter(row_pending != F.col("pending"))
    t = F.lit(as_of).cast("timestamp")
    out = changed
    for c, n in zip(STATUS_COLUMNS, names):
        out = out.withColumn(c, F.when(F.array_contains(F.split("pending", ","), n), F.lit("pending")).otherwise(F.lit("completed")))
    return out.withColumn("is_request_completed", F.col("pending") == "").withColumn("inserted_at", t).withColumn("last_check_time", t).drop("pending")


def backfill_ledger(ledger: DataFrame, installs: DataFrame, events: DataFrame) -> DataFrame:
    """Where either date is missing, refresh both from installs and the event log."""
    ids = ledger.select("distinct_id").distinct()
    act = last_activity(events.join(ids, "distinct_id", "left_semi"))
    inst = installs.select("distinct_id", F.col("install_date").alias("_inst"))
    j = ledger.join(inst, "distinct_id", "left").join(act.withColumnRenamed("last_activity_date", "_act"), "distinct_id", "left")
    missing = F.col("install_date").isNull() | F.col("last_activity_date").isNull()
    out = j.withColumn("_missing", missing)
    out = out.withColumn("install_date", F.when(F.col("_missing"), F.col("_inst")).otherwise(F.col("install_date")))
    out = out.withColumn("last_activity_date", F.when(F.col("_missing"), F.col("_act")).otherwise(F.col("last_activity_date")))
    return out.select(*ledger.columns)


def deletion_outbox(ledger: DataFrame, installs: DataFrame) -> DataFrame:
    """One deletion task per processor and ticket; the ads task lists the user's advertising ids."""
    done = ledger.groupBy("ticket_id").agg(
        F.first("distinct_id", ignorenulls=True).alias("distinct_id"),
        *[F.max(status_word(F.col(col)) == "completed").alias(f"_{name}") for name, col in PROCESSORS],
    )
    ids = installs.select(
        "distinct_id",
        F.array_distinct(F.array_compact(F.array(
            F.when(F.coalesce(F.col("idfa"), F.lit("")) != "", F.col("idfa")),
            F.when(F.coalesce(F.col("gaid"), F.lit("")) != "", F.col("gaid")),
        ))).alias("_ids"),
    )
    j = done.join(ids, "distinct_id", "left")
    tasks = F.array(*[
        F.struct(
            F.lit(name).alias("processor"),
            (F.coalesce(F.col("_ids"), F.array().cast("array<string>")) if name == "ads" else F.array().cast("array<string>")).alias("device_ids"),
            (F.col(f"_{name}") | (F.coalesce(F.size("_ids"), F.lit(0)) == 0) if name == "ads" else F.col(f"_{name}")).alias("complete"),
        )
        for name, _ in PROCESSORS
    ])
    return j.select("ticket_id", "distinct_id", F.explode(tasks).alias("_t")).select(
        "ticket_id", "_t.processor", "distinct_id", "_t.device_ids", F.coalesce("_t.complete", F.lit(False)).alias("complete")
    )


def _pick_per_ticket(ledger: DataFrame, latest: bool) -> DataFrame:
    """Earliest (or latest) row per ticket by insert time; ties go to the smallest second request id, NULL last."""
    agg = F.max if latest else F.min
    when = ledger.groupBy("ticket_id").agg(agg("inserted_at").alias("inserted_at"))
    rows = ledger.join(when, ["ticket_id", "inserted_at"])
    row = F.struct(*[F.col(c) for c in ledger.columns])
    tie = F.struct(F.col("processor_request_id_2").isNull(), F.col("processor_request_id_2"))
    best = rows.groupBy("ticket_id").agg(F.min_by(row, tie).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in ledger.columns])


def ledger_merge(ledger: DataFrame) -> DataFrame:
    """Merge the latest status update of each ticket into its first ledger row.

    Target: the earliest row per ticket; changes: the latest row, supplying
    only its non-NULL statuses; tickets whose change is completed with a
    manual warehouse step are deleted.
    """
    from tidepool.sources.sinks import merge_rows

    target = _pick_per_ticket(ledger, latest=False)
    changes = _pick_per_ticket(ledger, latest=True)
    delete_when = F.coalesce(F.col("is_request_completed"), F.lit(False)) & (F.col("status_warehouse") == "manual")
    merged = merge_rows(target, changes, ["ticket_id"], STATUS_COLUMNS, delete_when)
    return merged.select("ticket_id", "distinct_id", *STATUS_COLUMNS)
