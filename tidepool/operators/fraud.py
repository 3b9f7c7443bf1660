"""Behavioural fraud detectors, the scorecard and the block-list policy.

Each detector takes the event log (and the user population from installs)
and returns one evidence row per flagged user.  Detectors at user or
user-day grain are plain aggregates with partial (map-side) combination, so
a hot automated user is pre-aggregated inside every task.  Detectors that
look at consecutive events use the bucketed sequence helper, which keeps a
hot user's history spread over its time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import (
    GENERATION,
    HARVEST,
    NEW_CHAPTER,
    PRIVACY_AGREE,
    PRIVACY_IMPRESSION,
    PURCHASE,
    PURCHASE_CLICK,
    TEST_PRICE,
    clean_events,
    event_time,
    lit_date,
    not_test_price,
    whole,
)
from tidepool.functions.sequence import add_neighbours
from tidepool.operators.relational import event_order, with_fingerprint
from tidepool.operators.rollups import chapter_daily
from tidepool.session import job_dir
from tidepool.sources.sinks import stored_table

SINCE = "2025-03-01"
STORE_SINCE = "2025-05-15"
REFUND_SINCE = "2025-06-01"
EXCLUDED_COUNTRIES = ("UA", "IL")

# Offerwall networks: raw media source -> network name.
SOURCE_NETWORKS = {
    "adjoe": "Adjoe",
    "fetch": "Fetch",
    "prodege": "Prodege",
    "kashkick": "Kashkick",
    "freecash": "FreeCash",
    "mega fortuna": "MegaF",
    "exmoo": "Exmo",
    "tyrads": "Tyrads",
    "benjamin": "Benjamin",
    "torox": "Torox",
    "brown boots": "Brownboots",
    "vybs": "VYBS",
    "cashcow": "Cashcow",
    "taurusx": "Taurus",
    "mistplay": "Mistplay",
}

DETECTORS = (
    "fast_progression",
    "excessive_harvests",
    "suspicious_price",
    "rapid_purchases",
    "purchase_flow_anomaly",
    "high_balance",
    "negative_balance",
    "unexplained_balance_jump",
    "consent_abandonment",
    "cheap_progression",
    "refund_abuse",
    "high_tutorial_balance",
    "early_repeat_purchases",
    "duplicate_transactions",
    "penny_purchases",
)
FLAGS = tuple(f"f{i}" for i in range(1, 16))


def user_attributes(installs: DataFrame, allow_list: DataFrame | None = None) -> DataFrame:
    """Fraud population with the source network resolved; allow-listed users removed."""
    mapping = F.create_map(*[F.lit(x) for kv in SOURCE_NETWORKS.items() for x in kv])
    u = installs
    if allow_list is not None:
        u = u.join(allow_list.select("distinct_id"), "distinct_id", "left_anti")
    network = F.when(F.col("mediasource").isNull(), "Unknown").otherwise(
        F.coalesce(F.element_at(mapping, F.col("mediasource")), F.col("mediasource"))
    )
    return u.select(
        "distinct_id", "install_date", "platform", "country", network.alias("source_network"), "device_id", "idfa", "gaid"
    )


# Columns the detectors read; a shared, de-duplicated projection carries exactly these.
DETECTOR_COLUMNS = (
    "distinct_id", "res_timestamp", "mp_event_name", "date", "counter_per_session_game_side", "mp_os", "mp_country_code",
    "chapter", "credit_balance", "metapoint_balance", "delta_credits", "price_original", "price_usd", "currency",
    "purchase_id", "google_order_number", "checkout_id", "payment_platform", "revenue", "is_turbo_tip_jar",
)


class CleanEvents:
    """Marks an event DataFrame that is already de-duplicated."""

    def __init__(self, df: DataFrame):
        self.df = df


def shared_events(events: DataFrame, users: DataFrame) -> CleanEvents:
    """De-duplicate the event log once for all detectors and store what they read; each then scans only its columns."""
    return CleanEvents(stored_table(clean_events(events, list(DETECTOR_COLUMNS)), job_dir(events.sparkSession, "detector_events")))


def _raw(events) -> DataFrame:
    return events.df if isinstance(events, CleanEvents) else events


def _events(events, cols: Sequence[str], since=SINCE, names=None) -> DataFrame:
    """Distinct rows of the log.  They are not limited to installed users: see ``_installed``."""
    ev = _raw(events)
    if since is not None:
        ev = ev.filter(F.col("date") >= lit_date(since))
    if names is not None:
        ev = ev.filter(F.col("mp_event_name").isin(list(names)))
    keep = list(dict.fromkeys(["distinct_id", "res_timestamp", "mp_event_name", *cols]))
    return ev.select(*keep) if isinstance(events, CleanEvents) else clean_events(ev, keep)


def _installed(found: DataFrame, users: DataFrame) -> DataFrame:
    """Flagged users who installed the game.

    Detectors sum up the log per user first, so a user with very many events reaches this join as one row.  Both sides stay
    in the tasks: each detector would otherwise send the ids of all users through the driver.
    """
    return found.join(users.select("distinct_id").hint("merge"), "distinct_id", "left_semi")


def fast_progression(events: DataFrame, users: DataFrame, chapter: int = 20, hours: int = 24, since=SINCE) -> DataFrame:
    """Users who reach a chapter within whole hours of their install date's midnight and buy nothing in that time.

    The log is summed up by user and hour before it meets the install dates.  An hour ends with its last instant, and a row
    on the hour has a sum of its own, as the time begins and ends with one.
    """
    ev = _events(events, ["date", "chapter"], since, [NEW_CHAPTER, PURCHASE])
    hour = F.ceil(F.col("res_timestamp") / 3_600_000.0)
    qual = (F.col("mp_event_name") == NEW_CHAPTER) & (whole("chapter") >= chapter)
    by_hour = ev.groupBy("distinct_id", hour.alias("_hour"), (F.col("res_timestamp") == hour * 3_600_000.0).alias("_sharp")).agg(
        F.max(F.when(qual, whole("chapter"))).alias("max_chapter"),
        F.min(F.when(qual, F.col("res_timestamp"))).alias("_t"),
        F.max(F.col("mp_event_name") == PURCHASE).alias("_bought"),
    )
    start = F.unix_millis(F.col("install_date").cast("timestamp")) / 3_600_000
    met = by_hour.join(users.select("distinct_id", "install_date"), "distinct_id").filter(F.col("_hour") <= start + hours)
    g = met.groupBy("distinct_id", "install_date").agg(
        F.max("max_chapter").alias("max_chapter"),
        F.min("_t").alias("_t"),
        F.max(F.col("_bought") & ((F.col("_hour") > start) | ((F.col("_hour") == start) & F.col("_sharp")))).alias("_bought"),
    )
    g = g.filter(F.col("_t").isNotNull() & ~F.col("_bought"))
    t = event_time("_t")
    midnight = F.col("install_date").cast("timestamp")
    return g.select(
        "distinct_id",
        "max_chapter",
        t.alias("chapter_20_time"),
        ((F.unix_millis(t) - F.unix_millis(midnight)) / 3_600_000.0).alias("hours_taken"),
    )


def excessive_harvests(events: DataFrame, users: DataFrame, min_excess: int = 22, min_days: int = 2, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "is_turbo_tip_jar"], since, [HARVEST, NEW_CHAPTER])
    day = F.to_date(event_time("res_timestamp"))
    harvest = (F.col("mp_event_name") == HARVEST) & (F.coalesce("is_turbo_tip_jar", F.lit(0)) != 1)
    d = ev.groupBy("distinct_id", day.alias("day")).agg(
        (F.count(F.when(harvest, True)) - F.count(F.when(F.col("mp_event_name") == NEW_CHAPTER, True))).alias("excess")
    )
    q = d.filter(F.col("excess") >= min_excess)
    g = q.groupBy("distinct_id").agg(
        F.max("day").alias("last_day"),
        F.max("excess").cast("long").alias("max_excess"),
        F.count(F.lit(1)).alias("qualifying_days"),
    )
    return _installed(g.filter(F.col("qualifying_days") > min_days), users)


def _penny_events(events: DataFrame, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "price_original"], since, [PURCHASE])
    return ev.filter(F.col("price_original") == TEST_PRICE)


def suspicious_price(events: DataFrame, users: DataFrame, since=SINCE) -> DataFrame:
    return _installed(_penny_events(events, since).groupBy("distinct_id").agg(F.count(F.lit(1)).alias("penny_count")), users)


def penny_purchases(events: DataFrame, users: DataFrame, min_count: int = 2, since=SINCE) -> DataFrame:
    g = _penny_events(events, since).groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("penny_count"), F.max("res_timestamp").alias("_t")
    )
    return _installed(g.filter(F.col("penny_count") >= min_count).select("distinct_id", "penny_count", event_time("_t").alias("last_time")), users)


def _second_text(col: str):
    return F.date_format(event_time(col), "yyyy-MM-dd HH:mm:ss")


def rapid_purchases(events: DataFrame, users: DataFrame, lo_s: int = 1, hi_s: int = 7, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "mp_os"], since, [PURCHASE]).filter(F.col("mp_os") == "Apple")
    ev = with_fingerprint(ev)
    n = add_neighbours(ev, ["distinct_id"], [F.col("res_timestamp"), F.col("_fp")], ["res_timestamp"], back=0, ahead=1)
    gap = F.floor((F.col("next1_res_timestamp") - F.col("res_timestamp")) / 1000.0).cast("long")
    pairs = n.select("distinct_id", "res_timestamp", F.col("next1_res_timestamp").alias("_next"), gap.alias("gap")).filter(
        F.col("gap").between(lo_s, hi_s)
    )
    g = pairs.groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("rapid_pairs"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.array_union(F.collect_set(_second_text("res_timestamp")), F.collect_set(_second_text("_next"))).alias("_times"),
    )
    return _installed(g.select(
        "distinct_id", "rapid_pairs", "min_gap", "max_gap", F.array_join(F.array_sort(F.array_distinct("_times")), ", ").alias("purchase_times")
    ), users)


def purchase_flow_anomaly(events: DataFrame, users: DataFrame, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "counter_per_session_game_side"], since, [PURCHASE_CLICK, PURCHASE])
    ev = with_fingerprint(ev)
    n = add_neighbours(ev, ["distinct_id"], event_order(ev), ["mp_event_name", "res_timestamp"], back=0, ahead=1)
    bad = (
        (F.col("mp_event_name") == PURCHASE)
        & (F.col("next1_mp_event_name") == PURCHASE)
        & (F.col("next1_res_timestamp") != F.col("res_timestamp"))
    )
    g = n.filter(bad).groupBy("distinct_id").agg(F.count(F.lit(1)).alias("violations"), F.min("res_timestamp").alias("_t"))
    return _installed(g.select("distinct_id", "violations", event_time("_t").alias("first_violation_time")), users)


def high_balance(events: DataFrame, users: DataFrame, credits: float = 245_000, metapoints: float = 850_000, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "credit_balance", "metapoint_balance"], since)
    hi = ev.filter((F.col("credit_balance") > credits) | (F.col("metapoint_balance") > metapoints))
    g = hi.groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("high_events"),
        F.min("res_timestamp").alias("_t"),
        F.max("credit_balance").alias("peak_credits"),
        F.max("metapoint_balance").alias("peak_metapoints"),
    )
    return _installed(g.select("distinct_id", "high_events", event_time("_t").alias("first_time"), "peak_credits", "peak_metapoints"), users)


def negative_balance(events: DataFrame, users: DataFrame, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "credit_balance", "metapoint_balance"], since)
    neg = ev.filter((F.col("credit_balance") < 0) | (F.col("metapoint_balance") < 0))
    g = neg.groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("negative_events"),
        F.min("res_timestamp").alias("_t"),
        F.min(F.least("credit_balance", "metapoint_balance")).alias("lowest_value"),
    )
    return _installed(g.select("distinct_id", "negative_events", event_time("_t").alias("first_time"), "lowest_value"), users)


def unexplained_balance_jump(
    events: DataFrame, users: DataFrame, credit_jump: float = 40_000, meta_jump: float = 100_000, since=SINCE
) -> DataFrame:
    ev = _events(
        events, ["date", "counter_per_session_game_side", "credit_balance", "metapoint_balance"], since
    )
    ev = with_fingerprint(ev)
    order = event_order(ev)
    named = add_neighbours(ev, ["distinct_id"], order, ["mp_event_name"], back=1, ahead=2)
    names = [F.col("prev1_mp_event_name"), F.col("mp_event_name"), F.col("next1_mp_event_name"), F.col("next2_mp_event_name")]
    rewarded = F.greatest(*[F.coalesce(c.contains("reward"), F.lit(False)) for c in names])
    named = named.withColumn("_rewarded", rewarded)
    bal = named.filter(F.col("credit_balance").isNotNull() | F.col("metapoint_balance").isNotNull())
    prev = add_neighbours(bal, ["distinct_id"], order, ["credit_balance", "metapoint_balance", "_fp"], back=1, ahead=0)
    has_prev = F.col("prev1__fp").isNotNull()
    up_c = F.col("credit_balance") - F.coalesce("prev1_credit_balance", F.lit(0.0))
    up_m = F.col("metapoint_balance") - F.coalesce("prev1_metapoint_balance", F.lit(0.0))
    jump = has_prev & ((up_c > credit_jump) | (up_m > meta_jump)) & ~F.col("_rewarded")
    j = prev.filter(jump).select("distinct_id", up_c.alias("_c"), up_m.alias("_m"))
    return _installed(j.groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("jumps"), F.max("_c").alias("max_credit_jump"), F.max("_m").alias("max_meta_jump")
    ), users)


def consent_abandonment(events: DataFrame, users: DataFrame, since=SINCE, excluded: Sequence[str] = EXCLUDED_COUNTRIES) -> DataFrame:
    ev = _raw(events).filter(
        (F.col("date") >= lit_date(since))
        & F.col("mp_country_code").isNotNull()
        & ~F.col("mp_country_code").isin(list(excluded))
        & F.col("mp_event_name").isin(PRIVACY_IMPRESSION, PRIVACY_AGREE)
    )
    g = ev.groupBy("distinct_id").agg(
        F.max(F.col("mp_event_name") == PRIVACY_IMPRESSION).alias("_saw"), F.max(F.col("mp_event_name") == PRIVACY_AGREE).alias("_ok")
    )
    return _installed(g.filter(F.col("_saw") & ~F.col("_ok")).select("distinct_id", F.lit(1).cast("long").alias("abandonment")), users)


def cheap_progression(events: DataFrame, users: DataFrame, min_chapters: int = 5, max_cost: float = 500, since=SINCE) -> DataFrame:
    ev = _events(events, ["date", "delta_credits"], since, [NEW_CHAPTER, GENERATION])
    gen = F.col("mp_event_name") == GENERATION
    d = ev.groupBy("distinct_id", "date").agg(
        F.count(F.when(F.col("mp_event_name") == NEW_CHAPTER, True)).alias("chapters"),
        (-F.sum(F.when(gen, F.col("delta_credits")))).alias("spent"),
        F.count(F.when(gen & F.col("delta_credits").isNotNull(), True)).alias("_gens"),
    )
    per = F.col("spent") / F.col("chapters")
    q = d.filter((F.col("chapters") > min_chapters) & (F.col("_gens") > 0) & (per <= max_cost))
    return _installed(q.groupBy("distinct_id").agg(F.count(F.lit(1)).alias("cheap_days"), F.min(per).alias("min_credits_per_chapter")), users)


def refund_abuse(
    events: DataFrame, users: DataFrame, store: DataFrame, min_orders: int = 5, min_share: float = 0.25,
    since=STORE_SINCE, refund_since=REFUND_SINCE,
) -> DataFrame:
    orders = (
        _raw(events).filter(
            (F.col("mp_event_name") == PURCHASE)
            & (F.col("mp_os") == "Android")
            & (F.col("date") >= lit_date(since))
            & F.col("google_order_number").isNotNull()
        )
        .select("distinct_id", F.col("google_order_number").alias("order_number"))
        .distinct()
    )
    refunds = (
        store.filter((F.col("financial_status") == "Refund") & (F.col("order_charged_date") >= lit_date(refund_since)))
        .select("order_number")
        .distinct()
        .withColumn("_r", F.lit(1))
    )
    g = orders.join(refunds, "order_number", "left").groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_r").alias("refunded_orders")
    )
    share = F.col("refunded_orders") / F.col("orders")
    return _installed(g.filter((F.col("orders") > min_orders) & (share > min_share)).select(
        "distinct_id", "orders", "refunded_orders", share.alias("refund_share")
    ), users)


def high_tutorial_balance(events: DataFrame, users: DataFrame, first_over: float = 4990, last_over: float = 4950) -> DataFrame:
    if isinstance(events, CleanEvents):
        daily = chapter_daily(events.df, dedupe=False)
    else:
        daily = chapter_daily(events)
    cand = daily.filter(
        F.col("chapter").between(1, 3)
        & ((F.col("first_credit_balance") > first_over) | (F.col("last_credit_balance") > last_over))
    )
    g = cand.groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.max("first_credit_balance").alias("max_first_balance"),
        F.sum("revenue").alias("_rev"),
    )
    return _installed(g.filter(F.col("_rev") == 0).select("distinct_id", "candidate_rows", "max_first_balance"), users)


def early_repeat_purchases(events: DataFrame, users: DataFrame, since=SINCE, min_count: int = 1) -> DataFrame:
    recent = users.filter(F.col("install_date") >= lit_date(since))
    ev = _events(events, ["date", "chapter"], None, [PURCHASE])
    g = ev.filter(whole("chapter") == 1).groupBy("distinct_id").agg(F.count(F.lit(1)).alias("chapter1_purchases"))
    return _installed(g.filter(F.col("chapter1_purchases") > min_count), recent)


def transaction_key(events: DataFrame) -> DataFrame:
    """Payment transaction id and its platform, by payment platform, else OS."""
    pp, os_ = F.col("payment_platform"), F.col("mp_os")
    plat = (
        F.when(pp == "stash", "stash")
        .when((pp == "googleplay") | (pp.isNull() & (os_ == "Android")), "googleplay")
        .when((pp == "apple") | (pp.isNull() & (os_ == "Apple")), "apple")
    )
    tid = F.when(plat == "stash", F.col("checkout_id")).when(plat == "googleplay", F.col("google_order_number")).when(
        plat == "apple", F.col("purchase_id")
    )
    return events.withColumn("_platform", plat).withColumn("_tid", tid)


def duplicate_transactions(events: DataFrame, users: DataFrame, since=STORE_SINCE, excluded: Sequence[str] = EXCLUDED_COUNTRIES) -> DataFrame:
    ev = _raw(events).filter(
        (F.col("mp_event_name") == PURCHASE)
        & (F.col("date") >= lit_date(since))
        & F.col("mp_country_code").isNotNull()
        & ~F.col("mp_country_code").isin(list(excluded))
        & F.col("currency").isNotNull()
        & (F.col("currency") != "UAH")
    )
    ev = transaction_key(ev).filter(F.col("_tid").isNotNull())
    per_id = ev.groupBy("distinct_id", "_tid", "_platform").agg(
        F.count_distinct("res_timestamp").alias("uses"), F.min("res_timestamp").alias("_t0"), F.max("res_timestamp").alias("_t1")
    )
    dup = per_id.filter(F.col("uses") > 1)
    g = dup.groupBy("distinct_id").agg(
        F.count_distinct("_tid").alias("duplicate_ids"),
        F.max("uses").alias("max_reuse"),
        F.min("_t0").alias("_t0"),
        F.max("_t1").alias("_t1"),
        F.array_join(F.array_sort(F.collect_set("_platform")), ", ").alias("platforms"),
    )
    return _installed(g.select(
        "distinct_id", "duplicate_ids", "max_reuse", event_time("_t0").alias("earliest_time"), event_time("_t1").alias("latest_time"), "platforms"
    ), users)


def run_detectors(events: DataFrame, users: DataFrame, store: DataFrame, share: bool = True) -> dict[str, DataFrame]:
    """All fifteen detectors by name, in flag order f1..f15 (over one shared clean projection)."""
    if share:
        events = shared_events(events, users)
    return {
        "fast_progression": fast_progression(events, users),
        "excessive_harvests": excessive_harvests(events, users),
        "suspicious_price": suspicious_price(events, users),
        "rapid_purchases": rapid_purchases(events, users),
        "purchase_flow_anomaly": purchase_flow_anomaly(events, users),
        "high_balance": high_balance(events, users),
        "negative_balance": negative_balance(events, users),
        "unexplained_balance_jump": unexplained_balance_jump(events, users),
        "consent_abandonment": consent_abandonment(events, users),
        "cheap_progression": cheap_progression(events, users),
        "refund_abuse": refund_abuse(events, users, store),
        "high_tutorial_balance": high_tutorial_balance(events, users),
        "early_repeat_purchases": early_repeat_purchases(events, users),
        "duplicate_transactions": duplicate_transactions(events, users),
        "penny_purchases": penny_purchases(events, users),
    }


def scorecard(detections: dict[str, DataFrame]) -> DataFrame:
    """One row per suspect with f1..f15 and their total; f10 alone does not list a user.

    The flag sets are unioned (one small row per flagged user and detector)
    and pivoted with one aggregate, instead of fifteen joins.
    """
    parts = [
        detections[name].select("distinct_id", F.lit(i).alias("_flag")) for i, name in enumerate(DETECTORS, start=1)
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("distinct_id").agg(
        *[F.max(F.when(F.col("_flag") == i, 1).otherwise(0)).alias(f"f{i}") for i in range(1, 16)]
    )
    total = sum(F.col(f) for f in FLAGS)
    listed = F.greatest(*[F.col(f) for f in FLAGS if f != "f10"]) == 1
    return g.filter(listed).select("distinct_id", *[F.col(f).cast("int") for f in FLAGS], total.cast("int").alias("total_fraud_flags"))


def offerwall_cheaters(card: DataFrame) -> DataFrame:
    only_consent = (F.col("f9") == 1) & (F.col("total_fraud_flags") == 1)
    return card.filter(~only_consent).select("distinct_id", "total_fraud_flags")


CUTOFFS = {"Apple": "2025-08-13", "Android": "2025-04-17"}
ANDROID_FLAGS = ("f1", "f2", "f6", "f7", "f8", "f9", "f11", "f12", "f13", "f14", "f15")


def first_country(events: DataFrame, excluded: Sequence[str] = EXCLUDED_COUNTRIES) -> DataFrame:
    ok = F.col("mp_country_code").isNotNull() & ~F.col("mp_country_code").isin(list(excluded))
    return events.filter(ok).groupBy("distinct_id").agg(F.min_by("mp_country_code", "res_timestamp").alias("country"))


def last_paid(events: DataFrame) -> DataFrame:
    return (
        events.filter((F.col("mp_event_name") == PURCHASE) & not_test_price())
        .groupBy("distinct_id")
        .agg(F.max("date").alias("last_paid"))
    )


def block_list(card: DataFrame, users: DataFrame, events: DataFrame, cutoffs: dict[str, str] = CUTOFFS) -> DataFrame:
    """Apply the platform and date policy to suspects.

    Recent users (installed or last paid on or after the platform's cut-off)
    need a transaction flag (f14 or f15); earlier Apple users any flag but
    f10, earlier Android users one of the Android-trusted flags.
    """
    suspects = card.join(users.select("distinct_id", "platform", "install_date"), "distinct_id")
    suspects = suspects.filter(F.col("platform").isin(list(cutoffs)))
    s = suspects.join(first_country(events), "distinct_id", "left").join(last_paid(events), "distinct_id", "left")
    cutoff = F.when(F.col("platform") == "Apple", lit_date(cutoffs["Apple"])).otherwise(lit_date(cutoffs["Android"]))
    recent = (F.col("install_date") >= cutoff) | F.coalesce(F.col("last_paid") >= cutoff, F.lit(False))
    tx = (F.col("f14") == 1) | (F.col("f15") == 1)
    apple_any = F.greatest(*[F.col(f) for f in FLAGS if f != "f10"]) == 1
    android_any = F.greatest(*[F.col(f) for f in ANDROID_FLAGS]) == 1
    older = F.when(F.col("platform") == "Apple", apple_any).otherwise(android_any)
    listed = F.when(recent, tx).otherwise(older)
    return s.filter(listed).select("distinct_id", "platform", "country", "install_date", "total_fraud_flags", *FLAGS)


def fraud_breakdown(blocked: DataFrame, top: int = 20) -> DataFrame:
    plat = blocked.groupBy(F.coalesce("platform", F.lit("Unknown")).alias("value")).agg(
        F.count_distinct("distinct_id").alias("users")
    ).select(F.lit("platform").alias("dimension"), "value", "users")
    ctry = (
        blocked.groupBy(F.coalesce("country", F.lit("Unknown")).alias("value"))
        .agg(F.count_distinct("distinct_id").alias("users"))
        .orderBy(F.col("users").desc(), F.col("value").asc())
        .limit(top)
        .select(F.lit("country").alias("dimension"), "value", "users")
    )
    return plat.unionByName(ctry)


def fraud_reasons(blocked: DataFrame, manual: str | None = None) -> DataFrame:
    """Users by primary reason: the first flag set (manual first when given), else ``Other``."""
    reason = F.lit("Other")
    for i in range(14, 0, -1):
        reason = F.when(F.col(f"f{i}") == 1, F.lit(f"f{i}")).otherwise(reason)
    if manual:
        reason = F.when(F.col(manual) == 1, F.lit("manual")).otherwise(reason)
    return blocked.groupBy(reason.alias("primary_reason")).agg(F.count_distinct("distinct_id").alias("users"))


def recent_fraud(blocked: DataFrame, listed_at: DataFrame | None = None, n: int = 1000) -> DataFrame:
    """Newest block-list entries (by first listing time when known) with platform, country, install date."""
    b = blocked
    if listed_at is not None:
        b = b.join(listed_at, "distinct_id", "left")
    else:
        b = b.withColumn("first_listed_at", F.lit(None).cast("timestamp"))
    return b.select("distinct_id", "first_listed_at", "platform", "country", "install_date", "total_fraud_flags").orderBy(
        F.col("first_listed_at").desc_nulls_last(), F.col("install_date").desc(), F.col("distinct_id")
    ).limit(n)


def merge_manual_flags(new: DataFrame, previous: DataFrame) -> DataFrame:
    """Carry manual entries forward into the new block list.

    ``previous`` has ``distinct_id`` and ``manual_flag`` (0/1) plus any flags;
    manual-only users enter with zero detector flags, overlaps keep both.
    """
    manual = previous.filter(F.col("manual_flag") == 1).select(
        "distinct_id", *[c for c in ("platform", "country", "install_date") if c in previous.columns], F.lit(1).alias("_m")
    )
    j = new.join(manual.select("distinct_id", "_m", *[F.col(c).alias(f"_p_{c}") for c in manual.columns if c not in ("distinct_id", "_m")]), "distinct_id", "full")
    cols = ["distinct_id"]
    for c in ("platform", "country", "install_date"):
        if c in new.columns:
            cols.append(F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) if f"_p_{c}" in j.columns else F.col(c))
    flags = [F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in FLAGS]
    total = F.coalesce(F.col("total_fraud_flags"), F.lit(0)).cast("int").alias("total_fraud_flags")
    return j.select(*cols, F.coalesce(F.col("_m"), F.lit(0)).cast("int").alias("manual_flag"), *flags, total)


def audience_users(blocked: DataFrame) -> DataFrame:
    return blocked.select("distinct_id").filter(F.col("distinct_id").isNotNull()).distinct()

