"""Column expressions shared by the jobs.

Event time in the wide event table is ``res_timestamp``: epoch milliseconds
held in a double, with a fraction, and not unique.  These helpers keep the
conversions, rounding and de-duplication rules in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event names of the game's client log used throughout the jobs.
PURCHASE = "purchase_successful"
PURCHASE_CLICK = "purchase_click"
AD_REVENUE = "rewarded_video_revenue_from_impression_data"
NEW_CHAPTER = "scapes_tasks_new_chapter"
GENERATION = "generation"
HARVEST = "rewards_harvest_collect"
BUBBLE_PURCHASE = "bubble_purchase"
PRIVACY_IMPRESSION = "impression_privacy"
PRIVACY_AGREE = "click_privacy_popup_agree"
STATE_RESTORE = "impression_restore_user_state_by_device_id"
SESSION_START = "session_start"
CLIENT_ERROR = "client_error"
CONFIG_LOADED = "config_loaded"
MISSIONS_STATE = "missions_state"
RACE_STATE = "race_state"
FTUE_STEPS = tuple(f"ftue_step_{k}" for k in range(1, 9))

# Acquisition horizons in days: 0, 1, 3, 7, 14, 21, then 30..90 by 15, then 120..360 by 30.
HORIZONS = (0, 1, 3, 7, 14, 21, 30, 45, 60, 75, 90, 120, 150, 180, 210, 240, 270, 300, 330, 360)

# Test purchases are priced exactly one cent in the original currency.
TEST_PRICE = 0.01


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Parse an ISO time (``Z`` allowed) as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def epoch_ms(value) -> float:
    return as_timestamp(value).timestamp() * 1000.0


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def lit_ts(value) -> Column:
    return F.lit(as_timestamp(value))


def event_time(col: str | Column = "res_timestamp") -> Column:
    """Epoch milliseconds (double, with fraction) as a timestamp of millisecond precision."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(F.floor(c).cast("long"))


def whole(col: str | Column) -> Column:
    """Round a double to a whole number (half away from zero) as a long."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c).cast("long")


def week_start_sunday(col: str | Column) -> Column:
    """First day (Sunday) of the week holding the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.dayofweek(c) - 1)


def ne_safe(col: str | Column, value) -> Column:
    """``col <> value`` where NULL counts as different (kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(value))


def not_test_price(col: str = "price_original") -> Column:
    return ne_safe(col, TEST_PRICE)


def ratio(num: Column, den: Column) -> Column:
    """Ratio that is NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def pct(num: Column, den: Column) -> Column:
    return ratio(num * F.lit(100.0), den)


def blank_to_null(col: str | Column) -> Column:
    """Trim all white space; empty text becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    t = strip_all(c)
    return F.when(t != "", t)


def strip_all(c: Column) -> Column:
    """Trim every kind of leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def row_fingerprint(df: DataFrame, cols: Iterable[str] | None = None) -> Column:
    """64-bit hash over whole rows; equal rows give equal fingerprints.

    The hash function passes over NULLs, so which columns are NULL is hashed as well.
    """
    names = list(cols) if cols is not None else df.columns
    return F.xxhash64(*[F.col(c) for c in names], F.array(*[F.col(c).isNull() for c in names]))


def distinct_rows(df: DataFrame, keep: Iterable[str] | None = None, identity: Iterable[str] = ()) -> DataFrame:
    """Exact duplicate rows count once.

    Rows are compared on *all* columns through a 64-bit fingerprint, then only
    the ``keep`` columns travel through the shuffle.  ``identity`` names
    columns that are part of the key too (they make collisions impossible in
    practice, e.g. user and time).  With ``keep=None`` all columns are kept.
    """
    keep = list(keep) if keep is not None else list(df.columns)
    identity = [c for c in identity if c in df.columns]
    out = df.select(*dict.fromkeys(keep + identity), row_fingerprint(df).alias("_row_fp"))
    return out.dropDuplicates(list(dict.fromkeys(identity + ["_row_fp"]))).drop("_row_fp")


def clean_events(events: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Distinct event rows projected to ``keep`` (user, time and name form the identity)."""
    return distinct_rows(events, keep, identity=("distinct_id", "res_timestamp", "mp_event_name"))
