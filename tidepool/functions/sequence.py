"""Per-key ordered sequences that stay balanced when one key is hot.

A plain ``Window.partitionBy(user).orderBy(time)`` sends every row of a user
to one task.  The event log has automated users holding a large share of all
rows, so the helpers here split each key's history into time buckets:

1. rows are ranked inside ``(key, bucket)`` (bounded by the bucket length);
2. only the first and last ``m`` rows of every bucket (the *edges*) are
   ranked again per key - at most ``2 m`` rows per bucket, so even the hottest
   key contributes only ``2 m x buckets`` rows there;
3. neighbours that cross a bucket boundary come from that second ranking.

Buckets must be a non-decreasing function of the first order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket: one hour of epoch milliseconds.
HOUR_MS = 3_600_000


def time_bucket(ts_ms: str | Column = "res_timestamp", size_ms: int = HOUR_MS) -> Column:
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(c / F.lit(size_ms)).cast("long")


def _ranked(df: DataFrame, key: Sequence[str], order: Sequence[Column], bucket: Column):
    w = Window.partitionBy(*key, "_bkt").orderBy(*order)
    out = (
        df.withColumn("_bkt", bucket)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*key, "_bkt")))
    )
    return out, w


def add_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    back: int = 1,
    ahead: int = 1,
    bucket: Column | None = None,
    seq: str | None = None,
) -> DataFrame:
    """Add ``prev{j}_{v}`` (j <= back) and ``next{j}_{v}`` (j <= ahead) per key.

    ``order`` must be a total order within a key (add a tie-breaker).  With
    ``seq`` set, also add the 1-based position of each row in its key.
    NULL values are not skipped.
    """
    bucket = time_bucket() if bucket is None else bucket
    m = max(back, ahead, 1)
    ranked, w1 = _ranked(df, key, order, bucket)
    for v in values:
        for j in range(1, back + 1):
            ranked = ranked.withColumn(f"_lp{j}_{v}", F.lag(v, j).over(w1))
        for j in range(1, ahead + 1):
            ranked = ranked.withColumn(f"_ln{j}_{v}", F.lead(v, j).over(w1))

    is_edge = (F.col("_rn") <= m) | (F.col("_rn") > F.col("_cnt") - m)
    edges = ranked.filter(is_edge)
    inner = ranked.filter(~is_edge)
    w2 = Window.partitionBy(*key).orderBy("_bkt", "_rn")
    for v in values:
        for j in range(1, back + 1):
            edges = edges.withColumn(f"_gp{j}_{v}", F.lag(v, j).over(w2))
        for j in range(1, ahead + 1):
            edges = edges.withColumn(f"_gn{j}_{v}", F.lead(v, j).over(w2))
    if seq:
        running = F.sum(F.when(F.col("_rn") == 1, F.col("_cnt"))).over(
            w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        edges = edges.withColumn("_off", running - F.col("_cnt"))
        offsets = edges.filter(F.col("_rn") == 1).select(*key, "_bkt", F.col("_off").alias("_boff"))
        inner = inner.join(offsets, [*key, "_bkt"], "left").withColumnRenamed("_boff", "_off")
    both = edges.unionByName(inner, allowMissingColumns=True)

    for v in values:
        for j in range(1, back + 1):
            both = both.withColumn(
                f"prev{j}_{v}", F.when(F.col("_rn") - j >= 1, F.col(f"_lp{j}_{v}")).otherwise(F.col(f"_gp{j}_{v}"))
            )
        for j in range(1, ahead + 1):
            both = both.withColumn(
                f"next{j}_{v}",
                F.when(F.col("_rn") + j <= F.col("_cnt"), F.col(f"_ln{j}_{v}")).otherwise(F.col(f"_gn{j}_{v}")),
            )
    if seq:
        both = both.withColumn(seq, (F.col("_off") + F.col("_rn")).cast("long"))
    helpers = [c for c in both.columns if c.startswith(("_lp", "_ln", "_gp", "_gn"))]
    return both.drop(*helpers, "_off", "_rn", "_cnt", "_bkt")


def add_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Running total of ``value`` per key in ``order`` (inclusive of the current row).

    Partial sums are taken inside each ``(key, bucket)``; bucket totals are
    prefixed over the much smaller ``(key, bucket)`` table and joined back.
    """
    bucket = time_bucket() if bucket is None else bucket
    w = Window.partitionBy(*key, "_bkt").orderBy(*order)
    local = df.withColumn("_bkt", bucket).withColumn(
        "_local", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = local.groupBy(*key, "_bkt").agg(F.sum(value).alias("_btot"))
    prefix = totals.withColumn(
        "_boff",
        F.coalesce(
            F.sum("_btot").over(
                Window.partitionBy(*key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_btot")
    return (
        local.join(prefix, [*key, "_bkt"], "left")
        .withColumn(out, F.col("_boff") + F.col("_local"))
        .drop("_bkt", "_local", "_boff")
    )
