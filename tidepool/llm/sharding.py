"""Shards by jump consistent hashing, with column expressions only.

A key starts in shard 0 and jumps forward, from ``b`` to ``floor((b + 1) / r)`` with a random ``r`` in (0, 1] that depends
on the key and ``b``; its shard is the last place before the number of shards.  One more shard thus takes keys only into
itself, one in ``shards + 1`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key makes ln(shards) jumps on average; more than this many have a chance below 1e-30 for up to 2**31 shards.
MOST_JUMPS = 120


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of ``key``, 0 to ``shards - 1``; a null key has one as well."""

    def jump(at: Column, _: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        to = F.floor((at + 1) / r)
        return F.when(to < shards, to).otherwise(at)

    steps = F.sequence(F.lit(1), F.lit(min(MOST_JUMPS, max(1, shards - 1))))
    return F.aggregate(steps, F.lit(0).cast("long"), jump).cast("int")


def assign_shards(docs: DataFrame, key: str, shards: int, pieces: int = 1024) -> DataFrame:
    """``docs`` with ``shard``, its ``slot`` in the shard (gapless from 0) and ``grown_shard``, the shard with one more.

    Slots are counted in ``pieces`` parts of each shard and then shifted by the parts before, so no task sorts a whole
    shard.  Rows that repeat a key get slots of their own; columns named like the new ones are replaced.
    """
    docs = docs.drop("shard", "slot", "grown_shard", "_piece", "_before")
    keyed = docs.withColumns({"shard": jump_hash(F.col(key), shards), "_piece": F.pmod(F.xxhash64(F.col(key), F.lit("piece")), F.lit(pieces)).cast("int")})
    counts = keyed.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("n"))
    # shards x pieces rows
    before = counts.selectExpr("shard", "_piece", "sum(n) OVER (PARTITION BY shard ORDER BY _piece) - n AS _before")
    ranked = keyed.selectExpr("*", f"row_number() OVER (PARTITION BY shard, _piece ORDER BY `{key}`) - 1 AS _rank")
    ranked = ranked.join(F.broadcast(before), ["shard", "_piece"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return ranked.select(*columns, "shard", (F.col("_before") + F.col("_rank")).alias("slot"), jump_hash(F.col(key), shards + 1).alias("grown_shard"))
