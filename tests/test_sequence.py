"""The bucketed neighbour and running-sum helpers equal a plain per-key sort, hot keys included."""

import random

from pyspark.sql import functions as F

from tidepool.functions.sequence import add_neighbours, add_running_sum, time_bucket


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # a hot key with many rows spread over many buckets, and sparse keys with few rows
    for i in range(600):
        rows.append(("hot", float(rnd.randrange(0, 50_000)), f"e{rnd.randrange(5)}", i))
    for k in range(20):
        for i in range(rnd.randrange(1, 6)):
            rows.append((f"u{k}", float(rnd.randrange(0, 50_000)), f"e{rnd.randrange(5)}", 1000 + k * 10 + i))
    return rows


def test_neighbours_match_plain_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t double, v string, id long")
    out = add_neighbours(
        df, ["k"], [F.col("t"), F.col("id")], ["v", "id"], back=2, ahead=2, bucket=time_bucket("t", 1000), seq="seq"
    ).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        by_key.setdefault(r[0], []).append(r)
    expected = {}
    for k, rs in by_key.items():
        for i, r in enumerate(rs):
            def at(j):
                return rs[j] if 0 <= j < len(rs) else None
            expected[r[3]] = (
                i + 1,
                *[(at(i - j)[2] if at(i - j) else None) for j in (1, 2)],
                *[(at(i + j)[2] if at(i + j) else None) for j in (1, 2)],
            )
    got = {r["id"]: (r["seq"], r["prev1_v"], r["prev2_v"], r["next1_v"], r["next2_v"]) for r in out}
    assert got == expected


def test_running_sum_matches_plain_cumsum(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, t double, v string, id long").withColumn("one", F.lit(1))
    out = add_running_sum(df, ["k"], [F.col("t"), F.col("id")], "one", "n", bucket=time_bucket("t", 700)).collect()
    counts = {}
    expected = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        counts[r[0]] = counts.get(r[0], 0) + 1
        expected[r[3]] = counts[r[0]]
    assert {r["id"]: r["n"] for r in out} == expected
