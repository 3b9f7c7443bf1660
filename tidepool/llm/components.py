"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for each node of ``links`` (a, b) but those.

    Alternates two steps until nothing changes: each node links its larger neighbours to the smallest one, then its
    smaller ones.  The number of links never grows, and a long chain shrinks by half or more each time.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    edges, before = stored(edges, "components"), None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(least, "node").where("component <> low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        edges = stored(smaller.unionAll(least.select("node", F.col("low").alias("component"))).distinct(), "components")
    return edges
