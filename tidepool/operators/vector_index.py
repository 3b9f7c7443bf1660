"""A stored vector index that is searched within the rows of equal metadata.

Vectors are scaled to length one, put in an order that keeps similar directions together, and packed into parts of bounded
size, one row each.  A part knows its centroid and the widest angle to it.  By the triangle inequality this bounds the
similarity of any two vectors of two parts, so a search reads only pairs of parts that can hold a hit: it loses none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 4096
# Directions that order the vectors, by the side of each that a vector lies on.
AXES = 16


def usable(vector: Column) -> Column:
    """Not empty, not all zeros, and every value a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def build_index(vectors: DataFrame, match: Sequence[str] = ("label",)) -> DataFrame:
    """Parts of ``vectors`` (vec_id, embedding and the metadata columns ``match``); store them before searching.

    Rows without one of the metadata, and vectors that cannot be compared, are left out.
    """
    keys = [*match, "dimension"]
    known = vectors.where(usable(F.col("embedding"))).dropna(subset=list(match))
    known = known.select(*match, F.size("embedding").alias("dimension"), F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.select(*keys).schema)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dimension, rows in frame.groupby("dimension"):
                sides = unit_rows(rows.embedding) @ np.random.default_rng(dimension).normal(size=(dimension, AXES)) > 0
                yield rows.assign(place=sides @ (1 << np.arange(AXES)))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, rows in frame.groupby(keys, sort=False):
                for at in range(0, len(rows), PART_ROWS):
                    own = rows.iloc[at : at + PART_ROWS]
                    units = unit_rows(own.embedding)
                    centroid = units.mean(axis=0)
                    centroid /= max(np.linalg.norm(centroid), 1e-12)
                    radius = float(np.arccos((units @ centroid).clip(-1, 1)).max())
                    record = dict(zip(keys, key)) | {"part": own["row"].iloc[0], "centroid": centroid, "radius": radius}
                    yield pd.DataFrame([record | {"ids": own.vec_id.to_numpy(), "units": units.astype(np.float32).tobytes()}])

    order = [*keys, "place", "vec_id"]
    placed = known.mapInPandas(place, f"{kinds}, vec_id long, embedding array<double>, place long")
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    return placed.mapInPandas(pack, f"{kinds}, part long, centroid array<double>, radius double, ids array<long>, units binary")


def best_pairs(batches: Iterator[pd.DataFrame], k: int, min_score: float) -> Iterator[pd.DataFrame]:
    """The ``k`` best hits of each query of a part within another part."""
    for batch in batches:
        for row in batch.itertuples():
            queries, rows = (np.frombuffer(x, np.float32).reshape(-1, row.dimension) for x in (row.query_units, row.units))
            asked, ids = np.asarray(row.query_ids), np.asarray(row.ids)
            for at in range(0, len(queries), 512):
                own = asked[at : at + 512]
                scores = queries[at : at + 512] @ rows.T
                scores[own[:, None] == ids] = -np.inf
                least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                who, hit = np.nonzero((scores >= np.maximum(least, min_score)[:, None]) & (scores > -np.inf))
                found = pd.DataFrame({"query_id": own[who], "vec_id": ids[hit], "score": scores[who, hit].astype(np.float64)})
                yield found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def search_all(index: DataFrame, k: int = 8, min_score: float = 0.3, match: Sequence[str] = ("label",)) -> DataFrame:
    """For every vector of a stored index the ``k`` most similar others of the same metadata, by cosine, from ``min_score`` on."""
    keys = [*match, "dimension"]
    parts = index.select(*keys, "part", "centroid", "radius")
    others = parts.select(*keys, F.col("part").alias("query_part"), F.col("centroid").alias("c"), F.col("radius").alias("r"))
    cosine = F.aggregate(F.zip_with("centroid", "c", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    nearest = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))) - F.col("radius") - F.col("r")
    # a little slack for rounding
    pairs = parts.join(others, keys).where(nearest <= float(np.arccos(min_score)) + 1e-4).select("query_part", "part")
    queries = index.select(F.col("part").alias("query_part"), F.col("ids").alias("query_ids"), F.col("units").alias("query_units"))
    met = pairs.join(queries, "query_part").join(index.select("part", "dimension", *match, "ids", "units"), "part")
    found = met.select("dimension", "query_ids", "query_units", "ids", "units").mapInPandas(lambda b: best_pairs(b, k, min_score), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
