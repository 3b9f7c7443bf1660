"""Nearest neighbours by inner product, with a hierarchical navigable small-world graph for each shard.

Vectors are dealt into shards of bounded size and similar length.  Each shard gets one graph, kept as flat arrays of
neighbours and written as one row, so an index is a Parquet table.  Blocks of queries meet every shard, and the results of
the shards are merged.

Nodes are numbered by their top layer, highest first: layer ``l`` is then the first so many nodes, and its neighbours are
one matrix.  Inner products are made comparable between vectors of different length by one more component that brings
all of them to the same length.  That component says nothing about directions, so it has to stay small: this is why a shard
holds similar lengths only.  Equal vectors share a node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import stored

LINKS = 16
NONE = -1
# The longest vector of a shard is at most this many times as long as its shortest.
LENGTH_RATIO = 1.25


def top(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of each row, largest first."""
    count = min(count, scores.shape[1])
    best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1)


def link(points: np.ndarray, links: int, candidates: int = 64, block: int = 512) -> np.ndarray:
    """Neighbours of each point: near ones, in different directions, and those that it is a neighbour of.

    A candidate is kept if the point is nearer to it than every neighbour kept before.  Places left over go to the
    nearest of the others, and as many again to reverse links.
    """
    size, rows = len(points), []
    for start in range(0, size, block):
        own = points[start : start + block]
        scores = own @ points.T
        scores[np.arange(len(own)), np.arange(start, start + len(own))] = -np.inf
        near = top(scores, min(candidates, size - 1))
        close = np.take_along_axis(scores, near, 1)
        between = np.einsum("qcd,qed->qce", points[near], points[near])
        kept = np.zeros(near.shape, bool)
        for c in range(near.shape[1]):
            rival = np.where(kept[:, :c], between[:, c, :c], -np.inf).max(axis=1, initial=-np.inf)
            kept[:, c] = (rival < close[:, c]) & (kept.sum(axis=1) < links)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :links]
        rows.append(np.take_along_axis(near, order, 1))
    near = np.concatenate(rows) if rows else np.zeros((0, 0), int)
    out = np.full((size, 2 * links), NONE, np.int32)
    out[:, : near.shape[1]] = near
    source, target = np.repeat(np.arange(size), near.shape[1]), near.ravel()
    order = np.lexsort((np.tile(np.arange(near.shape[1]), size), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links
    out[target[fits], links + place[fits]] = source[fits]
    return out


class Graph:
    """Search structure over the distinct vectors of one shard."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self.points = vectors.astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS) -> Graph:
        """``vectors``: distinct, in random order."""
        squares = (vectors**2).sum(axis=1)
        points = np.column_stack((vectors, np.sqrt(np.maximum(squares.max() - squares, 0)))).astype(np.float32)
        sizes = [len(points)]
        while sizes[-1] > 4 * links:
            sizes.append(sizes[-1] // links)
        return cls(vectors, [link(points[:size], links) for size in sizes])

    def search(self, queries: np.ndarray, count: int, width: int) -> np.ndarray:
        """About the ``count`` nearest nodes of each query, ``NONE`` where there are fewer."""
        queries = queries.astype(np.float32)
        found = np.tile(np.arange(min(8, len(self.layers[-1])), dtype=np.int64), (len(queries), 1))
        for layer in self.layers[:0:-1]:
            found = self._walk(queries, layer, found, 16)
        return self._walk(queries, self.layers[0], found, max(width, count))[:, :count]

    def _walk(self, queries: np.ndarray, layer: np.ndarray, found: np.ndarray, width: int, step: int = 4) -> np.ndarray:
        """Best-first search of one layer by all queries at once; each step opens the ``step`` best nodes not yet opened."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        seen[:, NONE] = True
        seen[rows, found] = True
        scores = np.where(found == NONE, -np.inf, np.einsum("qcd,qd->qc", self.points[found], queries))
        opened = found == NONE
        going = np.arange(len(queries))
        while len(going):
            own = np.where(opened[going], -np.inf, scores[going])
            best = top(own, step)
            useful = np.take_along_axis(own, best, 1) > -np.inf
            going, best, useful = (x[useful.any(axis=1)] for x in (going, best, useful))
            if not len(going):
                break
            opened[going[:, None], best] = True
            nodes = np.where(useful[:, :, None], layer[found[going[:, None], best]], NONE).reshape(len(going), -1)
            nodes.sort(axis=1)
            nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NONE
            nodes[seen[going[:, None], nodes]] = NONE
            seen[going[:, None], nodes] = True
            near = np.where(nodes == NONE, -np.inf, np.einsum("qcd,qd->qc", self.points[nodes], queries[going]))
            if found.shape[1] < width:
                more = ((0, 0), (0, width - found.shape[1]))
                found, scores, opened = np.pad(found, more, constant_values=NONE), np.pad(scores, more, constant_values=-np.inf), np.pad(opened, more, constant_values=True)
            both = np.concatenate((scores[going], near), axis=1)
            kept = top(both, width)
            scores[going] = np.take_along_axis(both, kept, 1)
            found[going] = np.take_along_axis(np.concatenate((found[going], nodes), axis=1), kept, 1)
            opened[going] = np.take_along_axis(np.concatenate((opened[going], nodes == NONE), axis=1), kept, 1)
        return np.take_along_axis(found, np.argsort(-scores, axis=1, kind="stable"), 1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, count: int, shard_rows: int = 8192) -> DataFrame:
    """One row a shard: its graph and, for each node, the ``count`` + 1 smallest ids of its vector.

    More ids of one vector cannot be among the ``count`` nearest of a query, as ties go to the smaller id.  Vectors of
    different dimension get shards of their own.
    """
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"), F.size("embedding").alias("dimension"))
    # squares of very large components would not be finite; a column of its own is computed once a row, not once a component
    vectors = vectors.withColumn("largest", F.array_max(F.transform("embedding", F.abs)))
    largest = F.col("largest")
    length = F.log(largest) + F.log(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))) / 2
    vectors = vectors.withColumn("band", F.floor(length / math.log(LENGTH_RATIO)).cast("int")).drop("largest")
    bands = vectors.groupBy("dimension", "band").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    # a row for each dimension and band: a few thousand at most for one dimension
    vectors = vectors.join(F.broadcast(bands), ["dimension", "band"])
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit("shard")), F.col("shards")).cast("int")).drop("shards")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values, node = np.unique(np.stack(rows.embedding.to_numpy()), axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(values))
        members = pd.DataFrame({"node": np.argsort(order)[node.ravel()], "vec_id": rows.vec_id.to_numpy()})
        members = members[members.groupby("node").cumcount() <= count]
        graph = Graph.build(values[order])
        record = {"dimension": values.shape[1], "band": rows.band.iloc[0], "shard": rows.shard.iloc[0], "vectors": graph.vectors.tobytes(), "layers": [x.tobytes() for x in graph.layers]}
        record |= {"nodes": members.node.to_numpy(np.int64).tobytes(), "ids": members.vec_id.to_numpy(np.int64).tobytes()}
        return pd.DataFrame([record])

    schema = "dimension int, band int, shard int, vectors binary, layers array<binary>, nodes binary, ids binary"
    return vectors.groupBy("dimension", "band", "shard").applyInPandas(build, schema)


def nearest(vectors: DataFrame, queries: DataFrame, count: int, width: int = 160, block_rows: int = 512) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding): query_id, rank, vec_id, score.

    Nearness is the inner product in double precision, ties go to the smaller id, and a query never finds its own id.
    Unusable vectors take no part on either side.  ``width`` is the number of nodes that a search keeps in view.
    """
    index = stored(build_index(vectors, count), "vector_graphs")
    queries = queries.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"), F.size("embedding").alias("dimension"))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    queries = queries.groupBy("dimension", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    met = queries.join(index.select("dimension", "band", "shard"), "dimension").repartition("dimension", "band", "shard").join(index, ["dimension", "band", "shard"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield search_shard(row, count, width)

    found = met.select("dimension", "queries", "vectors", "layers", "nodes", "ids").mapInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= count)


def search_shard(row, count: int, width: int) -> pd.DataFrame:
    """Results of one block of queries in one shard."""
    vectors = np.frombuffer(row.vectors).reshape(-1, row.dimension)
    graph = Graph(vectors, [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row.layers])
    queries = np.array([q["embedding"] for q in row.queries], float)
    own = np.array([q["vec_id"] for q in row.queries], np.int64)
    found = graph.search(queries, count + 1, width)
    place, column = np.nonzero(found != NONE)
    node = found[place, column]
    hits = pd.DataFrame({"query_id": own[place], "node": node, "score": np.einsum("nd,nd->n", vectors[node], queries[place])})
    members = pd.DataFrame({"node": np.frombuffer(row.nodes, np.int64), "vec_id": np.frombuffer(row.ids, np.int64)})
    hits = hits.merge(members, on="node")
    hits = hits[hits.query_id != hits.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return hits.groupby("query_id").head(count)[["query_id", "vec_id", "score"]]
