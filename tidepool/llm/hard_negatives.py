"""Hard negatives: for an anchor and one of its nearest rows of the same label, rows of other labels that score almost as high.

Vectors are scaled to whole numbers, so scores are exact inner products.  Candidates are stored in the order of a Hilbert
curve as blocks of bounded size, each a row of a Parquet table with a zone map: the least and largest value of every
dimension.  An anchor looks for scores within windows.  Interval arithmetic over a zone map bounds the scores that a block
can hold; a block is read only for groups of anchors of which one has a window that meets these bounds.

1. The best rows of an anchor's own block tell how high its positives score at least.
2. A first search finds the positives, a second one the negatives of each positive's window.  Tasks keep the best rows of each
   window while they go through their blocks, so little is left to merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.llm.frames import stored

BLOCK_ROWS = 2048
GROUP_ROWS = 2048
# Zone maps that are compared with a group of anchors at once, and blocks that a task reads for it one after another.
PAGE_BLOCKS, LANE_BLOCKS = 128, 8
AXES, AXIS_BITS = 9, 7

ANCHORS = "anchors array<struct<anchor: long, vec_id: long, label: long, vector: binary, floor: double>>"
BLOCKS = f"dimension int, block long, least_label long, most_label long, low binary, high binary, labels binary, ids binary, vectors binary, {ANCHORS}"
GROUPS = "dimension int, group long, anchors binary, own_ids binary, own_labels binary, own_vectors binary, windows binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of coordinates below ``2**bits``) on the Hilbert curve through all of them."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    odd = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        odd ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= odd
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of vectors by their direction, seen along a few random axes."""
    dimension = vectors.shape[1]
    axes = np.random.default_rng(dimension).normal(size=(dimension, AXES))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    seen = vectors / np.where(length > 0, length, 1) @ axes
    return hilbert_keys(((seen + 3) / 6 * (1 << AXIS_BITS)).clip(0, (1 << AXIS_BITS) - 1).astype(np.int64), AXIS_BITS)


def packed(whole: np.ndarray) -> bytes:
    """Whole numbers in two bytes each if all fit, else in eight."""
    width = 2 if np.abs(whole).max(initial=0) < 1 << 15 else 8
    return width.to_bytes(8, "little") + whole.astype("<i2" if width == 2 else "<f8").tobytes()


def unpacked(data: bytes, dimension: int) -> np.ndarray:
    """The vectors that were packed; the first byte tells the width."""
    return np.frombuffer(data, "<i2" if data[0] == 2 else "<f8", offset=8).astype(float).reshape(-1, dimension)


def longs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Up to ``size`` rows of one dimension at a time, in order."""
    rest: pa.Table | None = None
    for batch in batches:
        rest = pa.concat_tables([rest, pa.Table.from_batches([batch])]) if rest else pa.Table.from_batches([batch])
        while rest.num_rows and ((run := np.searchsorted(rest["dimension"].to_numpy(), rest["dimension"][0].as_py(), "right")) < rest.num_rows or run >= size):
            yield rest.slice(0, min(run, size))
            rest = rest.slice(min(run, size))
    if rest:
        yield rest


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def best_rows(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each window, ties to the smaller id, in order."""
    order = np.lexsort((vec_id, -score, window))
    own = window[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < count]


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each vector with any point of the box from ``low`` to ``high``."""
    up, down = vectors.clip(0, None), vectors.clip(None, 0)
    return up @ low + down @ high, up @ high + down @ low


class Group:
    """Anchors with their windows, an array of (least, most) scores for each, and the best rows found for these."""

    def __init__(self, row: dict, count: int, same_label: bool):
        self.count, self.same_label = count, same_label
        self.anchors, self.ids, self.labels = (longs(row[c]) for c in ("anchors", "own_ids", "own_labels"))
        self.vectors = unpacked(row["own_vectors"], row["dimension"])
        windows = np.frombuffer(row["windows"]).reshape(len(self.ids), -1, 2)
        self.least, self.most = windows[:, :, 0].copy(), windows[:, :, 1]
        self.found = [np.zeros(0, kind) for kind in (np.int64, float, np.int64)]

    def asks(self, least_label: int, most_label: int, low: bytes, high: bytes) -> np.ndarray:
        """Anchors with a window that a block may have rows for, by its zone map."""
        size = self.vectors.shape[1]
        lowest, highest = score_bounds(self.vectors, unpacked(low, size)[0], unpacked(high, size)[0])
        fits = ((self.least <= highest[:, None]) & (self.most >= lowest[:, None]) & (self.least <= self.most)).any(axis=1)
        if self.same_label:
            return np.flatnonzero(fits & (self.labels >= least_label) & (self.labels <= most_label))
        return np.flatnonzero(fits & ((self.labels != least_label) | (self.labels != most_label)))

    def read(self, block: dict) -> None:
        asks = self.asks(*(block[c] for c in ("least_label", "most_label", "low", "high")))
        if not len(asks):
            return
        vectors, ids, labels = unpacked(block["vectors"], self.vectors.shape[1]).T.copy(), longs(block["ids"]), longs(block["labels"])
        for at in range(0, len(asks), 256):
            own = asks[at : at + 256]
            scores = self.vectors[own] @ vectors
            allowed = ((labels == self.labels[own, None]) == self.same_label) & (ids != self.ids[own, None])
            scores = np.where(allowed, scores, np.nan)
            new = [self.found]
            for j in range(self.least.shape[1]):
                who, row = np.nonzero((scores >= self.least[own, j, None]) & (scores <= self.most[own, j, None]))
                new.append([own[who] * self.least.shape[1] + j, scores[who, row], ids[row]])
            self.found = [np.concatenate(column) for column in zip(*new)]
            self.found = [column[best_rows(*self.found, self.count)] for column in self.found]
        # a full window asks only for what could still get into it
        last = np.arange(self.count - 1, len(self.found[0]))
        last = last[self.found[0][last] == self.found[0][last - self.count + 1]]
        self.least.reshape(-1)[self.found[0][last]] = self.found[1][last]

    def rows(self) -> pa.RecordBatch:
        window, score, vec_id = self.found
        place, window = np.divmod(window, self.least.shape[1])
        columns = [pa.array(x.astype(np.int64)) for x in (self.anchors[place], window, vec_id, score)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "window", "vec_id", "score"])


def scaled(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Usable rows with their whole-numbered vector and its place on the curve."""
    names = ["vec_id", "label", "is_anchor", "dimension", "place", "vector"]

    def scale_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch.column("dimension").to_numpy()
            for dimension in np.unique(dimensions).tolist():
                own = batch.filter(pa.array(dimensions == dimension))
                whole = np.floor(scale * own.column("embedding").flatten().to_numpy().reshape(-1, dimension))
                columns = [pa.array(curve_places(whole)), pa.array([packed(v) for v in whole], pa.binary())]
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in names[:4]), *columns], names)

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    columns = [F.col(c).cast("long") for c in names[:2]] + [F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.size("embedding").alias("dimension")]
    usable = usable.select(*columns, F.col("embedding").cast("array<double>"))
    return usable.mapInArrow(scale_batches, "vec_id long, label long, is_anchor boolean, dimension int, place long, vector binary")


def write_blocks(rows: DataFrame, count: int) -> DataFrame:
    """Blocks of rows with equal or neighbouring labels in the order of the curve, each with its zone map and its anchors.

    An anchor's ``floor`` is the score of its ``count``-th best row of the same label in its own block.
    """
    order, schema = ["dimension", "label", "place", "vec_id"], arrow_schema(BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, BLOCK_ROWS):
            dimension, packed_rows = run["dimension"][0].as_py(), run["vector"].to_pylist()
            labels, ids, first = run["label"].to_numpy(), run["vec_id"].to_numpy(), run["row"][0].as_py()
            vectors = np.concatenate([unpacked(v, dimension) for v in packed_rows])
            own = np.flatnonzero(run["is_anchor"].to_numpy())
            scores = np.where((labels == labels[own, None]) & (ids != ids[own, None]), vectors[own] @ vectors.T, -np.inf)
            floors = np.partition(scores, -count, axis=1)[:, -count] if len(ids) >= count else np.full(len(own), -np.inf)
            anchors = [{"anchor": first + i, "vec_id": ids[i], "label": labels[i], "vector": packed_rows[i], "floor": f} for i, f in zip(own.tolist(), floors)]
            block = {"dimension": dimension, "block": first, "least_label": labels.min(), "most_label": labels.max(), "anchors": anchors}
            block |= {"low": packed(vectors.min(axis=0)), "high": packed(vectors.max(axis=0))}
            yield pa.RecordBatch.from_pylist([block | {"labels": labels.tobytes(), "ids": ids.tobytes(), "vectors": packed(vectors)}], schema)

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("row", F.monotonically_increasing_id()).mapInArrow(pack, BLOCKS), "vector_blocks")


def group_anchors(anchors: DataFrame) -> DataFrame:
    """Anchors that lie near each other, in one row.  ``windows`` lists a least and a most score for each window."""
    order, schema = ["dimension", "anchor"], arrow_schema(GROUPS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, GROUP_ROWS):
            dimension, windows = run["dimension"][0].as_py(), run["windows"].to_pylist()
            most = max(map(len, windows))
            filled = np.array([w + [np.inf, -np.inf] * ((most - len(w)) // 2) for w in windows])
            row = {"dimension": dimension, "group": run["anchor"][0].as_py(), "windows": filled.tobytes()}
            row |= {"anchors": run["anchor"].to_numpy().tobytes(), "own_ids": run["vec_id"].to_numpy().tobytes(), "own_labels": run["label"].to_numpy().tobytes()}
            row["own_vectors"] = packed(np.concatenate([unpacked(v, dimension) for v in run["vector"].to_pylist()]))
            yield pa.RecordBatch.from_pylist([row], schema)

    groups = max(1, math.ceil(anchors.count() / GROUP_ROWS))
    return stored(anchors.repartitionByRange(groups, *order).sortWithinPartitions(*order).mapInArrow(pack, GROUPS), "anchor_groups")


def search(blocks: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best rows of each window: anchor, window (its number), rank, vec_id, score."""
    groups, size, chosen = group_anchors(anchors), blocks.count(), arrow_schema("group long, block long")
    pages, lanes = max(1, math.ceil(size / PAGE_BLOCKS)), max(1, math.ceil(size / LANE_BLOCKS))
    dealt = lambda parts: F.pmod(F.xxhash64("block"), F.lit(parts))
    to_all = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group = Group(row, count, same_label)
                needed = [z["block"] for z in row["zones"] if len(group.asks(z["least_label"], z["most_label"], z["low"], z["high"]))]
                yield pa.RecordBatch.from_pylist([{"group": row["group"], "block": block} for block in needed], chosen)

    zones = blocks.groupBy("dimension", dealt(pages).alias("page")).agg(F.collect_list(F.struct("block", "least_label", "most_label", "low", "high")).alias("zones"))
    needed = groups.withColumn("page", to_all(pages)).join(zones, ["dimension", "page"]).mapInArrow(choose, "group long, block long")
    needed = stored(needed.withColumn("lane", dealt(lanes)), "needed_blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, name = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if name != row["group"]:
                    if group:
                        yield group.rows()
                    group, name = Group(row, count, same_label), row["group"]
                group.read(row)
        if group:
            yield group.rows()

    asked = groups.join(needed.select("group", "lane").distinct(), "group")
    met = needed.join(blocks.drop("dimension", "anchors"), "block").join(asked, ["group", "lane"])
    found = met.mapInArrow(read, "anchor long, window long, vec_id long, score long")
    ranked = found.selectExpr("anchor", "window", "row_number() OVER (PARTITION BY anchor, window ORDER BY score DESC, vec_id) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score from ``vectors`` (vec_id, label, embedding).

    Scores are inner products of the vectors times ``scale``, rounded down; they are exact below 2**53.  An anchor's positives
    are its best ``positives`` other rows of the same label.  Each gets the best ``negatives`` rows of other labels that score
    at least ``percent`` percent of it and not above it.  Ties go to the smaller vec_id.

    Rows without a label or with an empty vector, a null one or one with null or non-finite values take no part, and vectors
    are compared with those of their dimension.  Rows that repeat a vec_id are candidates and anchors of their own, but never
    for each other.  Other columns are ignored.
    """
    blocks = write_blocks(scaled(vectors, is_anchor, scale), positives)
    anchors = blocks.select("dimension", F.explode("anchors").alias("own")).select("dimension", "own.*")
    own_windows = anchors.withColumn("windows", F.array("floor", F.lit(float("inf"))))
    best = stored(search(blocks, own_windows, positives, True), "positives")
    # whole numbers, so the least score is rounded up; below zero no window is left
    window = F.array(F.expr(f"(score * {percent} + 99) div 100").cast("double"), F.col("score").cast("double"))
    windows = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))).alias("windows"))
    windows = windows.select("anchor", F.flatten("windows.window").alias("windows"))
    found = search(blocks, anchors.join(windows, "anchor"), negatives, False)
    pairs = best.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    pairs = pairs.select("anchor", (F.col("rank") - 1).alias("window"), "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return found.join(pairs, ["anchor", "window"]).select(*columns)
