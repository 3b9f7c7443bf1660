"""Join documents whose sets of word shingles are similar, without losing a pair.

1. Documents with equal sets are one class; only its first document goes on.
2. Two similar sets share a shingle among the first few of each, in any order common to all.  Rare shingles come first, by
   counters of fixed size over the whole corpus, so passages that many documents share bring few of them together.
3. All documents that have such a shingle in common meet at the smallest of them, each pair there at least once.  First
   only their signatures do, bitmaps with a bit for each shingle: where these allow no partner, the text stays away.
4. A meeting is searched with a signature tree.  A node holds the combined bitmap of its documents' shingles and the range
   of their set sizes; two nodes are compared further only if these allow a large enough overlap, and documents already
   connected are not compared again.  Each meeting gives as many links as connect its documents, not all pairs.
5. The links and classes give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.frames import complete_groups, flat_bytes, release_memory, small_batches, stored
from tidepool.llm.shingles import mixed, shingle_sets

COUNTERS = 1 << 20
# Documents of a meeting that one task holds; a larger one is searched in pairs of parts.
PART_ROWS = 2000
LEAF = 32


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``size`` shares at least with any similar set."""
    return -(-percent * size // 100)


def count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in the corpus, by their last bits: ``COUNTERS`` numbers, whatever the corpus's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches):
            for own in shingle_sets(*flat_bytes(batch.column("text")), width):
                counts[own & np.uint64(COUNTERS - 1)] += 1
        parts = np.minimum(counts, 65535).astype(np.uint16).reshape(16, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])
        release_memory()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(16, "part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)]) if rows else np.zeros(COUNTERS, np.int64)


def profile(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of each document: the size of its set, two sums that identify the set, the shingles it may be found by, its signature."""
    counters = docs.sparkSession.sparkContext.broadcast(count_shingles(docs, width))

    names = ["doc_id", "n_shingles", "sum_1", "sum_2", "found_by", "signature"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.minimum(counters.value, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)
        for batch in small_batches(batches):
            sets = shingle_sets(*flat_bytes(batch.column("text")), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            firsts = np.where(sizes > 0, sizes - least_overlap(sizes, percent) + 1, 0)
            order = [np.argsort(counts[s & np.uint64(COUNTERS - 1)] | s >> np.uint64(24), kind="stable")[:n] for s, n in zip(sets, firsts)]
            found_by = pa.array([s[o].view(np.int64) for s, o in zip(sets, order)], pa.list_(pa.int64()))
            sums = [pa.array(np.array([f(s) for s in sets], np.uint64).view(np.int64)) for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mixed(s + np.uint64(1)).sum(dtype=np.uint64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *sums, found_by, pa.array([signature(s) for s in sets], pa.binary())], names)
        release_memory()

    described = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, sum_1 long, sum_2 long, found_by array<long>, signature binary")
    return stored(described, "shingle_profiles")


def signature(own: np.ndarray) -> bytes:
    """A bitmap with at least two bits for each shingle of the set, a power of two in all."""
    bits = np.zeros(max(8, 1 << int(2 * len(own)).bit_length()), bool)
    bits[own & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def with_possible_partner(sizes: list[int], signatures: list[bytes], percent: int) -> list[bool]:
    """Which sets of a meeting may be similar to another one, as far as sizes and signatures tell."""
    order = sorted(range(len(sizes)), key=sizes.__getitem__)
    bitmaps, lengths = [int.from_bytes(s, "little") for s in signatures], [8 * len(s) for s in signatures]
    possible = [False] * len(sizes)
    for n, i in enumerate(order):
        for j in order[n + 1 :]:
            if 100 * sizes[i] < percent * sizes[j]:
                break
            if possible[i] and possible[j]:
                continue
            a, b, length = bitmaps[i], bitmaps[j], lengths[j]
            while length > lengths[i]:
                length //= 2
                b = b >> length | b & (1 << length) - 1
            # a bit that the other set lacks stands for at least one shingle that it lacks
            shared = min(sizes[i] - (a & ~b).bit_count(), sizes[j] - (b & ~a).bit_count())
            if (100 + percent) * shared >= percent * (sizes[i] + sizes[j]):
                possible[i] = possible[j] = True
    return possible


def meetings(profiles: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``meeting``, ``sides``, ``part`` and doc_id: who meets where, without those that cannot have a partner there.

    Large meetings are dealt into pairs of parts; two sides are compared with each other, not in themselves.
    """
    firsts = profiles.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    found = firsts.select("doc_id", F.explode("found_by").alias("shingle"))
    found = found.selectExpr("doc_id", "min(doc_id) OVER (PARTITION BY shingle) AS place").where("place <> doc_id").distinct()
    found = stored(found, "meetings")
    sizes = found.groupBy("place").agg(F.ceil((F.count(F.lit(1)) + 1) / PART_ROWS).alias("parts"))
    members = found.unionAll(sizes.select(F.col("place").alias("doc_id"), "place")).join(sizes, "place")
    members = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    members = members.select("place", "doc_id", "parts", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    meeting = F.xxhash64("place", F.least("part", "other"), F.greatest("part", "other"))
    members = members.select(meeting.alias("meeting"), (F.col("parts") > 1).alias("dealt"), "part", "other", "doc_id")
    signed = members.join(profiles.select("doc_id", "n_shingles", "signature"), "doc_id")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, "meeting"):
            stays = with_possible_partner(group["n_shingles"].to_pylist(), group["signature"].to_pylist(), percent)
            if any(stays):
                yield from group.select(["meeting", "sides", "part", "doc_id"]).filter(pa.array(stays)).combine_chunks().to_batches()

    signed = signed.select("meeting", F.expr("dealt AND part <> other").alias("sides"), "part", "doc_id", "n_shingles", "signature")
    return signed.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(sift, "meeting long, sides boolean, part long, doc_id long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles`` (size of its set) and ``component_id`` for each row of ``docs`` (doc_id, text).

    Sets link when their intersection is at least ``percent`` percent of their union.  The component is the smallest
    doc_id reachable by links.  Texts without words have an empty set and link with nothing.  Rows that repeat a doc_id
    keep a row each; other columns are ignored.
    """
    profiles = profile(docs, width, percent)
    keys = ["n_shingles", "sum_1", "sum_2"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first")), "shingle_classes")
    met = meetings(profiles, classes, percent).join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, "meeting"):
            ids = group["doc_id"].to_numpy()
            sides = group["part"].to_numpy() if group["sides"][0].as_py() else None
            sets = shingle_sets(*flat_bytes(group["text"]), width)
            links = SignatureTree(sets, percent, sides).links()
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])
        release_memory()

    links = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(search, "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "first")
    classes = classes.join(components, "first", "left").select(*keys, F.coalesce("component", "first").alias("component_id"))
    found = profiles.select("doc_id", *keys).join(classes, keys, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


class SignatureTree:
    """Finds links that connect all similar sets of one meeting.

    With ``sides``, sets of the same side are not compared: another task does that.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None):
        self.percent, self.sides = percent, sides
        self.root_of = list(range(len(sets)))
        self.found: list[tuple[int, int]] = []
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.order = np.argsort(self.sizes, kind="stable")
        self.tokens = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, int)
        self.ends = np.concatenate(([0], np.cumsum(self.sizes)))
        self.mark = np.zeros(len(self.tokens) + 1, np.int64)
        if len(sets) > LEAF:
            self._sign()

    def _sign(self) -> None:
        """Bitmaps of at least four bits a shingle; ``spare`` is what shingles on one bit may add to an overlap."""
        bits = 1 << int(4 * self.sizes.max()).bit_length()
        self.bitmaps = np.zeros((len(self.sizes), bits // 8), np.uint8)
        for i, (start, end) in enumerate(zip(self.ends, self.ends[1:])):
            own = np.zeros(bits, bool)
            own[self.tokens[start:end] * 2654435761 % bits] = True
            self.bitmaps[i] = np.packbits(own)
        self.spare = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1)

    def node(self, start: int, end: int) -> tuple:
        """The sets at places ``start`` to ``end`` by size: combined bitmap, least and largest size, spare."""
        rows = self.order[start:end]
        return start, end, np.bitwise_or.reduce(self.bitmaps[rows]), self.sizes[rows[0]], self.sizes[rows[-1]], self.spare[rows].max()

    def links(self) -> np.ndarray:
        if len(self.sizes) <= LEAF:
            self._compare(self.order, self.order)
        else:
            root = self.node(0, len(self.order))
            open_pairs, nodes = [(root, root)], {}
            while open_pairs:
                a, b = open_pairs.pop()
                if not self._may_link(a, b):
                    continue
                if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
                    self._compare(self.order[a[0] : a[1]], self.order[b[0] : b[1]])
                    continue
                halves = [[(x[0], (x[0] + x[1]) // 2), ((x[0] + x[1]) // 2, x[1])] if x[1] - x[0] > LEAF else [(x[0], x[1])] for x in (a, b)]
                for p in halves[0]:
                    for q in halves[1]:
                        if a[0] != b[0] or p <= q:
                            open_pairs.append(tuple(nodes.get(x) or nodes.setdefault(x, self.node(*x)) for x in (p, q)))
        return np.array(self.found, np.int64).reshape(-1, 2)

    def _may_link(self, a: tuple, b: tuple) -> bool:
        """Whether any set of one node can be similar to one of the other."""
        needed = least_overlap(max(a[3], b[3]), self.percent)
        return min(a[4], b[4]) >= needed and int(np.bitwise_count(a[2] & b[2]).sum()) + min(a[5], b[5]) >= needed

    def _root(self, i: int) -> int:
        while self.root_of[i] != i:
            self.root_of[i] = i = self.root_of[self.root_of[i]]
        return i

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link similar sets of two leaves that are not connected yet."""
        starts = np.concatenate(([0], np.cumsum(self.sizes[right])))
        tokens = np.concatenate([self.tokens[self.ends[j] : self.ends[j + 1]] for j in right])
        roots = np.array([self._root(j) for j in right.tolist()])
        for i in left.tolist():
            open_sets = roots != self._root(i)
            if self.sides is not None:
                open_sets &= self.sides[right] != self.sides[i]
            if not open_sets.any():
                continue
            own = self.tokens[self.ends[i] : self.ends[i + 1]]
            self.mark[own] = 1
            shared = np.diff(np.concatenate(([0], np.cumsum(self.mark[tokens])))[starts])
            self.mark[own] = 0
            similar = open_sets & (100 * shared >= self.percent * (self.sizes[i] + self.sizes[right] - shared))
            for j in right[similar].tolist():
                a, b = self._root(i), self._root(j)
                if a != b:
                    self.root_of[max(a, b)] = min(a, b)
                    self.found.append((i, j))
            if similar.any():
                roots = np.array([self._root(j) for j in right.tolist()])
