"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits, found with BK-trees.

A BK-tree hangs each fingerprint below its parent on the edge of their Hamming distance.  A search follows only edges whose
distance is within the radius of its own distance to the node, as the triangle inequality rules out the others.

Trees are kept small by sharding: cut into ``radius + 2`` pieces, two fingerprints within the radius agree in two pieces at
least, so each pair of pieces gives a bucket to meet in, with a tree of its own.  A large bucket is dealt into parts, and the
tree of each part is sent to all parts of the bucket.  A bucket gives links that connect its near fingerprints, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidepool.llm.components import connected_components
from tidepool.llm.frames import join_uneven, release_memory, small_batches, stored

BITS = 64
SEED = 42
BLOCK = 1 << 16
# Fingerprints of a bucket that one tree holds.
PART_ROWS = 2048
# Large buckets that are broadcast, at most; more are joined by a shuffle.
MOST_BROADCAST = 100_000


def fingerprint(text: bytes, width: int) -> int:
    """Bits that are set in over half the hashes of the text's shingles, repeats included; 0 without words.

    Words are runs of bytes between white space, with A-Z as a-z; with fewer than ``width`` all of them are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(words) - width + 1)].tolist(), ends[min(width, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = [xxh64_intdigest(line[start:end], SEED) for start, end in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and ``fingerprint`` (a signed long) of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([fingerprint(text or b"", width) for text in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, fingerprint long")


class Trees:
    """BK-trees over distinct fingerprints, one for each bucket; ``buckets`` is sorted."""

    def __init__(self, prints: np.ndarray, buckets: np.ndarray):
        self.prints, self.buckets = prints, buckets
        self.children = np.full((len(prints), BITS + 1), -1, np.int32)
        edges, below = self.children.reshape(-1), np.searchsorted(buckets, buckets)
        going = np.flatnonzero(below != np.arange(len(prints)))
        while len(going):
            edge = below[going] * (BITS + 1) + np.bitwise_count(prints[going] ^ prints[below[going]])
            free = edges[edge] < 0
            # of all that want a free edge, the first one gets it and the others go on below that one
            edges[edge[free][::-1]] = going[free][::-1]
            below[going] = edges[edge]
            going = going[below[going] != going]

    def near(self, prints: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a place in ``prints`` and a node of its bucket's tree within ``radius``."""
        node = np.searchsorted(self.buckets, buckets)
        who = np.flatnonzero(node < len(self.buckets))
        who = who[self.buckets[node[who]] == buckets[who]]
        node = node[who]
        while len(who):
            distance = np.bitwise_count(prints[who] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            yield who[hit], node[hit]
            edges = distance[:, None] + np.arange(-radius, radius + 1)
            child = np.where((edges > 0) & (edges <= BITS), self.children[node[:, None], edges.clip(0, BITS)], -1)
            row, column = np.nonzero(child >= 0)
            who, node = who[row], child[row, column]


def connect(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of each link, and all that they are connected with, the same smallest root."""
    while (apart := roots[a] != roots[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (higher := roots[roots] != roots).any():
            roots[higher] = roots[roots[higher]]


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of several complete buckets at a time, from batches sorted by bucket."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("bucket").to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or rest and rest[-1].column("bucket")[0].as_py() != keys[0]:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def deal(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint in each of its buckets: ``asks`` those of the tree, is itself in the ``tree``, or both."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    pieces = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> BITS - 1 else mask
    key: list[Column] = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)).cast("long"))) for i, (a, b) in enumerate(combinations(pieces, 2))]
    found = prints.select("fingerprint", F.explode(F.array(*key)).alias("bucket"))
    large = stored(found.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")).where("parts > 1"), "large_buckets")
    found = found.join(F.broadcast(large) if large.count() <= MOST_BROADCAST else large, "bucket", "left")
    found = found.withColumn("part", F.coalesce(F.pmod(F.xxhash64("fingerprint"), "parts"), F.lit(0)))
    found = found.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    bucket = F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
    return found.select(bucket.alias("bucket"), "fingerprint", F.expr("part >= other").alias("asks"), F.expr("part <= other").alias("tree"))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` of each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_buckets(batches):
            buckets, own = group["bucket"].to_numpy(), group["fingerprint"].to_numpy().view(np.uint64)
            alone = (np.diff(buckets, prepend=buckets[0] - 1) != 0) & (np.diff(buckets, append=buckets[-1] + 1) != 0)
            tree = np.flatnonzero(group["tree"].to_numpy() & ~alone)
            asks = np.flatnonzero(group["asks"].to_numpy() & ~alone)
            trees, roots = Trees(own[tree], buckets[tree]), np.arange(len(own))
            for at in range(0, len(asks), 256):
                some = asks[at : at + 256]
                for who, node in trees.near(own[some], buckets[some], radius):
                    connect(roots, some[who], tree[node])
            linked = np.flatnonzero(roots != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked].view(np.int64)), pa.array(own[roots[linked]].view(np.int64))], ["a", "b"])
        release_memory()

    return deal(prints, radius).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, radius: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``radius`` bits, those of texts without words (zero) included;
    the component is the smallest doc_id reachable by links.  Rows that repeat a doc_id keep a row each.  A row without one
    can connect others; its component is null only if none of them has an id.  Other columns are ignored.
    """
    signed = stored(fingerprints(docs, width), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    components = connected_components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    roots = stored(prints.join(components, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")), "fingerprint_roots")
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = join_uneven(roots.select("fingerprint", "root"), least, "root").select("fingerprint", "component_id")
    found = join_uneven(signed, stored(classes, "fingerprint_classes"), "fingerprint")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
