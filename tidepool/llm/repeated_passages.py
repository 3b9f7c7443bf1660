"""Remove every passage of a given length that the corpus has had before, exactly.

Sorting a suffix for each byte would move a hundred times the corpus.  It is enough to sort some of them:

1. Each window of ``length`` bytes has an anchor, the place in it whose next bytes have the least hash.  Equal windows have
   equal anchors at equal places, and neighbouring windows mostly share one.  Anchors whose bytes occur once in the corpus
   cannot belong to a repeated window and are left out.
2. Tasks sort the suffixes that start at anchors, settle repeats among their own, and exchange the rest as front-coded runs.
3. The runs of each part are merged by common prefixes.  A window is a repeat if an earlier one has the same bytes after
   the anchor (known from the common prefixes) and before it.
4. Each document loses the bytes that repeated windows cover.

Each row is a document of its own.  They are in the order of doc_id, rows without one first, and those that share one in the
order of a hash of their texts; bytes are those of UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import complete_groups, flat_bytes, partitions, row_blocks, stored
from tidepool.llm.shingles import mixed
from tidepool.llm.suffix_merge import decoded, front_code, merge

BLOCK = 1 << 17
# Suffixes that a task sorts at a time.
SORT_ROWS = 100_000
RUN_SCHEMA = "bucket int, shared binary, lengths binary, rests binary, left binary, doc_id binary, place binary"
SPAN_SCHEMA = "key long, start int, end int"


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` bytes, anchored by the least hash of ``gram`` bytes in them."""

    length: int

    @property
    def places(self) -> int:
        """Places of an anchor in a window."""
        return min(self.length * 69 // 100, 127)

    @property
    def gram(self) -> int:
        return self.length - self.places + 1

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Of the ``gram`` bytes from each byte on."""
        found, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        while 2 * size <= self.gram:
            found = found[:-size] * np.uint64(factor) + found[size:]
            size, factor = 2 * size, factor * factor % (1 << 64)
        rest = self.gram - size
        return mixed(found[: len(found) - rest] * np.uint64(0xD6E8FEB86659FD93) + found[rest:])

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash and byte of each anchor, and the first and last window that it is the anchor of."""
        if len(data) < self.length:
            return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
        hashes = self.hashes(data)
        least, size = hashes & ~np.uint64(127), 1
        while 2 * size <= self.places:
            least = np.minimum(least[:-size], least[size:] + np.uint64(size))
            size *= 2
        rest = self.places - size
        least = np.minimum(least[: len(least) - rest], least[rest:] + np.uint64(rest))
        inside = np.zeros(len(data) + 1, np.int8)
        fits = np.diff(offsets) >= self.length
        inside[offsets[:-1][fits]] += 1
        inside[offsets[1:][fits] - self.length + 1] -= 1
        windows = np.flatnonzero(np.cumsum(inside[: len(least)], dtype=np.int8))
        anchors = windows + (least[windows] & np.uint64(127)).astype(np.int64)
        new = np.ones(len(windows), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)
        firsts = np.flatnonzero(new)
        lasts = np.concatenate((firsts[1:], [len(windows)]))[: len(firsts)] - 1
        return hashes[anchors[firsts]], anchors[firsts], windows[firsts], windows[lasts]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that each row has alone, and ``_hash`` of its text.

    They are written once, so that all who read them see the same numbers.
    """
    return stored(docs.withColumns({"_row": F.monotonically_increasing_id(), "_hash": F.xxhash64("text")}), "numbered_rows")


def row_order(rows: DataFrame) -> DataFrame:
    """_row of the numbered ``rows`` and ``_key``, which grows in the order of the documents."""
    order = "doc_id", "_hash", "_row"
    placed = rows.select(*order).repartitionByRange(partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    return stored(placed.select("_row", F.monotonically_increasing_id().alias("_key")), "row_order")


def repeated_anchors(rows: DataFrame, windows: Windows) -> DataFrame:
    """_row and ``_places`` (byte of the anchor, distance of its first and last window) of anchors that occur again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            keys, found = batch.column("_row").to_numpy(), []
            for low, high in row_blocks(offsets, BLOCK):
                ends = offsets[low : high + 1] - offsets[low]
                hashes, at, first, last = windows.anchors(data[offsets[low] : offsets[high]], ends)
                row = np.searchsorted(ends, first, "right") - 1
                found.append((hashes, keys[low:high][row], (at - ends[row]) << 14 | (at - first) << 7 | (at - last)))
            if found:
                hashes, key, place = (np.concatenate(c) for c in zip(*found))
                _, first, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                # one row of a batch tells the others about a hash; the rest are known to repeat and go anywhere
                more = np.ones(len(hashes), bool)
                more[first] = False
                hashes[more] = mixed(hashes[more] + np.arange(more.sum(), dtype=np.uint64))
                columns = [pa.array(hashes.view(np.int64)), pa.array(key), pa.array(place), pa.array(count[group] > 1)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "key", "place", "known"])

    anchors = rows.select("_row", "text").mapInArrow(run, "hash long, key long, place long, known boolean")
    again = anchors.selectExpr("key", "place", "known OR count(1) OVER (PARTITION BY hash) > 1 AS again").where("again")
    return stored(again.groupBy(F.col("key").alias("_row")).agg(F.collect_list("place").alias("_places")), "repeated_anchors")


def sorted_runs(key: np.ndarray, data: np.ndarray, starts: np.ndarray, place: np.ndarray, windows: Windows, buckets: int):
    """Front-coded runs of the suffixes at anchors, one a bucket, and the spans that repeat one of the same run.

    ``starts``: where the text of each anchor begins in ``data``.
    """
    length = windows.length
    before, least = place >> 7 & 127, place & 127
    at = starts + (place >> 14)
    padded = np.concatenate((np.zeros(128, np.uint8), data, np.zeros(length, np.uint8)))
    lengths = length - least
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, length)[at + 128]
    suffixes = np.where(np.arange(length) < lengths[:, None], suffixes, 0).astype(np.uint8)
    left = np.lib.stride_tricks.sliding_window_view(padded, 127)[at + 1][:, ::-1]
    left = np.where(np.arange(127) < before[:, None], left, 0).astype(np.uint8)
    bucket = (mixed(windows.hashes(suffixes[:, : windows.gram].ravel())[:: windows.gram]) % np.uint64(buckets)).astype(np.int64)
    # equal windows around equal anchors: all but the first are repeats
    whole = np.ascontiguousarray(np.concatenate((suffixes, left, before[:, None].astype(np.uint8), lengths[:, None].astype(np.uint8)), axis=1))
    order = np.lexsort((place, key))
    _, first = np.unique(row_sums(whole)[order], return_index=True)
    open_rows = np.zeros(len(order), bool)
    open_rows[order[first]] = True
    settled = ~open_rows
    begin = (place >> 14) - before
    spans = key[settled], begin[settled], begin[settled] + (before - least)[settled] + length
    rows = np.flatnonzero(open_rows)
    text = np.ascontiguousarray(suffixes[rows]).view(f"S{length}").ravel()
    rows = rows[np.lexsort((lengths[rows], text, bucket[rows]))]
    runs = []
    for part in np.split(rows, np.flatnonzero(np.diff(bucket[rows])) + 1):
        if len(part):
            shared, rests = front_code(suffixes[part], lengths[part])
            used = left[part][np.arange(127) < before[part][:, None]]
            runs.append((int(bucket[part[0]]), shared.astype(np.uint8).tobytes(), lengths[part].astype(np.uint8).tobytes(), rests, used.tobytes(), key[part].tobytes(), place[part].tobytes()))
    return runs, spans


def row_sums(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    found = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        found = mixed(found * np.uint64(31) + column)
    return found


def merged_repeats(runs: list[dict], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and end of spans covered by windows that an earlier window equals, from all runs of one bucket."""
    lengths = [np.frombuffer(r["lengths"], np.uint8).astype(np.int64) for r in runs]
    order, common = merge([decoded(np.frombuffer(r["shared"], np.uint8), n, r["rests"]) for r, n in zip(runs, lengths)])
    key, place = (np.concatenate([np.frombuffer(r[c], np.int64) for r in runs]) for c in ("doc_id", "place"))
    # place of each merged suffix among the runs end to end
    sizes = np.array([len(n) for n in lengths])
    merged = np.empty(len(order), np.int64)
    merged[np.argsort(order, kind="stable")] = np.arange(sizes.sum())
    before, least = place >> 7 & 127, place & 127
    left_ends = np.concatenate(([0], np.cumsum(before)))
    left = np.frombuffer(b"".join(r["left"] for r in runs), np.uint8)
    rank = np.lexsort((place, key))
    position = np.empty(len(merged), np.int64)
    position[merged] = np.arange(len(merged))
    sums = np.zeros(len(key), np.uint64)
    repeats = np.zeros((len(key), windows.places + 1), bool)
    for distance in range(windows.places):
        if distance:
            reach = np.flatnonzero(before >= distance)
            sums[reach] = mixed(sums[reach] * np.uint64(31) + left[left_ends[reach] + distance - 1])
        same_after = np.cumsum(common < windows.length - distance)[position]
        rows = rank[(before[rank] >= distance) & (least[rank] <= distance)]
        if len(rows) > 1:
            _, first = np.unique(sums[rows] * np.uint64(0xD6E8FEB86659FD93) + same_after[rows].astype(np.uint64), return_index=True)
            again = np.ones(len(rows), bool)
            again[first] = False
            repeats[rows[again], distance] = True
    # runs of repeated windows around each anchor
    change = np.diff(np.pad(repeats, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    row, low = np.nonzero(change == 1)
    _, high = np.nonzero(change == -1)
    at = place[row] >> 14
    return key[row], at - high + 1, at - low + windows.length


def repeated_spans(rows: DataFrame, texts: DataFrame, windows: Windows) -> DataFrame:
    """_row and ``spans``, the (start, end) of bytes to remove, of documents that have any.

    ``texts``: the numbered rows as they are dealt out for the caller's own join, so both use one shuffle.
    """
    buckets = partitions(rows.sparkSession)
    order = row_order(rows)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            lists = batch.column("_places")
            ends = lists.offsets.to_numpy()
            place = lists.values.to_numpy()[ends[0] : ends[-1]]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            for part in np.array_split(np.arange(len(place)), -(-len(place) // SORT_ROWS)):
                runs, spans = sorted_runs(batch.column("_key").to_numpy()[rows[part]], data, offsets[rows[part]], place[part], windows, buckets)
                # settled spans travel as a run without suffixes
                key, start, end = joined(*spans)
                if len(key):
                    runs.append((int(key[0] % buckets), b"", b"", b"", b"", key.tobytes(), (start << 32 | end).tobytes()))
                columns = [pa.array(c) for c in zip(*runs)]
                yield pa.RecordBatch.from_arrays([columns[0].cast(pa.int32()), *columns[1:]], ["bucket", "shared", "lengths", "rests", "left", "doc_id", "place"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, "bucket"):
            rows = group.drop(["bucket"]).to_pylist()
            settled = [(np.frombuffer(r["doc_id"], np.int64), np.frombuffer(r["place"], np.int64)) for r in rows if not r["lengths"]]
            found = [(key, span >> 32, span & 0xFFFFFFFF) for key, span in settled]
            if runs := [r for r in rows if r["lengths"]]:
                found.append(merged_repeats(runs, windows))
            key, start, end = joined(*(np.concatenate(c) for c in zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["key", "start", "end"])

    runs = texts.join(repeated_anchors(rows, windows).join(order, "_row"), "_row").mapInArrow(sort, RUN_SCHEMA)
    spans = runs.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(settle, SPAN_SCHEMA)
    spans = spans.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return spans.join(order, "_key").select("_row", "spans")


def joined(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each key with those that touch or overlap made one."""
    order = np.lexsort((end, start, key))
    key, start, end = key[order], start[order], end[order]
    if not len(key):
        return key, start, end
    # ends grow within a key; a step a key keeps keys apart
    group = np.cumsum(np.concatenate(([0], key[1:] != key[:-1]))).astype(np.int64) << 32
    reach = np.maximum.accumulate(group + end)
    new = np.concatenate(([True], (group + start)[1:] > reach[:-1]))
    lasts = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(key) - 1]))
    return key[new], start[new], reach[lasts] - group[lasts]


def mark_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``spans``, null for none; a column of that name is replaced.

    Spans hold the bytes covered by a window of ``length`` bytes that also starts earlier.  Of rows with the same doc_id and
    text one keeps its bytes, as with any other copies.
    """
    docs = docs.drop("spans", "_places", "_row", "_hash", "_key")
    rows = numbered(docs)
    # a key that cannot be null adds no filter to one of the joins, so both read the same shuffle
    texts = rows.drop("_hash").withColumn("_row", F.coalesce("_row", F.lit(0))).repartition(partitions(docs.sparkSession), "_row")
    return texts.join(repeated_spans(rows, texts, Windows(length)), "_row", "left").select(*docs.columns, "spans")


def kept_bytes(text: bytes, spans: list[dict] | None, characters: bool = False) -> tuple[bytes, int]:
    """What is left of ``text``, and the number of removed runs.  ``characters``: keep those removed only in part."""
    if not spans:
        return text, 0
    starts, ends = (np.array([s[c] for s in spans], np.int64) for c in ("start", "end"))
    _, starts, ends = joined(np.zeros(len(spans), np.int64), starts, ends)
    parts, at = [], 0
    for start, end in zip(starts.tolist(), np.minimum(ends, len(text)).tolist()):
        while characters and start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while characters and start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(text[at:start])
        at = max(start, end)
    return b"".join([*parts, text[at:]]), len(starts)


def repeat_digests(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay; a null text has no bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, removed = kept_bytes(data, spans)
                rows.append((len(data), len(data) - len(kept), removed, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marked = mark_repeats(docs.select(F.col("doc_id").cast("long"), "text"), length)
    return marked.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without repeated passages; characters that are repeated only in part stay.

    Texts that had words and have none left are gone, as all of them stands elsewhere.
    """
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                kept = kept_bytes(text.as_buffer().to_pybytes(), spans, characters=True)[0] if spans else None
                texts.append(text.as_py() if kept is None else kept.decode())
            stays = pa.array([not spans or bool(text.strip()) for text, spans in zip(texts, batch.column("spans").to_pylist())], pa.bool_())
            changed = batch.drop_columns(["spans"]).set_column(schema.names.index("text"), "text", pa.array(texts, pa.string()))
            yield changed.filter(stays)

    return mark_repeats(docs, length).mapInArrow(cut, schema)
