"""Find benchmark items in documents, allowing for edits.

An item may differ from its copy in ``errors`` characters.  Cut into ``errors + 1`` pieces, at least one piece of it is in
the copy unchanged.  So exact hits of pieces give the places to look at, and Myers' bit-parallel algorithm computes the
edit distance there.  Texts and items are compared in lower case with everything but letters and digits as one space.

Short items are common words and phrases too.  They count only where they stand unchanged as whole lines, sentences,
clauses after a colon or quotations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
# Items with fewer characters have to stand alone.
SHORT_CHARACTERS = 24
# Items that one pass over the documents looks for, in bytes; more items take more passes.
PASS_BYTES = 32 << 20


def normalised(texts: pa.Array) -> pa.Array:
    """Letters and digits in lower case; between them a line feed where a line, sentence or quotation ends, else a space."""
    marked = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r'[^\pL\pN]*[.!?:;"“”。！？\n\r\t][^\pL\pN]*', "\n")
    return pc.utf8_trim(pc.replace_substring_regex(marked, r"[^\pL\pN\n]+", " "), " \n")


def edit_distance(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = full, 0, len(item)
    best = distance, 0
    for i, c in enumerate(text):
        equal = masks.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        distance += (up & last > 0) - (down & last > 0)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = distance, i + 1
    return best


class ItemFinder:
    """Searches normalised texts for items given as (id, normalised text with spaces only)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        from ahocorasick import Automaton

        self.items = items
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for number, (_, item) in enumerate(items):
            errors = math.floor(len(item) * error_rate) if len(item) >= SHORT_CHARACTERS else 0
            cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((number, end, errors))
        self.automaton = Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, marked: str) -> dict[int, tuple[int, int]]:
        """For each item found: the least distance, and the character of the normalised text at which that copy ends."""
        text = marked.replace("\n", " ")
        found: dict[int, tuple[int, int]] = {}
        looked: dict[int, int] = {}
        for at, places in self.automaton.iter(text):
            for number, end, errors in places:
                start = at + 1 - end
                # a copy that starts at the place looked at last has been compared
                if start == looked.get(number) or found.get(number, (1,))[0] == 0:
                    continue
                looked[number] = start
                item = self.items[number][1]
                if len(item) < SHORT_CHARACTERS:
                    if marked[start - 1 : start] in ("", "\n") and marked[at + 1 : at + 2] in ("", "\n"):
                        found[number] = 0, at + 1
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[number] = 0, start + len(item)
                    continue
                first = max(0, start - errors)
                distance, stop = edit_distance(item, text[first : start + len(item) + errors])
                if distance <= errors and distance < found.get(number, (errors + 1,))[0]:
                    found[number] = distance, first + stop
        best: dict[int, tuple[int, int]] = {}
        for number, hit in found.items():
            name = self.items[number][0]
            best[name] = min(hit, best.get(name, hit))
        return best


def item_passes(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of bounded size, one at a time, normalised; those without a letter or digit are left out.

    Items without an id get a negative one that follows from their text.
    """
    named = F.coalesce(F.col("item_id").cast("long"), -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1)
    items = items.where(F.col("text").isNotNull()).select(named.alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        texts = pc.replace_substring(normalised(rows["text"].combine_chunks()), "\n", " ")
        yield sorted({(name, text) for name, text in zip(rows["item_id"].to_pylist(), texts.to_pylist()) if text})


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item (item_id, text) found in it.

    Returns doc_id, item_id, ``distance`` and ``end_at``, the character of the normalised text at which the best copy
    ends.  Null and empty texts hold nothing; documents without an item have no row.  Repeated documents have a row each,
    items that share an id count as one, and without documents or items the result is empty.
    """

    def scan(listed):
        shared = docs.sparkSession.sparkContext.broadcast(listed)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value) if shared.value else None
            for batch in batches:
                texts = normalised(batch.column("text")).to_pylist() if finder else []
                rows = [(d, i, *hit) for d, text in zip(batch.column("doc_id").to_pylist(), texts) for i, hit in finder.find(text).items()]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "item_id", "distance", "end_at"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, distance int, end_at int")

    return reduce(DataFrame.unionAll, [scan(listed) for listed in item_passes(items)])


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the items, with all their columns; all of them if there are no items."""
    for listed in item_passes(items):
        shared = docs.sparkSession.sparkContext.broadcast(listed)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value) if shared.value else None
            for batch in batches:
                texts = normalised(batch.column("text")).to_pylist()
                yield batch.filter(pa.array([not (finder and finder.find(text)) for text in texts], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
