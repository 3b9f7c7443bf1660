"""Repair conversations whose turns are not in the order of the role grammar, at the least cost.

A conversation may open with a system turn and then consists of exchanges, a user turn and an assistant turn each; an empty
one is right as well.  A turn can be kept, given another role or deleted, and an empty turn can be inserted anywhere.  A
generalised LR parser tries all of this at once on a graph-structured stack: an assistant turn on a user turn completes an
exchange, which leaves the stack as it was after the exchange before, so a stack is told by its top.  Equal tops merge, and
the cheapest way to each stays, on a tie the one whose edits come first in ASCII order.

Turns are sorted over the whole cluster and cut into pieces of bounded size.  A conversation that lies in one piece is
repaired there.  Of a longer one, each piece is parsed once from every top that it may start with, and the cheapest chain of
pieces is chosen; no task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.llm.frames import small_batches, stored

PIECE_TURNS = 1024
PIECE_CHARACTERS = 1 << 20
SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# Tops of the stack (nothing, a system turn, an open user turn, a complete exchange) and what each role makes of them.
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COUNTS = ("blank", "duplicate", "truncated", "illegal")
REPORT = "report struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"
PARSED = (
    "blank long, duplicate long, truncated long, illegal long, low long, high long, numbers long, first string, last string, "
    "first_turn long, last_turn long, ways array<struct<enter: string, leave: string, cost: long, audit: string>>"
)
LINES = "lines array<struct<role: string, text: string>>"

Ways = dict[str, tuple[int, str]]


def merge(ways: Ways, top: str, cost: int, audit: str) -> None:
    if top not in ways or (cost, audit) < ways[top]:
        ways[top] = cost, audit


def with_inserts(ways: Ways) -> Ways:
    """The ways to each top when empty turns may follow; more than one round of exchanges never pays."""
    for top in SHIFTS:
        if top in ways:
            cost, audit = ways[top]
            merge(ways, SHIFTS[top]["a" if top == "u" else "u"], cost + INSERT, audit + "I")
    return ways


def parse(turns: Iterable[tuple[str, str]], start: str = "") -> Ways:
    """Cheapest cost and edits to each top, over turns given as (initial of the role, fault)."""
    ways = with_inserts({start: (0, "")})
    for initial, fault in turns:
        after: Ways = {}
        for top, (cost, audit) in ways.items():
            merge(after, top, cost + DELETE, audit + "D")
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault else 0
            for role, to in SHIFTS[top].items():
                if role == initial:
                    merge(after, to, cost, audit + "K")
                elif role in ROLES:
                    merge(after, to, cost + REROLE, audit + "R")
        ways = with_inserts(after)
    return ways


def edited(turns: Iterable[tuple[str, str]], audit: str, top: str = "") -> Iterator[dict]:
    """The repaired turns, from turns given as (role, text) and the edits chosen for them."""
    turns = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if top == "u" else "u"]
        top = role[0]
        yield {"role": role, "text": text}


def turn_key(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)} {role}{text}".encode()).digest()


def faults(turns: list[tuple[str, str]], fresh: set[bytes] | None = None) -> Iterator[str]:
    """The first fault of each turn, or nothing.  ``fresh``: keys of turns that no earlier piece has; without it there is none."""
    seen = set()
    for role, text in turns:
        words = text.strip(SPACE)
        key = turn_key(role, text)
        if not words:
            yield "blank"
        elif key in seen or fresh is not None and key not in fresh:
            yield "duplicate"
        else:
            yield "" if words[-1] in ".!?" else "truncated"
        seen.add(key)


def illegal(initials: Iterable[str]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    initials = list(initials)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def describe(numbers: list[int | None], turns: list[tuple[str, str]], fresh: set[bytes] | None = None) -> tuple[dict, list[tuple[str, str]]]:
    """Counts over a piece, and its turns as the parser reads them."""
    found = [(role[:1], fault) for (role, _), fault in zip(turns, faults(turns, fresh))]
    counts = {name: sum(fault == name for _, fault in found) for name in COUNTS[:3]}
    known = [n for n in numbers if n is not None]
    counts |= {"illegal": illegal(i for i, _ in found), "low": min(known, default=None), "high": max(known, default=None), "numbers": len(set(known))}
    return counts, found


def gaps(low: int | None, high: int | None, numbers: int) -> int:
    return 0 if low is None else high - low + 1 - numbers


def cheapest(ways: Ways) -> str:
    """The best top with which a conversation may end."""
    return min((top for top in ("", "a") if top in ways), key=ways.__getitem__)


def cut(turns: DataFrame, key: str) -> DataFrame:
    """Pieces of conversations with their turns in order; ``whole`` ones surely hold all of their conversation."""
    order = ["conv_id", "turn", "role", "text"]
    words = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in order[2:]]
    ordered = turns.select("conv_id", F.col("turn").cast("long"), *words).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"{key}, piece long, whole boolean, turns array<struct<turn: long, role: string, text: string>>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        piece, size, begins_here = None, 0, False
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                conv_id, number = row.pop("conv_id"), row.pop("row")
                if piece is not None:
                    same = piece["conv_id"] == conv_id
                    if not same or len(piece["turns"]) == PIECE_TURNS or size > PIECE_CHARACTERS:
                        yield piece | {"whole": begins_here and not same}, size
                        piece, begins_here = None, not same
                if piece is None:
                    piece, size = {"conv_id": conv_id, "piece": number, "turns": []}, 0
                piece["turns"].append(row)
                size += len(row["text"])
        if piece is not None:
            yield piece | {"whole": False}, size

    return stored(map_rows(ordered.withColumn("row", F.monotonically_increasing_id()), pack, schema), "conversation_pieces")


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[dict, int]]], schema: str) -> DataFrame:
    """``function`` over the partitions of ``df``; it gives rows with their sizes, which travel in batches of a few megabytes."""

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row, more in function(batches):
            rows.append(row)
            size += more + 100
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return df.mapInArrow(run, schema)


def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[int | None], list[tuple[str, str]]]]:
    """Each row with the numbers of its turns and their (role, text)."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            turns = row.pop("turns")
            yield row, [t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns]


def repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
    for row, numbers, turns in read_pieces(batches):
        counts, found = describe(numbers, turns)
        ways = parse(found)
        cost, audit = ways[cheapest(ways)]
        lines = list(edited(turns, audit))
        report = counts | {"gaps": gaps(counts["low"], counts["high"], counts["numbers"]), "cost": cost, "audit": audit}
        yield row | {"lines": lines, "report": report}, sum(len(x["text"]) for x in lines)


def distinct_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
    for row, _, turns in read_pieces(batches):
        conversation = hashlib.md5(repr(row["conv_id"]).encode()).digest()
        for said in {turn_key(*turn) for turn in turns}:
            yield {"piece": row["piece"], "said": said, "conversation": conversation}, 0


def parse_from_every_top(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
    for row, numbers, turns in read_pieces(batches):
        counts, found = describe(numbers, turns, set(row.pop("fresh") or ()))
        ways = [{"enter": start, "leave": top, "cost": cost, "audit": audit} for start in SHIFTS for top, (cost, audit) in parse(found, start).items()]
        edges = {"first": found[0][0], "last": found[-1][0], "first_turn": numbers[0], "last_turn": numbers[-1]}
        yield row | counts | edges | {"ways": ways}, 16 * len(turns)


def chain(rows: list[dict]) -> dict:
    """The report of one conversation from its parsed pieces, and which way each piece takes."""
    rows.sort(key=lambda r: r["piece"])
    tops: dict[str, tuple[int, str, tuple]] = {"": (0, "", ())}
    for row in rows:
        after: dict[str, tuple[int, str, tuple]] = {}
        for way in row["ways"]:
            if way["enter"] in tops:
                cost, audit, before = tops[way["enter"]]
                reached = cost + way["cost"], audit + way["audit"]
                if way["leave"] not in after or reached < after[way["leave"]][:2]:
                    after[way["leave"]] = *reached, (before, row["piece"], way["enter"], way["audit"])
        tops = after
    cost, audit, way = min((tops[top] for top in ("", "a") if top in tops), key=lambda x: x[:2])
    path = []
    while way:
        way, piece, start, edits = way
        path.append({"piece": piece, "start": start, "edits": edits})
    report = {name: sum(r[name] for r in rows) for name in COUNTS}
    report["illegal"] += sum(illegal((a["last"], b["first"])) for a, b in zip(rows, rows[1:]))
    shared = sum(a["last_turn"] is not None and a["last_turn"] == b["first_turn"] for a, b in zip(rows, rows[1:]))
    known = [r for r in rows if r["low"] is not None]
    report["gaps"] = gaps(known[0]["low"], known[-1]["high"], sum(r["numbers"] for r in known) - shared) if known else 0
    return {"conv_id": rows[0]["conv_id"], "path": path[::-1], "report": report | {"cost": cost, "audit": audit}}


def repair_across(pieces: DataFrame, key: str) -> DataFrame:
    """Repair conversations that may lie in several pieces."""
    said = map_rows(pieces, distinct_turns, "piece long, said binary, conversation binary")
    # the first piece that has a turn; its copies in later ones are duplicates
    firsts = said.groupBy("conversation", "said").agg(F.min("piece").alias("piece")).groupBy("piece").agg(F.collect_list("said").alias("fresh"))
    parsed = map_rows(pieces.join(firsts, "piece", "left").drop("whole"), parse_from_every_top, f"{key}, piece long, {PARSED}")
    schema = f"{key}, path array<struct<piece: long, start: string, edits: string>>, {REPORT}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def choose(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([chain(group.to_pylist())], arrow)

    chosen = stored(parsed.groupBy("conv_id").applyInArrow(choose, schema), "conversation_reports")
    ways = chosen.select(F.posexplode("path").alias("at", "way"), "report")
    ways = ways.select("way.*", F.when(F.col("at") == 0, F.col("report")).alias("report"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for row, _, turns in read_pieces(batches):
            lines = list(edited(turns, row.pop("edits"), row.pop("start")))
            yield row | {"lines": lines}, sum(len(x["text"]) for x in lines)

    return map_rows(pieces.join(ways, "piece"), apply, f"{key}, piece long, whole boolean, {LINES}, {REPORT}")


def repair(turns: DataFrame) -> DataFrame:
    """Repaired conversations from ``turns`` (conv_id, turn, role, text): one row for each piece of a conversation.

    ``lines`` holds the turns of the piece as (role, text), in order over its pieces.  ``report`` stands on the first piece: how
    many turn numbers are missing, how many turns are blank, duplicate or truncated (the first fault of each counts), how many
    neighbours have roles that may not follow each other, and the cost and initials of the edits.  ``whole`` marks
    conversations that have one piece for sure.

    Turns go by number, nulls first, and turns with equal numbers by role and text.  A null role or text reads as one space.
    Blank and duplicate turns, repeated rows among them, are always deleted, and each truncated turn that stays costs more.
    Rows without a conv_id are one conversation.  Other columns are ignored, and an empty table gives an empty one.
    """
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    pieces = cut(turns, key)
    whole = map_rows(pieces.where("whole"), repair_whole, f"{key}, piece long, whole boolean, {LINES}, {REPORT}")
    return whole.unionAll(repair_across(pieces.where("NOT whole"), key))


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id, the fields of its report and ``repaired_sha256`` over its ``role:text`` lines, for each conversation.

    The pieces of a long conversation pass one after another through one task, which keeps the state of the hash only.
    """
    fields = StructType.fromDDL(REPORT)["report"].dataType
    key = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        row, lines, empty = None, hashlib.sha256(), True
        for batch in batches:
            for at in range(batch.num_rows):
                piece = batch.slice(at, 1).to_pylist()[0]
                if piece["report"]:
                    if row:
                        yield row | {"repaired_sha256": lines.hexdigest()}, 0
                    row, lines, empty = {"conv_id": piece["conv_id"]} | piece["report"], hashlib.sha256(), True
                for line in piece["lines"]:
                    lines.update(f"{'' if empty else chr(10)}{line['role']}:{line['text']}".encode())
                    empty = False
        if row:
            yield row | {"repaired_sha256": lines.hexdigest()}, 0

    schema = ", ".join([f"conv_id {key}", *(f"{f.name} {f.dataType.simpleString()}" for f in fields), "repaired_sha256 string"])
    rest = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return map_rows(repaired.where("whole"), digest, schema).unionAll(map_rows(rest, digest, schema))
