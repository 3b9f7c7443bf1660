"""Conversation repair against a search over all edits, on conversations made up for the test."""

import hashlib
import random
from itertools import pairwise

import pytest

from tidepool.llm import conversation_repair

NAMES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """(cost, audit, repaired lines) over all ways, one after another in order of cost and audit."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    open_ways, done = {(0, "", 0, "")}, set()
    while True:
        way = min(open_ways)
        open_ways.remove(way)
        cost, audit, at, made = way
        if (at, made[-2:], len(made) == 1) in done:
            continue
        done.add((at, made[-2:], len(made) == 1))
        if at == len(turns) and (not made or made[-1] == "a"):
            return cost, audit, faults
        fits = lambda r: r == "s" and not made or r == "u" and made[-1:] in ("", "s", "a") or r == "a" and made[-1:] == "u"
        open_ways |= {(cost + 3, audit + "I", at, made + r) for r in "ua" if fits(r)}
        if at < len(turns):
            open_ways.add((cost + 4, audit + "D", at + 1, made))
            if faults[at] in ("", "truncated"):
                more = 3 if faults[at] else 0
                own = turns[at][0][:1]
                if own and fits(own):
                    open_ways.add((cost + more, audit + "K", at + 1, made + own))
                open_ways |= {(cost + more + 3, audit + "R", at + 1, made + r) for r in "ua" if fits(r)}


def expected(rows):
    rows = sorted((n is not None, n or 0, " " if r is None else r, " " if t is None else t) for n, r, t in rows)
    turns = [(r, t) for _, _, r, t in rows]
    cost, audit, faults = cheapest_repair(turns)
    lines, left = [], iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(left)
        if edit != "D":
            lines.append((role if edit == "K" else NAMES["a" if lines and lines[-1][0][0] == "u" else "u"], text))
    numbers = [n for known, n, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def made_up_conversations(seed, longest):
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "no end", "", None, " \n", "Good! ", "x" * 50 + "."]
    own = lambda n: rng.choice(texts) if rng.random() < 0.4 else f"turn {n}" + rng.choice([".", "!", ""])
    role = lambda n: NAMES["ua"[n % 2]] if rng.random() < 0.7 else rng.choice(["system", "user", "assistant", "tool", None, ""])
    number = lambda n: None if rng.random() < 0.05 else n + rng.choice([0, 0, 0, 1, 5])
    return {c: [(number(n), role(n), own(n)) for n in range(rng.randint(1, longest))] for c in [None, *range(150)]}


@pytest.mark.parametrize(("seed", "longest", "piece"), [(1, 9, 1024), (2, 12, 3), (3, 40, 7)])
def test_repairs_equal_a_search_over_all_edits(table, monkeypatch, seed, longest, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    conversations = made_up_conversations(seed, longest)
    rows = [(c, n, r, t, "clash") for c, turns in conversations.items() for n, r, t in turns]
    turns = table(rows, "conv_id long, turn long, role string, text string, piece string")
    found = conversation_repair.digests(conversation_repair.repair(turns)).collect()
    assert len(found) == len(conversations)
    for row in found:
        assert tuple(row)[1:] == expected(conversations[row.conv_id]), conversations[row.conv_id]


def test_an_empty_table_has_no_conversations(table):
    turns = table([], "conv_id string, turn int, role string, text string")
    assert conversation_repair.digests(conversation_repair.repair(turns)).count() == 0
