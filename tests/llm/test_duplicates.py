"""Repeated passages and similar documents against brute force over small corpora made up for the test."""

import hashlib
import os
import random
import re

import pytest

from tidepool.llm import jaccard_join, repeated_passages
from tidepool.llm.frames import stored


def made_up_corpus(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(6)]
    docs = [" ".join(rng.choice(passages) if rng.random() < 0.3 else word() for _ in range(rng.randint(0, 40))) for _ in range(80)]
    near = [re.sub(r"\b\w+$", word(), passages[i % 6] + " x y z") for i in range(40)]
    odd = [docs[5], "ab" * 300, "ab" * 200 + "c", None, "", docs[7][13:], "x" * 99, "x" * 99, "x" * 100, "x" * 101, "é" * 120, " \n", "A b", "a B"]
    return list(enumerate(docs + near + odd))


def without_repeats(docs, length):
    seen, out = set(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = [True] * length
            seen.add(window)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(("seed", "length"), [(1, 100), (2, 100), (3, 60)])
def test_repeated_passages_equal_brute_force(table, seed, length):
    docs = made_up_corpus(seed)
    found = repeated_passages.repeat_digests(table(docs, "doc_id long, text string"), length).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == without_repeats(docs, length)


def test_stored_texts_take_less_room_than_a_plain_copy(table, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(2000)]
    docs = table([(i, " ".join(rng.choices(words, k=200))) for i in range(600)], "doc_id long, text string", 1)
    docs.write.parquet(str(tmp_path / "plain"))
    kept = stored(docs, "texts")
    size = lambda files: sum(os.path.getsize(f.removeprefix("file://")) for f in files)
    assert size(kept.inputFiles()) < 0.8 * size(docs.sparkSession.read.parquet(str(tmp_path / "plain")).inputFiles())
    assert sorted(kept.collect()) == sorted(docs.collect())


def test_texts_stay_valid_and_keep_other_columns(table):
    text = "".join(chr(0xC0 + i * i % 61) for i in range(80))
    rows = [(1, text, "a"), (2, "x" + text[:60], "b"), (3, text, "c"), (None, "short", None), (4, None, "d")]
    found = repeated_passages.without_repeats(table(rows, "doc_id long, text string, spans_of string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == [("1", text), ("2", "x"), ("4", None), ("None", "short")]


def test_rows_that_share_an_id_or_have_none_are_documents_of_their_own(table):
    rng = random.Random(4)
    one, two, three, four = ("".join(rng.choice("abcdefgh ") for _ in range(size)) + "." for size in (300, 150, 400, 200))
    rows = [(7, one), (7, one), (7, two), (None, three), (None, three), (None, four), (None, "short"), (None, "short"), (9, four + two)]
    found = repeated_passages.without_repeats(table(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted([("7", one), ("7", two), ("None", three), ("None", four), ("None", "short"), ("None", "short")])
    digests = repeated_passages.repeat_digests(table(rows, "doc_id long, text string")).collect()
    assert len(digests) == len(rows) and sum(r.n_removed for r in digests) == len(one + three + four + two)


def groups(docs, width, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {d: (len(s), top(d)) for d, s in sets.items()}


@pytest.mark.parametrize(("seed", "percent", "part_rows"), [(1, 85, 2000), (2, 60, 3)])
def test_similar_groups_equal_brute_force(table, monkeypatch, seed, percent, part_rows):
    monkeypatch.setattr(jaccard_join, "PART_ROWS", part_rows)
    docs = made_up_corpus(seed)
    found = jaccard_join.similar_groups(table(docs, "doc_id long, text string"), 4, percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == groups(docs, 4, percent)


def test_empty_tables(table):
    empty = table([], "doc_id long, text string")
    assert jaccard_join.similar_groups(empty).count() == 0
    assert repeated_passages.repeat_digests(empty).count() == 0
