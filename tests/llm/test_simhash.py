"""SimHash groups against brute force over corpora made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidepool.llm import simhash


def brute_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    """Smallest id that each row reaches; ids may be None."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= radius:
                root[top(i)] = top(j)
    return [min((d for k, (d, _) in enumerate(prints) if d is not None and top(k) == top(i)), default=None) for i in range(len(prints))]


def made_up_corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeÉé") for _ in range(rng.randint(1, 5)))
    long = [[word() for _ in range(400)] for _ in range(8)]
    docs = [" ".join(word() if rng.random() < 0.01 else w for w in rng.choice(long)) for _ in range(120)]
    docs += [" ".join(word() for _ in range(rng.randint(0, 12))) for _ in range(80)]
    odd = [None, "", " \n\t", "One", "one", "two  Words", "a b c d", "x y z " * 30_000, docs[3], docs[3]]
    rows = list(enumerate(docs + odd))
    return rows + [(None, docs[3]), (None, "nothing like it anywhere"), (5, docs[9])]


@pytest.mark.parametrize(("seed", "width", "radius", "part_rows"), [(1, 3, 3, 2048), (2, 3, 9, 16), (3, 5, 1, 2048)])
def test_groups_equal_brute_force(table, monkeypatch, seed, width, radius, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    docs = made_up_corpus(seed)
    found = simhash.near_copies(table([(*d, "clash") for d in docs], "doc_id long, text string, fingerprint string"), width, radius).collect()
    prints = [(d, brute_fingerprint(t, width)) for d, t in docs]
    expected = [(d, f"{p:016x}", c) for (d, p), c in zip(prints, brute_components(prints, radius))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_trees_find_all_near_fingerprints_of_a_bucket():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 4), np.uint64)
    prints = np.unique(np.repeat(centres, 30) ^ np.bitwise_xor.reduce(flips * rng.integers(0, 2, (600, 4), np.uint64), axis=1))
    buckets = np.sort(rng.integers(0, 3, len(prints)))
    trees = simhash.Trees(prints, buckets)
    found = {(int(a), int(b)) for who, node in trees.near(prints, buckets, 3) for a, b in zip(who, node)}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near & (buckets[:, None] == buckets)))))


def test_an_empty_table(table):
    assert simhash.near_copies(table([], "doc_id long, text string")).count() == 0


def test_shingle_hashes_are_those_of_the_sql_function(table):
    text = table([("Été der Baum",)], "text string").select(F.hex(F.xxhash64(F.lit("été der baum")))).first()[0]
    assert simhash.fingerprint("éTé der Baum".encode(), 3) == int(text, 16)
