"""Encode whole texts by encoding each distinct word-sized chunk once.

A tokenizer that splits a text at white space before it merges gives a chunk the same ids in every text.  So each
Arrow batch is cut into chunks, the distinct ones go through the tokenizer, and the ids of the texts are gathered from
them.  A cut is made only where the tokenizer cuts as well:

* between a letter or digit and ASCII punctuation that a white-space character or the end of the text follows
  (apostrophes excepted, they may start a contraction), and after that punctuation;
* before a space, unless both its neighbours are white space (a run of white space is split by its length).

Texts with such a run, or with the character that marks the cuts, are encoded as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidepool.llm.frames import flat_bytes, row_blocks

# Bytes of text that are cut up and put together at a time.
SLICE = 4 << 20
# Chunks that the tokenizer gets at a time; what it returns takes a kilobyte or more for each.
GROUP = 10_000
CUT = "\x01"
SPACES = r"\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNCUTTABLE = rf"\x01|[{SPACES}] (?:[{SPACES}]|\z)"
WORD_END = r"([\pL\pN])([!-&(-/:-@\[-`{-~]+)(\s|\z)"
# A word of Latin-1 letters, which no normalisation composes or splits.
PLAIN_WORD = re.compile(" ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+")


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable stand-in of each byte: itself where Latin-1 prints it, else the next character from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ChunkEncoder:
    """Byte-level encoder of Arrow string arrays that remembers up to ``max_chunks`` chunks (a bound on memory, not on texts).

    ``spelled`` may give, for a chunk of Latin-1 letters after at most one space, the one piece of text that the tokenizer's
    normalisation and splitting would make of it; the model then gets the bytes of that piece directly.
    """

    def __init__(self, tokenizer, spelled: Callable[[str], str] | None = None, max_chunks: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.spelled, self.bare = tokenizer, spelled, Tokenizer(tokenizer.model)
        self.stand_ins = str.maketrans(dict(enumerate(byte_characters())))
        self.max_chunks = max_chunks
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset of each text in them; a null text has no ids."""
        texts, ids, lengths = pc.fill_null(texts, ""), [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first, last in row_blocks(flat_bytes(texts)[1], SLICE):
            own, offsets = self._encode(texts.slice(first, last - first))
            ids.append(own)
            lengths.append(np.diff(offsets))
        return np.concatenate(ids), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring_regex(texts, WORD_END, rf"\1{CUT}\2{CUT}\3")
        marked = pc.replace_substring(marked, " ", CUT + " ")
        whole = pc.match_substring_regex(texts, UNCUTTABLE)
        if pc.any(whole).as_py():
            marked = pc.if_else(whole, "", marked)
        chunks = pc.split_pattern(marked, CUT)
        coded = chunks.flatten().dictionary_encode()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        starts = self.ends[slots]
        lengths = self.ends[slots + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])].astype(np.uint32)
        offsets = ends[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]
        return self._insert(texts, np.flatnonzero(whole.to_numpy(zero_copy_only=False)), ids, offsets)

    def _slots(self, chunks: list[str]) -> np.ndarray:
        if len(self.slots) + len(chunks) > self.max_chunks:
            self.forget()
        new = [c for c in chunks if c not in self.slots]
        if new:
            ids, lengths = [self.ids], []
            for at in range(0, len(new), GROUP):
                coded = self._ids(new[at : at + GROUP])
                lengths += map(len, coded)
                ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate(ids)
        return np.fromiter(map(self.slots.__getitem__, chunks), np.int64, len(chunks))

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        letters = [bool(self.spelled and PLAIN_WORD.fullmatch(c)) for c in chunks]
        pieces = [self.spelled(c).encode().decode("latin-1").translate(self.stand_ins) for c, plain in zip(chunks, letters) if plain]
        simple = iter(self.bare.encode_batch_fast(pieces, add_special_tokens=False))
        other = iter(self.tokenizer.encode_batch_fast([c for c, plain in zip(chunks, letters) if not plain], add_special_tokens=False))
        return [next(simple if plain else other).ids for plain in letters]

    def _insert(self, texts, rows, ids, offsets):
        """Encode the texts that cannot be cut and put their ids in place."""
        if not len(rows):
            return ids, offsets
        coded = self.tokenizer.encode_batch_fast(texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)
        coded = [np.array(e.ids, np.uint32) for e in coded]
        parts, at = [], 0
        for row, own in zip(rows, coded):
            parts += [ids[at : offsets[row]], own]
            at = offsets[row]
        lengths = np.diff(offsets)
        lengths[rows] = [len(c) for c in coded]
        return np.concatenate([*parts, ids[at:]]), np.concatenate(([0], np.cumsum(lengths)))
