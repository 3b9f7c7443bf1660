"""Byte-level BPE from a file of ranks: encode, decode and character offsets.

The tokenizers library works on characters, so each byte has a printable stand-in.  Its merges are derived from the
ranks: every way to put a token together from two others, in the order of ranks.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.chunked_encoding import ChunkEncoder, byte_characters
from tidepool.llm.frames import release_memory, small_batches, with_columns

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


# Chunks of text whose ids a worker keeps during a task: some tens of megabytes.
REMEMBERED_CHUNKS = 200_000


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        pairs = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(name[a], name[b]) for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(pattern), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class ByteBPE:
    """Encoder and decoder for the rank file at ``path``."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(path)
        self.encoder = ChunkEncoder(build_tokenizer(ranks, pattern), str, max_chunks=REMEMBERED_CHUNKS)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self.table = pa.array(table, pa.binary())
        self.decimals = pa.array([f"{i}," for i in range(len(table))], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset of each text in them."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
        """The bytes of each text.  Decode them as UTF-8 only when a text is complete: a token may end in a character."""
        return _rows(self.table, ids, offsets)

    def character_offsets(self, ids: np.ndarray) -> np.ndarray:
        """(first, end) character of each id of one text; ids that share a split character all cover it."""
        data = np.frombuffer(b"".join(self.decode(ids, np.array([0, len(ids)]))), np.uint8)
        ends = np.cumsum([len(self.table[int(i)].as_py()) for i in ids]).astype(np.int64)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        character = np.cumsum((data & 0xC0) != 0x80)
        return np.stack([character[starts] - 1, character[ends - 1]], 1) if len(ends) else np.zeros((0, 2), np.int64)


def _rows(table: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
    taken = table.take(pa.array(ids))
    if not len(ids):
        return [memoryview(b"")] * (len(offsets) - 1)
    at = np.frombuffer(taken.buffers()[1], np.int32)[offsets].tolist()
    data = memoryview(taken.buffers()[2] or b"")
    return [data[a:b] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBPE:
    """One encoder a Python worker, kept over its tasks; each task lets go of the chunks that it remembered."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBPE(path)


def _encode(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, offsets = byte_bpe(ranks_file).encode(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "token_ids"])
    byte_bpe(ranks_file).encoder.forget()
    release_memory()


def _decode(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = byte_bpe(ranks_file).decode(*_ids(batch.column("token_ids")))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.binary())], [*batch.schema.names, "decoded"])


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, by the ranks in ``ranks_file``.

    A null or empty text has no ids.  Other columns stay; one named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    return docs.mapInArrow(lambda batches: _encode(batches, ranks_file), with_columns(docs, "token_ids array<int>"))


def decode_documents(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of its ``token_ids``; null ids give no bytes."""
    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(lambda batches: _decode(batches, ranks_file), with_columns(tokens, "decoded binary"))


def encode_checked(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decodes_to_text``, whether these give the bytes of the text again (none for a null)."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encode(batches, ranks_file):
            decoded = byte_bpe(ranks_file).decode(*_ids(batch.column("token_ids")))
            texts = batch.column("text").cast(pa.binary())
            same = [(text.as_py() or b"") == bytes(own) for text, own in zip(texts, decoded)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(same, pa.bool_())], [*batch.schema.names, "decodes_to_text"])

    docs = docs.drop("token_ids", "decodes_to_text")
    return docs.mapInArrow(check, with_columns(docs, "token_ids array<int>, decodes_to_text boolean"))


def _ids(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode each text: doc_id, n_tokens, SHA-256 of the decimal ids joined by commas and of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_file)
        for batch in small_batches(batches):
            ids, offsets = bpe.encode(batch.column("text"))
            numbers = [hashlib.sha256(r[:-1]).hexdigest() for r in _rows(bpe.decimals, ids, offsets)]
            decoded = [hashlib.sha256(r).hexdigest() for r in bpe.decode(ids, offsets)]
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.encoder.forget()
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
