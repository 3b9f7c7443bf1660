"""Token ids of a corpus as ORC files.

Documents are dealt out by ranges of ``doc_id``, so the files hold them in ascending order.  The ids are one integer list
a document, which ORC stores run-length encoded; row indexes and Bloom filters on ``doc_id`` let a reader skip stripes,
and Spark reads the stripes of a file in parallel.  Each file also keeps how many ids precede a document in it, so global
positions need only one total per file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.chunked_encoding import ChunkEncoder
from tidepool.llm.frames import small_batches

FILE_SCHEMA = "doc_id long, part int, part_start long, token_ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "5000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}
_encoders: dict[str, ChunkEncoder] = {}


def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder a Python worker, kept over its tasks; for tokenizers that drop case and white space."""
    if tokenizer_file not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        _encoders[tokenizer_file] = ChunkEncoder(tokenizer, lambda word: word.strip().lower())
    return _encoders[tokenizer_file]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ORC files below ``path``.

    A null or empty text has the end id alone.  Strings of special tokens in a text are ordinary text.  Rows that repeat
    a ``doc_id`` are all kept, next to each other; null ids come first.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids.astype(np.int32), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            parts = pa.array(np.full(batch.num_rows, part, np.int32))
            starts = pa.array(written + offsets[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), parts, starts, lists], ["doc_id", "part", "part_start", "token_ids"])
            written += int(offsets[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, token_ids and ``start``, the number of ids of all documents before it."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("token_ids")).alias("total"))
    before = totals.alias("a").join(totals.alias("b"), F.col("b.part") < F.col("a.part"), "left")
    before = before.groupBy(F.col("a.part").alias("part")).agg(F.coalesce(F.sum("b.total"), F.lit(0)).alias("before"))
    # one row a file
    rows = rows.join(F.broadcast(before), "part")
    return rows.select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "token_ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            offsets = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            columns = [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(crcs, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
