"""Small helpers that the corpus operations share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the cluster's shared one and read it back.

    What follows then starts from files that every executor can read: a lost executor costs one task, not the job.
    Whole texts are stored in several steps; Zstandard takes a third less room for them than the default codec.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with more columns, given like ``"score double"``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary array end to end, and the offset of each row in them; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes, at least one row each."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def release_memory() -> None:
    """Give back what Arrow keeps for reuse, at the end of a task: its Python worker lives on beside other tasks."""
    pa.default_memory_pool().release_unused()


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, at least one row each."""
    for batch in batches:
        for first, last in row_blocks(flat_bytes(batch.column("text"))[1], size):
            yield batch.slice(first, last - first)


def complete_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys are neighbours."""
    open_parts: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if open_parts and open_parts[0][key][0].as_py() != keys[start]:
                yield pa.concat_tables(open_parts)
                open_parts = []
            open_parts.append(table.slice(start, end - start))
    if open_parts:
        yield pa.concat_tables(open_parts)


def join_uneven(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has each key once, when few keys may hold most of the rows.

    Keys with over a thousandth of all rows, fewer than a thousand, are broadcast; only the others are shuffled.  Both
    sides are read more than once, so they should be stored.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = stored(values.join(counts.where(F.col("_rows") > rows.count() / 1000).select(key), key), "frequent_keys")
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(values, key)
    return rows.join(F.broadcast(frequent), key).unionByName(rest)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
