"""Table sinks: append, snapshot replacement, partition refresh, schema
evolution, keyed merge and report export.

Plain Parquet has no transactions, and Spark must not overwrite a path it is
reading.  Tables that are rebuilt or merged are therefore stored as
*snapshots*: each write lands in a new ``snapshot=<time>-<id>`` folder below
the table path and readers take the newest committed one (the folder with
Spark's ``_SUCCESS`` marker).  Nothing is deleted; a failed write leaves the
previous snapshot live.  Date-partitioned rollups that only grow use Spark's
dynamic partition overwrite for the dates they recompute.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def gathered(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """``df`` with the rows of each partition value in one task, so it gets one file; adaptive execution splits large ones."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Create the table when absent and append rows."""
    w = gathered(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _snapshot_name() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"snapshot={now}-{uuid.uuid4().hex[:8]}"


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Newest committed snapshot folder of a table, or None."""
    names = sorted((n for n in list_dirs(spark, path) if n.startswith("snapshot=")), reverse=True)
    for name in names:
        if path_exists(spark, os.path.join(path, name, "_SUCCESS")):
            return os.path.join(path, name)
    return None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    cur = current_snapshot(spark, path)
    return spark.read.parquet(cur) if cur else None


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Full replacement through a new snapshot (the staging copy); returns its folder.

    The new rows are written completely before they become visible, so a
    failure leaves the previous snapshot in place.
    """
    target = os.path.join(path, _snapshot_name())
    w = gathered(df, partition_by).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def stored_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the table and return it as it was written."""
    target = replace_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def refresh_partitions(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Replace exactly the date partitions present in ``df`` (dynamic partition overwrite)."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    gathered(df, [date_col]).write.mode("overwrite").partitionBy(date_col).parquet(path)


def evolve_schema(df: DataFrame, schema_like: DataFrame) -> DataFrame:
    """Add the missing nullable columns of ``schema_like`` to ``df``; existing data unchanged."""
    out = df
    for field in schema_like.schema.fields:
        if field.name not in df.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


def append_evolving(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append rows that may carry new nullable columns; old files are not rewritten.

    The new files hold the wider schema and Parquet schema merging presents
    the union on read, with NULLs for the old rows.
    """
    rows.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def merge_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], update_cols: Sequence[str], delete_when=None
) -> DataFrame:
    """Keyed merge: update matched keys (only non-NULL supplied fields), insert new keys with all
    the columns their change has, delete keys whose change matches ``delete_when``."""
    supplied = [c for c in changes.columns if c in target.columns and c not in keys]
    deleted = delete_when if delete_when is not None else F.lit(False)
    c = changes.select(*keys, *[F.col(x).alias(f"_c_{x}") for x in supplied], deleted.alias("_del"))
    j = target.withColumn("_old", F.lit(True)).join(c, list(keys), "full")
    out_cols = []
    for col in target.columns:
        if col in update_cols:
            out_cols.append(F.coalesce(F.col(f"_c_{col}"), F.col(col)).alias(col))
        elif col in supplied:
            out_cols.append(F.when(F.col("_old"), F.col(col)).otherwise(F.col(f"_c_{col}")).alias(col))
        else:
            out_cols.append(F.col(col))
    return j.filter(~F.coalesce(F.col("_del"), F.lit(False))).select(*out_cols)


def export_report(df: DataFrame, path: str, fmt: str = "csv", split_by: Sequence[str] | None = None) -> str:
    """Write a report as CSV (with header) or JSON, optionally one folder per value of ``split_by``."""
    target = os.path.join(path, _snapshot_name())
    w = df.write.mode("errorifexists")
    if split_by:
        w = w.partitionBy(*split_by)
    if fmt == "csv":
        w.option("header", "true").csv(target)
    else:
        w.json(target)
    return target
