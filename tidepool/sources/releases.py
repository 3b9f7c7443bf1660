"""Linked tables that change together.

A release is a small table that names the folder of each table.  New folders are written first; storing the next release
then switches all tables at once.  A run that fails before leaves the last release in place, and readers never see one
table new and another old.

A dated table works in the same way: its release names the folder of each date, so a date can be replaced or emptied without
touching the files of the others.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.sources.sinks import read_snapshot, replace_table


def released_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Table names and folders of the newest release; empty before the first."""
    release = read_snapshot(spark, os.path.join(root, "releases"))
    return {r.table_name: r.path for r in release.collect()} if release is not None else {}


def released_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in released_paths(spark, root).items()}


def release_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write ``tables`` and switch to them together; tables of the last release that are not among them stay."""
    paths = {name: replace_table(table, os.path.join(root, name)) for name, table in tables.items()}
    rows = sorted((released_paths(spark, root) | paths).items())
    replace_table(spark.createDataFrame(rows, "table_name string, path string").coalesce(1), os.path.join(root, "releases"))
    return released_tables(spark, root)


def replace_dates(rows: DataFrame, root: str, start=None, end=None) -> dict[str, int]:
    """Replace the dates from ``start`` to ``end`` (both included; all without them) by those of ``rows``.

    The new rows are written before anything is replaced.  Dates in the range that they lack end up empty.  Returns
    ``rows_deleted`` and ``rows_inserted``.
    """
    spark, dates = rows.sparkSession, os.path.join(root, "dates")
    inside = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")) if start else F.col("date").isNotNull()
    folder = replace_table(rows.where(inside), os.path.join(root, "data"), ["date"])
    fresh = spark.read.schema(rows.schema).parquet(folder).groupBy("date").agg(F.count(F.lit(1)).alias("row_count")).withColumn("folder", F.lit(folder))
    last, total = read_snapshot(spark, dates), lambda df: df.agg(F.sum("row_count")).first()[0] or 0
    deleted = total(last.where(inside)) if last is not None else 0
    entries = fresh if last is None else last.where(~inside).unionByName(fresh)
    replace_table(entries.coalesce(1), dates)
    return {"rows_deleted": deleted, "rows_inserted": total(fresh)}


def read_dates(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The dated table as of its newest release."""
    dates: dict[str, list] = {}
    for entry in read_snapshot(spark, os.path.join(root, "dates")).collect():
        dates.setdefault(entry.folder, []).append(entry.date)
    parts = [spark.read.schema(schema).parquet(folder).where(F.col("date").isin(own)) for folder, own in sorted(dates.items())]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)).select(*schema.names)
