"""Access to the stored tables of the analytics warehouse.

Every table is one Parquet dataset below a data folder.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import ensure_utc

GAME_TABLES = (
    "game_events",
    "raw_exports",
    "installs",
    "campaign_spend",
    "ad_impressions",
    "store_orders",
    "liveops_calendar",
    "alert_rules",
    "alert_history",
    "mission_sheet",
    "privacy_messages",
    "deletion_ledger",
    "documents",
    "embeddings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Named access to the tables of one data folder: ``Tables(spark, d).installs``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
