"""Choices between joins that depend on how large a side is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few short columns that are broadcast, at most: some tens of megabytes.
MOST_BROADCAST = 500_000


def small_or_shuffled(df: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``most`` rows, else as it is, for a join by shuffle.

    The rows are counted, so ``df`` should be stored or cheap.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
