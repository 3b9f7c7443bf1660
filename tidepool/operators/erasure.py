"""Erase users from the tables of the warehouse.

Each table has a key that tells whose a row is.  ``owners`` lists the keys to erase with their users: a row goes when its key is
among them, whichever of the users it belongs to.  Orders carry no user; they are found through the event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.joins import small_or_shuffled
from tidepool.operators.privacy import STATUS_COLUMNS, status_word

# SQL expression of each table's key.  An exported line that is not valid JSON has none and stays.
ROW_KEYS = {
    "game_events": "distinct_id",
    "installs": "distinct_id",
    "ad_impressions": "user_id",
    "raw_exports": "try_variant_get(try_parse_json(line), '$.properties.distinct_id', 'string')",
    "store_orders": "order_number",
}


def users_to_erase(ledger: DataFrame) -> DataFrame:
    """Keys of tables that hold the user's id: every user with a deletion request, whatever its status."""
    users = ledger.select("distinct_id").where("distinct_id IS NOT NULL").distinct()
    return users.select(F.col("distinct_id").alias("key"), F.array("distinct_id").alias("users"))


def orders_to_erase(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Order numbers that the log shows for users to erase."""
    orders = events.where("google_order_number IS NOT NULL").select(F.col("google_order_number").alias("order"), F.col("distinct_id").alias("key"))
    orders = orders.join(small_or_shuffled(owners.select("key")), "key", "left_semi")
    return orders.groupBy(F.col("order").alias("key")).agg(F.collect_set("key").alias("users"))


def without_owners(table: DataFrame, key: str, owners: DataFrame) -> DataFrame:
    """Rows whose key is not to be erased, repeated ones included."""
    kept = table.withColumn("_key", F.expr(key)).join(small_or_shuffled(owners.select(F.col("key").alias("_key"))), "_key", "left_anti")
    return kept.select(*table.columns)


def erasure_counts(table: DataFrame, key: str, owners: DataFrame) -> tuple[int, int, int]:
    """Rows of the table, how many of them are erased, and how many users lose a row.  Reads only the key."""
    hit = table.select(F.expr(key).alias("key")).join(small_or_shuffled(owners.select("key")), "key", "left_semi").groupBy("key").count()
    hit = hit.join(owners, "key").select("count", F.posexplode("users").alias("nth", "user"))
    erased = hit.agg(F.sum(F.when(F.col("nth") == 0, F.col("count"))).alias("rows"), F.countDistinct("user").alias("users")).first()
    return table.count(), erased.rows or 0, erased.users


def warehouse_step_rows(ledger: DataFrame, erased: DataFrame | None, as_of) -> DataFrame:
    """A ledger row for each ticket not yet in ``erased``: its latest row, with the warehouse step completed."""
    fields = [c for c in ledger.columns if c != "ticket_id"]
    latest = ledger.groupBy("ticket_id").agg(F.max_by(F.struct(*fields), F.struct("inserted_at", *fields)).alias("last"))
    if erased is not None:
        latest = latest.join(erased.select("ticket_id"), "ticket_id", "left_anti")
    rows = latest.select("ticket_id", "last.*").withColumn("status_warehouse", F.lit("completed"))
    finished = F.forall(F.array(*[status_word(F.col(c)) for c in STATUS_COLUMNS]), lambda word: word == "completed")
    now = F.lit(as_of).cast("timestamp")
    return rows.withColumns({"is_request_completed": finished, "inserted_at": now, "last_check_time": now}).select(*ledger.columns)
