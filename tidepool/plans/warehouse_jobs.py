"""Jobs that keep linked tables of the warehouse up to date in one folder over many runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import erasure, fraud, list_history, user_sketches
from tidepool.plans.product_reports import AS_OF
from tidepool.session import job_dir
from tidepool.sources.releases import release_tables, released_tables
from tidepool.sources.sinks import refresh_partitions, stored_table
from tidepool.sources.tables import Tables


def erase_users(spark: SparkSession, data_dir: str, warehouse: str, as_of=AS_OF) -> DataFrame:
    """Erase all users with a deletion request from five tables below ``warehouse`` and account for it, per table.

    The first run takes the tables from ``data_dir``.  What is to go is settled before anything is written, and all tables,
    the ledger with a completed step for each ticket among them, switch to their new state together.  A later run erases
    only what has come since.  Tables are rewritten as a whole, so requests are best collected and carried out together.
    """
    last, source = released_tables(spark, warehouse), Tables(spark, data_dir)
    tables = {name: last.get(name, getattr(source, name)) for name in (*erasure.ROW_KEYS, "deletion_ledger")}
    ledger = tables.pop("deletion_ledger")
    staged = lambda df, name: stored_table(df, os.path.join(warehouse, "_staging", name))
    users = staged(erasure.users_to_erase(ledger), "users")
    orders = staged(erasure.orders_to_erase(tables["game_events"], users), "orders")
    kept, counts = {}, []
    for name, table in tables.items():
        owners, key = orders if name == "store_orders" else users, erasure.ROW_KEYS[name]
        before, rows, lost = erasure.erasure_counts(table, key, owners)
        counts.append((name, before, rows, before - rows, lost))
        if rows or name not in last:
            kept[name] = erasure.without_owners(table, key, owners)
    steps = staged(erasure.warehouse_step_rows(ledger, last.get("erased_tickets"), as_of), "ledger_rows")
    erased = steps.select("ticket_id", F.col("inserted_at").alias("erased_at"))
    kept["deletion_ledger"] = ledger.unionByName(steps)
    kept["erased_tickets"] = last["erased_tickets"].unionByName(erased) if last else erased
    kept["erasure_counts"] = spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_after long, users_erased long")
    return release_tables(spark, kept, warehouse)["erasure_counts"]


def warehouse_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first erasure of a new warehouse: rows before, erased and left, and users who lost rows, per table."""
    return erase_users(spark, data_dir, job_dir(spark, "warehouse"))


def update_block_list(spark: SparkSession, data_dir: str, warehouse: str, as_of=AS_OF, manual: DataFrame | None = None, until=None) -> DataFrame:
    """Detect fraud and replace the stored block list, with the time each user was first listed.

    ``manual`` are users flagged by hand (distinct_id and what is known of them); they stay on the list in all later runs.
    With ``until``, only events before that date count.  Suspects, list and history below ``warehouse`` change together.
    """
    last, t = released_tables(spark, warehouse), Tables(spark, data_dir)
    events = t.game_events if until is None else t.game_events.where(F.col("date") < F.lit(until).cast("date"))
    card = stored_table(fraud.scorecard(fraud.run_detectors(events, t.installs, t.store_orders)), os.path.join(warehouse, "_staging", "suspects"))
    known = ["distinct_id", "platform", "country", "install_date", "manual_flag"]
    flagged = last["block_list"].where("manual_flag = 1").select(*known) if last else None
    if manual is not None:
        manual = manual.select(*known[:-1], F.lit(1).alias("manual_flag"))
        flagged = flagged.unionByName(manual).dropDuplicates(["distinct_id"]) if last else manual
    listed = fraud.block_list(card, t.installs, events)
    listed = listed.withColumn("manual_flag", F.lit(0)) if flagged is None else fraud.merge_manual_flags(listed, flagged)
    listed = stored_table(listed, os.path.join(warehouse, "_staging", "listed"))
    history = list_history.update_history(last.get("block_list_history"), listed.select("distinct_id", (F.col("manual_flag") == 1).alias("manual")), as_of)
    history = stored_table(history, os.path.join(warehouse, "_staging", "history"))
    firsts = history.groupBy("distinct_id").agg(F.min("listed_from").cast("timestamp").alias("first_listed_at"))
    tables = {"suspects": card, "block_list": listed.join(firsts, "distinct_id"), "block_list_history": history}
    return release_tables(spark, tables, warehouse)["block_list"]


def block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspects that pass the platform and date policy, as stored by the first run of a new warehouse."""
    return update_block_list(spark, data_dir, job_dir(spark, "warehouse")).select("distinct_id", "platform", "country", "install_date", "total_fraud_flags")


def block_list_trend(spark: SparkSession, warehouse: str, as_of=AS_OF) -> DataFrame:
    """Users newly listed by hand or by detectors on each of the last 90 days, from the stored history."""
    return list_history.listing_trend(released_tables(spark, warehouse)["block_list_history"], as_of)


def refresh_active_users(spark: SparkSession, events: DataFrame, path: str, until="2026-01-31") -> DataFrame:
    """Store a sketch of the users of each day and platform in ``events`` and report all stored periods from the sketches.

    Only the dates that ``events`` has are replaced, so a daily run passes the days that can still change.
    """
    refresh_partitions(user_sketches.daily_sketches(events, until), path)
    return user_sketches.active_users(spark.read.parquet(path))


def active_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users per platform, estimated from stored daily sketches."""
    return refresh_active_users(spark, Tables(spark, data_dir).game_events, os.path.join(job_dir(spark, "active_users"), "sketches"))
