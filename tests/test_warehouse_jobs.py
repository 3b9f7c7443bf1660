"""Jobs over a warehouse folder: what a second run finds, and what stays as it was."""

from pyspark.sql import functions as F

from tidepool.operators import erasure, list_history
from tidepool.plans import warehouse_jobs
from tidepool.sources.releases import release_tables, released_tables
from tidepool.sources.sinks import replace_table
from tidepool.sources.tables import Tables


def test_a_second_erasure_erases_nothing(spark, small_dir, tmp_path):
    source = Tables(spark, small_dir)
    first = {r.table_name: r for r in warehouse_jobs.erase_users(spark, small_dir, str(tmp_path), "2026-02-01").collect()}
    assert set(first) == set(erasure.ROW_KEYS) and first["game_events"].rows_erased > 0
    tables = released_tables(spark, str(tmp_path))
    gone = source.deletion_ledger.select("distinct_id").distinct()
    expected = source.game_events.join(gone, "distinct_id", "left_anti").select(*source.game_events.columns)
    assert tables["game_events"].exceptAll(expected).count() == 0 == expected.exceptAll(tables["game_events"]).count()
    tickets = source.deletion_ledger.select("ticket_id").distinct().count()
    new = tables["deletion_ledger"].exceptAll(source.deletion_ledger)
    assert new.count() == tickets == new.where("status_warehouse = 'completed'").select("ticket_id").distinct().count()

    for r in warehouse_jobs.erase_users(spark, small_dir, str(tmp_path), "2026-02-02").collect():
        assert (r.rows_before, r.rows_erased, r.users_erased) == (first[r.table_name].rows_after, 0, 0)
    assert released_tables(spark, str(tmp_path))["deletion_ledger"].count() == source.deletion_ledger.count() + tickets


def test_shared_orders_and_broken_lines(spark):
    # made-up users: a and b have an order in common, c has no request
    ledger = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "distinct_id string")
    events = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", None), ("c", "2"), ("c", "1")], "distinct_id string, google_order_number string")
    users = erasure.users_to_erase(ledger)
    orders = erasure.orders_to_erase(events, users)
    sales = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "order_number string")
    assert erasure.erasure_counts(sales, "order_number", orders) == (4, 2, 2)
    assert sorted(r[0] for r in erasure.without_owners(sales, "order_number", orders).collect()) == ["2", "3"]
    lines = ['{"properties":{"distinct_id":"a"}}', '{"properties":{"distinct_id":"a"}', '{"properties":{"distinct_id":"A"}}', '{"properties":{}}', "a"]
    lines = spark.createDataFrame([(x,) for x in lines], "line string")
    key = erasure.ROW_KEYS["raw_exports"]
    assert erasure.erasure_counts(lines, key, users) == (5, 1, 1) and erasure.without_owners(lines, key, users).count() == 4


def test_tables_switch_together(spark, tmp_path):
    rows = lambda n: spark.range(n).withColumn("x", F.lit("y"))
    release_tables(spark, {"a": rows(1), "b": rows(2)}, str(tmp_path))
    before = released_tables(spark, str(tmp_path))
    release_tables(spark, {"a": rows(3)}, str(tmp_path))
    after = released_tables(spark, str(tmp_path))
    assert [t.count() for t in (before["a"], before["b"], after["a"], after["b"])] == [1, 2, 3, 2]


def test_history_of_a_list(spark):
    # made-up lists: by user, whether they were flagged by hand
    lists = {"2026-01-01": {"a": False, "b": True}, "2026-01-03": {"a": False, "c": False}, "2026-01-04": {"a": True, "b": False, "c": False}, "2026-01-05": {}}
    history = None
    for day, listed in lists.items():
        rows = spark.createDataFrame(list(listed.items()), "distinct_id string, manual boolean")
        for _ in range(2):
            history = list_history.update_history(history, rows, day)
    found = sorted((r.distinct_id, r.manual, str(r.listed_from)[-2:], str(r.listed_until)[-2:]) for r in history.collect())
    assert found == [("a", False, "01", "04"), ("a", True, "04", "05"), ("b", False, "04", "05"), ("b", True, "01", "03"), ("c", False, "03", "05")]
    trend = list_history.listing_trend(history, "2026-01-06", 5).orderBy("date").collect()
    assert [(r.date.day, r.manual, r.automated, r.on_list) for r in trend] == [(2, 0, 0, 2), (3, 0, 1, 2), (4, 0, 0, 3), (5, 0, 0, 0), (6, 0, 0, 0)]


def test_a_later_block_list_keeps_first_listings_and_manual_flags(spark, small_dir, tmp_path):
    users = Tables(spark, small_dir).installs
    by_hand = users.orderBy("distinct_id").limit(2)
    first = warehouse_jobs.update_block_list(spark, small_dir, str(tmp_path), "2026-01-01", by_hand, until="2025-10-01")
    second = warehouse_jobs.update_block_list(spark, small_dir, str(tmp_path), "2026-02-01")
    assert second.where("manual_flag = 1").count() == 2 and second.count() == second.select("distinct_id").distinct().count()
    kept = second.join(first.select("distinct_id"), "distinct_id", "left_semi")
    assert kept.count() > 2 and {str(r[0]) for r in kept.select("first_listed_at").distinct().collect()} == {"2026-01-01 00:00:00"}
    new = second.join(first.select("distinct_id"), "distinct_id", "left_anti")
    assert {str(r[0]) for r in new.select("first_listed_at").distinct().collect()} <= {"2026-02-01 00:00:00"}


def test_periods_from_sketches_are_near_exact_counts(spark, small_dir, tmp_path):
    events, path = Tables(spark, small_dir).game_events, str(tmp_path / "sketches")
    warehouse_jobs.refresh_active_users(spark, events.where("date < '2025-12-01'"), path)
    found = warehouse_jobs.refresh_active_users(spark, events.where("date >= '2025-11-20'"), path)
    assert "game_events" not in found._jdf.queryExecution().toString()
    events.where("date <= '2026-01-31'").createOrReplaceTempView("dated_events")
    exact = spark.sql("""
        WITH e AS (SELECT distinct_id, date, explode(array(if(mp_os IN ('Apple', 'Android'), mp_os, 'other'), 'all')) AS platform FROM dated_events),
        p AS (SELECT *, explode(map('day', date, 'week', date_sub(date, dayofweek(date) - 1), 'month', cast(trunc(date, 'month') AS date))) AS (period, start) FROM e)
        SELECT period, start, platform, count(DISTINCT distinct_id) AS n FROM p GROUP BY ALL""")
    exact, found = ({tuple(r)[:3]: r[3] for r in df.collect()} for df in (exact, found))
    assert exact.keys() == found.keys()
    assert all(abs(found[k] - n) <= (0.05 * n if n >= 100 else 5) for k, n in exact.items())


def test_a_dated_table_has_a_file_a_date(spark, tmp_path):
    rows = spark.range(4000, numPartitions=8).selectExpr("id", "date_add(date'2026-01-01', cast(id % 20 AS int)) AS date")
    replace_table(rows, str(tmp_path), ["date"])
    assert len(list(tmp_path.glob("snapshot=*/date=*/*.parquet"))) == 20
