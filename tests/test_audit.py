"""Configuration audits on made-up rows: one match and one mismatch for each check."""

from tidepool.operators import audit


def test_reward_pool_checks(spark):
    pool = "config_row long, live_ops_id long, goal_item_id long, " + ", ".join(f"reward_{k}_id long, reward_{k}_count long" for k in range(1, 6))
    none = [None] * 6
    sheet = spark.createDataFrame([(1, 7, 50, 9, 9, 9, 9, *none), (2, 7, 50, 1, 10, 2, 20, *none)], pool)
    received = [("match", 7, 50, 2, 1, None, 20), ("task", 7, 51, 1, None, None, 10), ("item", 7, 50, 9, None, None, 10),
                ("count", 7, 50, 1, None, None, 9), ("unknown", 8, 50, 1, None, None, 10)]
    observed = spark.createDataFrame(
        received, "distinct_id string, liveops_id long, task_id long, item_id_1 long, item_id_2 long, item_id_3 long, item_quantity_1 long")
    found = {r.distinct_id: r.differences for r in audit.audit_reward_pool(observed, audit.intended_pools(sheet)).collect()}
    assert found == {"match": "", "task": "task_id", "item": "items", "count": "item_quantity_1", "unknown": "missing_expected"}


def test_race_checks_against_the_later_sheet_row(spark):
    sheet = spark.createDataFrame(
        [(1, 3, 1, 100, 5, 1, None, None, " Gold"), (2, 3, 1, 200, 5, 2, 0, 0, "gold")],
        "config_row long, race_live_ops_id long, place long, target_points long, reward_1_id long, reward_1_count long,"
        " reward_2_id long, reward_2_count long, segment_id string")
    observed = spark.createDataFrame(
        [("match", 3, "GOLD", 200, 1, 5, 2, None, None), ("points", 3, "gold", 100, 1, 5, 2, None, None), ("count", 3, "gold", 200, 1, 5, 1, None, None)],
        "distinct_id string, race_live_ops_id long, config_segment string, target_points long, place long, item_id_1 long,"
        " item_quantity_1 long, item_id_2 long, item_quantity_2 long")
    found = {r.distinct_id: r.differences for r in audit.audit_race_rewards(observed, audit.intended_race(sheet)).collect()}
    assert found == {"match": "", "points": "target_points", "count": "item_quantity_1"}


def test_most_serious_verdict_of_each_user(spark):
    report = spark.createDataFrame(
        [("a", 1, None), ("a", 2, "field_difference"), ("a", 3, "segment_mismatch"), ("b", 1, None), ("b", 2, None)],
        "distinct_id string, live_ops_id long, difference_type string")
    assert sorted(map(tuple, audit.user_verdicts(report).collect())) == [("a", 3, "segment_mismatch"), ("b", 1, None)]
