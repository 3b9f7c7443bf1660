"""Rules for fractions and packed lists, each with valid and invalid values made up for the test."""

import json

import pytest

from tidepool.operators import payloads

FRACTIONS = {
    "0/5": True, "5/5": True, " 3 / 12 ": True, "12345678901234567890/12345678901234567891": True,
    "6/5": False, "0/0": False, "-1/5": False, "1/5/6": False, "5": False, "/5": False, "5/": False, "": False, "a/5": False, "1.0/5": False,
}
SETS = {"0/1": True, "30/30": True, "9/3": True, " 1/2 ": True, "31/30": False, "1/31": False, "1/0": False, "+1/2": False, "1 / 2": False, "": False}
STICKERS = {
    "slot_1: 8, 2, True": True, "slot_12 :18,0,regular,False": True, "slot_1: 8, 2": False, "slot_1: 8, 2, gold, True": False, "slot_1: 0, 2, True": False,
    "slot_1: 8, -1, True": False, "slot_1: 8, 2, true": False, "slot_x: 8, 2, True": False, "slot_1 8, 2, True": False, "slot_1: 8: 2, True": False, "": False,
    "slot_1: 8, 2, regular, True, 5": False,
}
WEIGHTS = {"slot_1_rarity_2: 0": True, "slot_3_missing_probability: 0.25": True, "slot_1_rarity_2: 1e0": True, "slot_1_rarity_2: 1.1": False, "slot_1: 1": False, "slot_1_rarity_2: x": False, "slot_1_rarity_2: ": False, "slot_1_rarity_2: 0, 1": False}
LISTS = {"[]": True, "[1]": False, '{"a": 1}': False, '["slot_1: 8': False, "": False, "null": False, '[["slot_1: 8, 2, True"]]': False, "slot_1: 8, 2, True": False}


def verdicts(spark, column, values):
    rows = spark.createDataFrame([(v, v) for v in values], f"own string, {column} string")
    return {r.own: r for r in payloads.check_payloads(rows, {column: payloads.ALBUM_RULES[column]}).collect()}


@pytest.mark.parametrize(("column", "values"), [("stickers_state", FRACTIONS), ("sets_state", SETS), ("received_stickers", LISTS), ("pack_rarity_weights", LISTS)])
def test_values(spark, column, values):
    assert {v: r.valid for v, r in verdicts(spark, column, values).items()} == values


@pytest.mark.parametrize(("column", "entries"), [("received_stickers", STICKERS), ("pack_rarity_weights", WEIGHTS)])
def test_entries(spark, column, entries):
    single = verdicts(spark, column, [json.dumps([e]) for e in entries])
    assert {json.loads(v)[0]: r.valid for v, r in single.items()} == entries
    (together,) = verdicts(spark, column, [json.dumps(list(entries))]).values()
    assert together.wrong_entries == [e for e, ok in entries.items() if not ok] and together.entries == len(entries)


def test_summary_counts_values_and_entries(spark):
    rows = [("1/2", "[]"), ("3/2", '["slot_1: 8, 2, True", "x"]'), (None, None), ("2/2", "broken")]
    events = spark.createDataFrame(rows, "stickers_state string, received_stickers string")
    rules = {c: payloads.ALBUM_RULES[c] for c in events.columns}
    found = {r.column_name: tuple(r)[1:] for r in payloads.payload_summary(payloads.check_payloads(events, rules)).collect()}
    assert found == {"stickers_state": (3, 2, 1, 0, 0, 2 / 3), "received_stickers": (3, 1, 1, 2, 1, 1 / 3)}
