"""Validation of values that sticker-album events pack into text: fractions and lists of entries.

A fraction is ``collected/total``.  A packed list is a JSON array of texts like ``slot_1: 18, 2, regular, True``: a name, a
colon and values between commas.  Everything is parsed with column expressions, so one scan checks all columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import ratio, strip_all


def whole_number(c: Column) -> Column:
    """The text as a whole number, or NULL; white space around it and a sign are fine."""
    text = strip_all(c)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("decimal(38,0)"))


def is_fraction(c: Column) -> Column:
    """Two whole numbers and a slash, where the first is not negative and not above the second, which is not zero."""
    parts = F.split(c, "/", -1)
    part, total = (whole_number(F.get(parts, F.lit(i))) for i in (0, 1))
    return F.coalesce((F.size(parts) == 2) & (part >= 0) & (part <= total) & (total > 0), F.lit(False))


def fraction_within(part: tuple[int, int], total: tuple[int, int]) -> Callable[[Column], Column]:
    """A rule for two numbers without signs and a slash, each within a range; the first may be above the second."""

    def check(c: Column) -> Column:
        text = strip_all(c)
        numbers = [F.regexp_extract(text, r"\A([0-9]+)/([0-9]+)\z", i).try_cast("decimal(38,0)") for i in (1, 2)]
        return F.coalesce(numbers[0].between(*part) & numbers[1].between(*total), F.lit(False))

    return check


def packed_texts(c: Column) -> Column:
    """The entries of a packed list; NULL if the text is not a JSON array of texts."""
    value = F.try_parse_json(c)
    entries = F.try_variant_get(value, "$", "array<variant>")
    texts = F.forall(entries, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    return F.when(F.schema_of_variant(value).startswith("ARRAY") & texts, F.transform(entries, lambda e: F.try_variant_get(e, "$", "string")))


def entry_parts(entry: Column) -> tuple[Column, Column, Column]:
    """Whether an entry has one colon, its name, and its values; white space around each is dropped."""
    halves = F.split(entry, ":", -1)
    values = F.transform(F.split(F.get(halves, F.lit(1)), ",", -1), strip_all)
    return F.size(halves) == 2, strip_all(F.get(halves, F.lit(0))), values


def is_received_sticker(entry: Column) -> Column:
    """``slot_<n>: <sticker id>, <count>, [regular,] True or False``."""
    formed, name, values = entry_parts(entry)
    kind = F.when(F.size(values) == 4, F.get(values, F.lit(2)) == "regular").otherwise(F.size(values) == 3)
    numbers = (whole_number(F.get(values, F.lit(0))) > 0) & (whole_number(F.get(values, F.lit(1))) >= 0)
    return formed & name.rlike(r"\Aslot_[0-9]+\z") & kind & numbers & F.element_at(values, -1).isin("True", "False")


def is_pack_weight(entry: Column) -> Column:
    """``slot_<n>_rarity_<m>`` or ``slot_<n>_missing_probability`` with a number from 0 to 1."""
    formed, name, values = entry_parts(entry)
    named = name.startswith("slot_") & (name.contains("_rarity_") | name.contains("_missing_probability"))
    return formed & named & (F.size(values) == 1) & F.get(values, F.lit(0)).try_cast("double").between(0, 1)


@dataclass(frozen=True)
class PayloadRule:
    """How to check a column: as a whole, or as a packed list by each of its entries."""

    value: Callable[[Column], Column] | None = None
    entry: Callable[[Column], Column] | None = None


ALBUM_RULES = {
    "stickers_state": PayloadRule(value=is_fraction),
    "sets_state": PayloadRule(value=fraction_within((0, 30), (1, 30))),
    "received_stickers": PayloadRule(entry=is_received_sticker),
    "pack_rarity_weights": PayloadRule(entry=is_pack_weight),
}


def check_payloads(events: DataFrame, rules: Mapping[str, PayloadRule] = ALBUM_RULES) -> DataFrame:
    """One row for each event and column with a value: column_name, value, valid, ``entries`` and ``wrong_entries``.

    ``entries`` counts those of a packed list and is NULL for other values and for text that is no such list.  An empty list
    is valid.  The other columns of ``events`` stay.
    """
    checks = []
    for name, rule in rules.items():
        value = F.col(name)
        if rule.entry is None:
            valid, entries, wrong = rule.value(value), F.lit(None).cast("int"), F.array().cast("array<string>")
        else:
            texts, right = packed_texts(value), rule.entry
            wrong = F.coalesce(F.filter(texts, lambda e: ~F.coalesce(right(e), F.lit(False))), F.array().cast("array<string>"))
            valid, entries = texts.isNotNull() & (F.size(wrong) == 0), F.when(texts.isNotNull(), F.size(texts))
        checks.append(F.struct(F.lit(name).alias("column_name"), value.alias("value"), valid.alias("valid"), entries.alias("entries"), wrong.alias("wrong_entries")))
    others = [c for c in events.columns if c not in rules]
    return events.select(*others, F.explode(F.array(*checks)).alias("check")).select(*others, "check.*")


def payload_summary(checked: DataFrame) -> DataFrame:
    """Per column: values tested and valid, NULLs, the valid share, and entries of packed lists tested and wrong."""
    tested = F.col("value").isNotNull()
    counts = checked.groupBy("column_name").agg(
        F.count_if(tested).alias("tested"),
        F.count_if(tested & F.col("valid")).alias("valid"),
        F.count_if(~tested).alias("nulls"),
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        F.sum(F.size("wrong_entries")).alias("wrong_entries"),
    )
    return counts.withColumn("valid_ratio", ratio(F.col("valid"), F.col("tested")))
