"""Revenue in one currency and from two sides: exchange rates by day, store sales in dollars, ad revenue of client and network,
and what configuration segments earn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import AD_REVENUE, CONFIG_LOADED, PURCHASE, clean_events, distinct_rows, event_time, not_test_price, strip_all
from tidepool.operators.relational import asof_segment
from tidepool.sources.reports import ingest_ad_revenue


def daily_rates(events: DataFrame) -> DataFrame:
    """Dollars for one unit of each currency and day, from the purchases that the client priced in both.

    All purchases of a day count by their amount.  Test purchases and those without both prices are left out.
    """
    cols = ["date", "currency", "price_usd", "price_original"]
    bought = events.filter((F.col("mp_event_name") == PURCHASE) & F.col("currency").isNotNull() & not_test_price())
    bought = clean_events(bought, cols).where("price_usd > 0 AND price_original > 0")
    return bought.groupBy("currency", "date").agg((F.sum("price_usd") / F.sum("price_original")).alias("rate"))


def fill_rates(rates: DataFrame, needed: DataFrame) -> DataFrame:
    """A rate for each (currency, date) of ``needed``: the latest one up to that day, else the first after it.

    Currencies that no purchase has had keep NULL.  A currency has a row for each day at most, so its history is short.
    """
    both = needed.select("currency", "date").distinct().withColumn("rate", F.lit(None).cast("double")).withColumn("wanted", F.lit(True))
    both = both.unionByName(rates.withColumn("wanted", F.lit(False))).groupBy("currency", "date").agg(F.max("rate").alias("rate"), F.max("wanted").alias("wanted"))
    days = Window.partitionBy("currency").orderBy("date")
    known = F.last("rate", ignorenulls=True).over(days)
    later = F.first("rate", ignorenulls=True).over(days.rowsBetween(0, Window.unboundedFollowing))
    filled = both.withColumn("filled", F.when(F.col("currency") == "USD", 1.0).otherwise(F.coalesce(known, later)))
    return filled.where("wanted").select("currency", "date", F.col("filled").alias("rate"))


def store_revenue(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per day and currency of sale: charges and refunds in dollars, and the client's dollar prices of the same orders.

    Repeated rows of the store's report count once.  ``matched_usd`` holds the charges that the client reported too, so
    ``difference_usd`` compares like with like.  Sales in an unknown currency count as ``unconverted`` and in no sum.
    """
    sales = distinct_rows(orders, ["order_number", "order_charged_date", "currency_of_sale", "charged_amount", "financial_status"])
    sales = sales.select("order_number", F.col("order_charged_date").alias("date"), F.col("currency_of_sale").alias("currency"), "charged_amount", "financial_status")
    sales = sales.where("financial_status IN ('Charged', 'Refund', 'Chargeback')")
    rates = fill_rates(daily_rates(events), sales.where("currency IS NOT NULL")).withColumnsRenamed({"currency": "of", "date": "on"})
    sales = sales.join(rates, (F.col("currency") == F.col("of")) & (F.col("date") == F.col("on")), "left").drop("of", "on")
    prices = events.filter((F.col("mp_event_name") == PURCHASE) & F.col("google_order_number").isNotNull())
    prices = prices.groupBy(F.col("google_order_number").alias("order_number")).agg(F.max("price_usd").alias("client_price"))
    sales = sales.join(prices, "order_number", "left").withColumn("usd", F.col("charged_amount") * F.col("rate"))
    charged, matched = F.col("financial_status") == "Charged", F.col("client_price").isNotNull() & F.col("usd").isNotNull()
    total = lambda condition, amount: F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0.0))
    return sales.groupBy("date", "currency").agg(
        F.count_if(charged).alias("charges"),
        F.count_if(~charged).alias("refunds"),
        F.count_if(F.col("usd").isNull()).alias("unconverted"),
        total(charged, "usd").alias("charged_usd"),
        total(~charged, "usd").alias("refunded_usd"),
        F.count_if(charged & matched).alias("matched"),
        total(charged & matched, "usd").alias("matched_usd"),
        total(charged & matched, "client_price").alias("client_usd"),
        (total(charged & matched, "usd") - total(charged & matched, "client_price")).alias("difference_usd"),
    )


def reconcile_ad_revenue(events: DataFrame, impressions: DataFrame, ad_format: str = "REWARD") -> DataFrame:
    """Per day: events, impressions and revenue of rewarded video as client and network report them, and whose users they are.

    Impressions that restated reports repeat count once.  Both sides are summed per user and day first, so a user with very
    many events is a single row when the sides meet.
    """
    client = clean_events(events.filter(F.col("mp_event_name") == AD_REVENUE), ["date", "distinct_id", "revenue"])
    shown = impressions.filter(F.col("ad_format") == ad_format)
    shown = distinct_rows(shown.drop("report_file"), identity=("date_text", "user_id"))
    network = ingest_ad_revenue(shown).select("date", F.when(strip_all(F.col("user_id")) != "", F.col("user_id")).alias("user"), "revenue")

    def per_user(rows: DataFrame, user: str, side: str) -> DataFrame:
        other = "network" if side == "client" else "client"
        sums = rows.groupBy("date", F.col(user).alias("user")).agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias(f"{side}_revenue"))
        return sums.withColumns({f"{other}_rows": F.lit(0).cast("long"), f"{other}_revenue": F.lit(0.0)})

    both = per_user(client, "distinct_id", "client").unionByName(per_user(network, "user", "network"))
    names = ["client_rows", "client_revenue", "network_rows", "network_revenue"]
    both = both.groupBy("date", "user").agg(*[F.sum(c).alias(c) for c in names])
    on_client, on_network, known = F.col("client_rows") > 0, F.col("network_rows") > 0, F.col("user").isNotNull()
    days = both.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in names],
        F.count_if(known & on_client & on_network).alias("matched_users"),
        F.count_if(known & on_client & ~on_network).alias("client_only_users"),
        F.count_if(known & ~on_client & on_network).alias("network_only_users"),
    )
    return days.select(
        "date", F.col("client_rows").alias("client_events"), "client_revenue", F.col("network_rows").alias("network_impressions"), "network_revenue",
        (F.col("client_revenue") - F.col("network_revenue")).alias("revenue_gap"), "matched_users", "client_only_users", "network_only_users",
    )


def segment_loads(events: DataFrame) -> DataFrame:
    """Each configuration load of a user with its distinct (config_type, config_segment) ``pairs``; loads at one time are one.

    Text that is no JSON array is no load.  Elements without both names as JSON strings are passed over.
    """
    loads = events.where((F.col("mp_event_name") == CONFIG_LOADED) & F.col("distinct_id").isNotNull())
    loads = loads.withColumn("_json", F.try_parse_json("active_segments")).where(F.schema_of_variant("_json").startswith("ARRAY"))
    is_text = lambda e, k: F.coalesce(F.schema_of_variant(F.try_variant_get(e, f"$.{k}", "variant")) == "STRING", F.lit(False))
    named = F.filter(F.try_variant_get("_json", "$", "array<variant>"), lambda e: is_text(e, "config_type") & is_text(e, "config_segment"))
    pair = lambda e: F.struct(*[F.try_variant_get(e, f"$.{k}", "string").alias(k) for k in ("config_type", "config_segment")])
    loads = loads.select("distinct_id", F.col("res_timestamp").alias("ts"), F.transform(named, pair).alias("pairs"))
    return loads.groupBy("distinct_id", "ts").agg(F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))


def segment_revenue(events: DataFrame) -> DataFrame:
    """Users, payers and revenue of each configuration segment while it was loaded in the users' clients.

    A purchase or an ad view counts for all segments of the user's latest load before it.
    """
    loads = segment_loads(events)
    day = event_time("ts").cast("date").alias("date")
    paid = (F.col("mp_event_name") == PURCHASE) & not_test_price()
    earned = events.where((paid | (F.col("mp_event_name") == AD_REVENUE)) & F.col("distinct_id").isNotNull() & F.col("res_timestamp").isNotNull())
    earned = clean_events(earned, ["distinct_id", "res_timestamp", "mp_event_name", "price_usd", "revenue"])
    bought = F.col("mp_event_name") == PURCHASE
    value = F.coalesce(F.when(bought, F.col("price_usd")).otherwise(F.col("revenue")), F.lit(0.0))
    earned = earned.select("distinct_id", F.col("res_timestamp").alias("ts"), bought.alias("l_paid"), value.alias("l_value")).select("*", day)
    placed = asof_segment(earned, loads.where("ts IS NOT NULL").select("distinct_id", "ts", day, F.col("pairs").alias("r_pairs")), lookback_days=None)
    listed = loads.select("distinct_id", F.explode("pairs").alias("pair"), F.lit(False).alias("paid"), F.lit(0.0).alias("value"))
    used = placed.select("distinct_id", F.explode("r_pairs").alias("pair"), F.col("l_paid").alias("paid"), F.col("l_value").alias("value"))
    users = listed.unionByName(used).groupBy("pair", "distinct_id").agg(F.max("paid").alias("paid"), F.sum("value").alias("value"))
    return users.groupBy("pair.config_type", "pair.config_segment").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("paid").alias("payers"), F.sum("value").alias("revenue")
    )
