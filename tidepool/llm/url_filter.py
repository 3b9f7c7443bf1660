"""URL filtering by written rules, then by the reputation of the host.

A host's share of bad pages is estimated from labelled pages.  Few labels say little, so each estimate is shrunk to that
of the level above: host, registered domain, public suffix, all pages.  How strongly is itself estimated from how much
the groups of a level differ (a beta-binomial model fitted by moments).  A host is blocked only where even the lower
bound of its posterior share is too high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second labels that, before a country code, belong to the public suffix (example.co.uk is a registered domain).
SUFFIX_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


class Rule(NamedTuple):
    """``verdict`` for all urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """``value`` (a field of Rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last label before the public suffix, with it; the host itself if it has no more."""
    found = F.regexp_extract(host, rf"(?:^|\.)([^.]+\.(?:(?:{'|'.join(SUFFIX_LABELS)})\.[a-z]{{2}}|[^.]+))$", 1)
    return F.when(found == "", host).otherwise(found)


def _prior(groups: DataFrame) -> DataFrame:
    """One row: the mean bad share and the prior's weight in pages, from groups with ``n`` labelled and ``bad`` pages."""
    share = F.try_divide(F.col("bad"), F.col("n"))
    sums = groups.where("n > 0").agg(
        F.count(F.lit(1)).alias("g"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("total"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("all_bad"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
        F.sum(F.col("bad") * share).alias("weighted"),
    )
    mean = (F.col("all_bad") + 0.5) / (F.col("total") + 1)
    raw = F.try_divide(F.col("all_bad"), F.col("total"))
    between = F.try_divide(F.col("weighted") - F.col("total") * raw * raw, F.col("g") - 1)
    within = F.try_divide(F.col("all_bad") - F.col("weighted"), F.col("total") - F.col("g"))
    size = F.try_divide(F.col("total") - F.try_divide(F.col("squares"), F.col("total")), F.col("g") - 1)
    correlation = F.try_divide(between - within, between + (size - 1) * within)
    # groups that do not differ give a heavy prior, a single group a light one
    weight = F.when(correlation <= 0.0001, 9999.0).otherwise(F.coalesce(1 / correlation - 1, F.lit(1.0)))
    return sums.select(mean.alias("mean"), F.greatest(weight, F.lit(1.0)).alias("weight"))


def host_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Posterior bad share of each host of ``pages`` (page_id, host).

    ``outcomes`` (page_id, bad) labels some pages; a page with several labels is bad if one says so.  Hosts without
    labels get what their domain or suffix suggests.  Returns host, n, bad, ``bad_share`` and its bounds ``low`` and
    ``high``, so many standard deviations off.
    """
    labels = outcomes.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    hosts = pages.select("page_id", "host").join(labels, "page_id", "left").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", ""))
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = _prior(hosts.groupBy("suffix").agg(*sums)).select(F.col("mean").alias("prior"), "weight")
    estimates = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + [parent] * (parent is not None)
        groups = hosts if level == "host" else hosts.groupBy(*keys).agg(*sums)
        if estimates is None:
            groups = groups.crossJoin(F.broadcast(above))  # one row
        else:
            groups = groups.join(estimates, parent).crossJoin(F.broadcast(_prior(groups).select("weight")))
        a, total = F.col("bad") + F.col("weight") * F.col("prior"), F.col("n") + F.col("weight")
        estimates = groups.select(level, (a / total).alias("prior"), *([F.col("n"), F.col("bad"), total.alias("total")] if level == "host" else []))
    share = F.col("prior")
    spread = deviations * F.sqrt(share * (1 - share) / (F.col("total") + 1))
    return estimates.select("host", "n", "bad", share.alias("bad_share"), F.greatest(share - spread, F.lit(0.0)).alias("low"), F.least(share + spread, F.lit(1.0)).alias("high"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], most_bad: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict (``allow`` or ``block``) and the host's bad share.

    The longest rule that fits decides; without one, a host is blocked if at least ``most_bad`` of its pages are bad by
    the lower bound.  Null urls and urls without ``://`` count as pages of one nameless host.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = pages.join(host_reputation(pages, outcomes).select("host", "bad_share", "low"), "host", "left")
    host, path = F.col("host"), F.col("path")
    learned = F.when(F.col("low") >= most_bad, F.lit("block")).otherwise(F.lit("allow"))
    verdict = F.coalesce(matching_rule(host, path, rules, "verdict"), learned)
    return judged.select("page_id", "host", "path", matching_rule(host, path, rules, "name").alias("rule"), verdict.alias("verdict"), "bad_share")
