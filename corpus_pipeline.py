"""Turn raw documents into a training corpus: one stage after the other, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import byte_bpe, decontamination, jaccard_join, language_id, repeated_passages
from tidepool.llm.frames import stored
from tidepool.llm.queries import tokenizer_file
from tidepool.sources.tables import read_table


# Ids that are broadcast, at most.
MOST_BROADCAST = 1_000_000


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Two networks learn from one half of the labelled texts each, and each judges the other half, so that all of them teach
    and all of them, unseen, set the least score.  A document goes if it has no letter, or a score clearly below those of
    the labelled texts whose language was told right.  Without labels to learn from, all documents with a letter stay.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    networks = [language_id.train(docs.where(half == i)) for i in (0, 1)]
    if networks == [None, None]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    first, second = (network or other for network, other in zip(networks, reversed(networks)))
    judged = language_id.predict(docs.where(half == 0), second).unionByName(language_id.predict(docs.where(half == 1), first))
    judged = stored(judged, "judged_languages")
    least = language_id.least_score(judged, max(len(first.languages), len(second.languages)))
    # only one of the networks knows these, and it does not judge the texts that taught them
    rare = sorted({*first.languages} ^ {*second.languages})
    known = (F.col("score") >= least) | F.coalesce(F.col("lang").isin(rare), F.lit(False))
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & known).select(*docs.columns)


def with_own_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the doc_id, or for rows that share one a number above all ids, by text.  Repeated rows go."""
    shared = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "shared_ids")
    keyed = docs.withColumn("_key", F.col("doc_id").cast("long"))
    if not (count := shared.count()):
        return keyed
    shared = F.broadcast(shared) if count <= MOST_BROADCAST else shared
    above = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    apart = docs.join(shared, "doc_id", "left_semi").withColumn("_key", above).dropDuplicates(["_key"])
    return keyed.join(shared, "doc_id", "left_anti").unionByName(apart)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares 80 percent of its shingles of five words; rows without an id stay."""
    keyed = with_own_keys(docs)
    groups = jaccard_join.similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(copies, "_key", "left_anti").select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that an earlier document has; ``n_chars`` follows the text."""
    docs = repeated_passages.without_repeats(docs)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def not_in_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokens = byte_bpe.encode_checked(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return tokens.select("doc_id", "lang", "source", "token_ids", "decodes_to_text")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate documents", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark decontamination", not_in_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
