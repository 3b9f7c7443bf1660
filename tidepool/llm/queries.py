"""The corpus operations over a folder of stored tables, with the parameters they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import byte_bpe, decontamination, jaccard_join, language_id, license_scan, nearest_neighbours, repeated_passages, sharding, simhash, token_files, url_filter
from tidepool.llm.url_filter import Rule
from tidepool.session import job_dir
from tidepool.sources.tables import read_table

END_OF_DOCUMENT = 2
SHARDS = 8
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe what a reader of the files gets."""
    path = job_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 100 bytes that the corpus had before are removed."""
    return repeated_passages.repeat_digests(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, up to small edits."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their shingles of four words."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents and what they decode to, as digests."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(sized, "doc_id", SHARDS)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rules and the reputation of its host.

    A page's outcome is the label of the document made from it, which has the page's id: bad if toxic or of low quality.
    """
    labels = read_table(spark, data_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), outcomes, URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over shingles of three words differ in at most three bits."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"), width=3, radius=3)
