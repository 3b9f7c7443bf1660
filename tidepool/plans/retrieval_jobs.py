"""Retrieval jobs over the document tables: chunking, embedding, search and catalog documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import retrieval, vector_index
from tidepool.session import job_dir
from tidepool.sources.sinks import stored_table
from tidepool.sources.tables import GAME_TABLES, Tables

CHUNK_ID_BASE = 1_000_000


def text_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping ~1,000-character chunks of every document."""
    return retrieval.chunk_text(Tables(spark, data_dir).documents)


def section_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown sections of every document with title, level and id."""
    return retrieval.chunk_sections(Tables(spark, data_dir).documents)


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank document chunk with its hashing embedding, keyed by (doc_id, chunk_index)."""
    chunks = retrieval.chunk_text(Tables(spark, data_dir).documents)
    return retrieval.embed(chunks, ["doc_id", "chunk_index"])


def chunk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk vectors with a numeric vector id (doc_id x 1e6 + chunk index)."""
    e = embed_texts(spark, data_dir)
    return e.select((F.col("doc_id") * CHUNK_ID_BASE + F.col("chunk_index")).alias("vec_id"), "doc_id", "chunk_index", "text", "embedding")


def rerank_hits(spark: SparkSession, data_dir: str, first: int = 10, top_n: int = 5) -> DataFrame:
    """Benchmark passages as queries against document chunks: top 10 by cosine, reranked by word overlap, best 5 kept."""
    t = Tables(spark, data_dir)
    index = chunk_index(spark, data_dir)
    queries = retrieval.embed(t.benchmark.select(F.col("item_id").cast("long").alias("query_id"), "text"), ["query_id"])
    hits = retrieval.search(index.select("vec_id", "embedding"), queries.select("query_id", "embedding"), k=first, min_score=0.0)
    texts = index.select("vec_id", "doc_id", "chunk_index", "text")
    qtext = queries.select("query_id", F.col("text").alias("query_text"))
    ranked = retrieval.rerank(hits.join(qtext, "query_id"), texts, retrieval.token_overlap, first, top_n)
    return ranked.select("query_id", F.col("new_rank").cast("int").alias("rank"), "doc_id", "chunk_index", "score", "rerank_score")


def observed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the warehouse with their types and what they hold."""
    t = Tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in GAME_TABLES}
    statistics = stored_table(retrieval.column_statistics(tables), job_dir(spark, "column_statistics"))
    return retrieval.schema_rows(spark, tables, {"game_events": ["date"]}).join(statistics, ["column_name", "related_table"], "left")


def catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's column catalog, with what each column holds, rendered as retrieval documents."""
    cat = observed_catalog(spark, data_dir).withColumn("column_description", F.lit(None).cast("string"))
    return retrieval.catalog_documents(cat)


def filtered_vector_search(spark: SparkSession, data_dir: str, k: int = 8, min_score: float = 0.3) -> DataFrame:
    """Each vector's most similar others of the same label, from an index that is stored first."""
    vectors = Tables(spark, data_dir).embeddings
    index = stored_table(vector_index.build_index(vectors), job_dir(spark, "vector_index"))
    hits = vector_index.search_all(index, k, min_score)
    return hits.join(vectors.select("vec_id", "label"), "vec_id").select("query_id", "rank", "vec_id", "score", "label")
