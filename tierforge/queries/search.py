"""Search queries over the manuals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.queries.inputs import midnight, read, terms_sql
from tierforge.search.bm25 import search_chunks
from tierforge.search.chunks import CHUNK_KEY, chunk
from tierforge.search.context import write_contexts
from tierforge.search.term_index import refresh_term_index, term_statistics
from tierforge.search.vector_index import build_index, search_index
from tierforge.search.vectors import find_nearest_documents
from tierforge.sources.scratch import scratch_layer
from tierforge.sources.table import Keys


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the manuals into 100-word chunks with a 20-word overlap and write the chunk table."""
    table = scratch_layer(spark, "search").table("chunks")
    table.replace(chunk(read(spark, data_dir, "manuals")), Keys(tuple(CHUNK_KEY)))
    return table.read()


CHUNK_DOCUMENTS_SQL = r"""
    SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, relative_path, category,
           array_to_string(words[80 * i + 1:80 * i + 100], ' ') AS chunk,
           CAST(least(len(words) - 80 * i, 100) AS INTEGER) AS word_count
    FROM (SELECT *, unnest(range(len(words) // 80 + 1)) AS i
          FROM (SELECT *, regexp_extract_all(body, '[^ \t\n\r\f\v]+') AS words FROM manuals))
    WHERE len(words) > if(i = 0, 0, 80 * i + 20)"""


def search_text_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chunks by BM25 for each saved search, filtered by its category if set."""
    manuals = read(spark, data_dir, "manuals")
    hits = search_chunks(
        chunk(manuals), read(spark, data_dir, "search_requests"), "search_id"
    )
    return hits.join(manuals, "doc_id").select(
        "search_id", "hit_rank", *CHUNK_KEY, "relative_path", "score"
    )


SEARCH_TEXT_TOPK_SQL = f"""
    WITH chunks AS (
        SELECT *, len(terms) AS length, count(*) OVER () AS total, avg(len(terms)) OVER () AS mean_length
        FROM (SELECT *, {terms_sql("chunk")} AS terms FROM ({CHUNK_DOCUMENTS_SQL}))),
    counted AS (
        SELECT *, count(*) AS tf
        FROM (SELECT * EXCLUDE (chunk, terms), unnest(terms) AS term FROM chunks) GROUP BY ALL),
    postings AS (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM counted),
    asked AS (
        SELECT DISTINCT search_id, category AS scope, unnest({terms_sql("query_text")}) AS term FROM search_requests),
    scored AS (
        SELECT search_id, doc_id, chunk_index, relative_path,
               sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)))
                   AS score
        FROM asked JOIN postings USING (term) WHERE scope IS NULL OR scope = category GROUP BY ALL)
    SELECT search_id,
           CAST(rank() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id, chunk_index) AS INTEGER)
               AS hit_rank,
           doc_id, chunk_index, relative_path, score
    FROM scored QUALIFY hit_rank <= 3"""


def search_vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest manuals by embedding for each saved search, filtered by its category if set."""
    return find_nearest_documents(
        read(spark, data_dir, "manuals"), read(spark, data_dir, "search_requests")
    )


_VALID_EMBEDDING_SQL = """
    len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32 AND list_unique(embedding || [0]) > 1"""

SEARCH_VECTOR_TOPK_SQL = f"""
    SELECT search_id,
           CAST(rank() OVER (PARTITION BY search_id ORDER BY round(similarity, 6) DESC, doc_id) AS INTEGER) AS hit_rank,
           doc_id, relative_path, similarity
    FROM (SELECT search_id, doc_id, relative_path,
                 list_cosine_similarity(CAST(s.embedding AS DOUBLE[]), CAST(m.embedding AS DOUBLE[])) AS similarity
          FROM (FROM search_requests WHERE {_VALID_EMBEDDING_SQL}) s
          JOIN (FROM manuals WHERE {_VALID_EMBEDDING_SQL}) m ON s.category IS NULL OR s.category = m.category)
    QUALIFY hit_rank <= 3"""


def search_vector_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index of the manuals and run the saved searches against it."""
    index = scratch_layer(spark, "vector-index")
    build_index(read(spark, data_dir, "manuals"), index)
    return search_index(index, read(spark, data_dir, "search_requests"))


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the manuals uploaded before November 2024, refresh with the rest, and return per-term statistics."""
    manuals = read(spark, data_dir, "manuals")
    index = scratch_layer(spark, "search").table("term_index")
    before_cutoff = F.col("uploaded_at") < midnight("2024-11-01")
    for batch_filter in (before_cutoff, ~before_cutoff):
        refresh_term_index(index, manuals.filter(batch_filter))
    return term_statistics(index)


SEARCH_INDEX_REFRESH_SQL = f"""
    SELECT term, count(DISTINCT relative_path) AS doc_count, count(*) AS occurrences, min(relative_path) AS first_path
    FROM (SELECT relative_path, unnest({terms_sql("body")}) AS term
          FROM (SELECT DISTINCT ON (relative_path) * FROM manuals ORDER BY uploaded_at DESC, doc_id DESC))
    GROUP BY 1"""


def question_context_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store three context chunks per open question and return the rows without their path or text."""
    contexts = scratch_layer(spark, "search").table("question_contexts")
    write_contexts(
        read(spark, data_dir, "chat_messages"),
        chunk(read(spark, data_dir, "manuals")),
        contexts,
    )
    return contexts.read().drop("relative_path", "chunk")
