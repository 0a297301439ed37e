"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Where a query can be expressed
in SQL, ``<NAME>_SQL`` holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.decontamination import find_leaks
from tierforge.llm.embedding_dedup import find_near_duplicate_vectors
from tierforge.llm.html_text import extract_main_text
from tierforge.llm.line_dedup import dedup_lines
from tierforge.llm.packing import pack_documents
from tierforge.llm.rows import document_key, with_lookup_columns
from tierforge.llm.simhash import group_near_duplicates
from tierforge.llm.tokens import Tokenizer
from tierforge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tierforge.queries.inputs import read

NUM_FOLDS = 5


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document id in its connected component."""
    groups = group_near_duplicates(
        read(spark, data_dir, "documents"), radius=2, shingle_words=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def is_held_out(doc_id: Column) -> Column:
    """Flag the one in five documents that are held out from training for evaluation."""
    return F.crc32(doc_id.cast("string")) % NUM_FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    training_labels = read(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return fit_toxicity(read(spark, data_dir, "documents"), training_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its number of flagged sentences and the highest-scoring one."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    top_span = F.array_max(
        F.transform(
            "offending", lambda span: F.struct(span["score"], span.alias("span"))
        )
    )["span"]
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "predicted",
        F.size("offending").cast("bigint").alias("n_offending"),
        F.substr("text", top_span["start"] + 1, top_span["length"]).alias(
            "worst_sentence"
        ),
    )


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a SHA-256 digest of the remaining text."""
    deduplicated = dedup_lines(
        read(spark, data_dir, "documents"), min_documents=5, min_chars=40
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


LINE_DEDUP_DIGESTS_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split)),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM lines LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, with the matched items and their locations."""
    docs_with_leaks = find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return docs_with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
        F.to_json("leaks").alias("leaks"),
    )


def with_token_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", Tokenizer.from_file().count(F.col("text")))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with at most one chunk per source and per near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = (
        group_near_duplicates(docs).select("document_key", "component_id").distinct()
    )
    key = document_key(F.col("doc_id"), F.col("text"))
    token_counts = with_token_counts(docs).select(
        "doc_id", "source", "n_tokens", key.alias("key")
    )
    join_keys = {"document_key": F.col("key")}
    return pack_documents(
        with_lookup_columns(
            token_counts,
            groups,
            join_keys,
            lambda group: {"cluster_id": group["component_id"]},
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near-duplicates with the same label and the lowest vector id in its group."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )
