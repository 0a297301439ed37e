"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the
``labels`` and ``benchmark`` tables. Every stage except the last returns the same columns as ``documents``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.llm.decontamination import drop_contaminated
from tierforge.llm.line_dedup import dedup_lines
from tierforge.llm.packing import pack_documents
from tierforge.llm.queries import toxicity_model, with_token_counts
from tierforge.llm.simhash import drop_near_duplicates
from tierforge.llm.toxicity import drop_toxic
from tierforge.queries.inputs import read
from tierforge.session import build_session
from tierforge.sources.scratch import stage


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in at least five documents, keeping each line in only one of them.

    No documents are dropped, and ``n_chars`` is recomputed when the text changes.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        min_documents=5,
        min_chars=40,
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(
            updated_cols.get(name, column("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, radius=2, shingle_words=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens.

    Near-duplicates have already been removed, so documents are clustered by exact text match.
    """
    return pack_documents(
        with_token_counts(docs).withColumn("cluster_id", F.md5("text"))
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage as Parquet and read back."""
    docs = read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the placement of every document"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
