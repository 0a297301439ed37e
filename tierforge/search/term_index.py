"""A term index keyed by document path and refreshed incrementally from new uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.text import term_counts
from tierforge.operators.merge import ranked_by
from tierforge.operators.skew import spread
from tierforge.plans.merging import MergeTarget
from tierforge.sources.table import Keys, Table

_PATH_KEYS = Keys(("relative_path",))


def refresh_term_index(index: Table, uploads: DataFrame) -> None:
    """Upsert each path's latest upload into the index, unless the existing entry is at least as recent.

    Only the new uploads are read and tokenized. A path's terms are stored in one row, so the conditional merge that
    replaces the row also removes all terms from the previous upload.
    """
    latest_upload = F.max(F.struct("uploaded_at", "doc_id", "body")).alias("upload")
    latest_per_path = (
        uploads.groupBy("relative_path")
        .agg(latest_upload)
        .select("relative_path", "upload.*")
    )
    entries = spread(latest_per_path).select(
        "relative_path", "uploaded_at", "doc_id", term_counts("body").alias("terms")
    )
    MergeTarget(
        index, _PATH_KEYS, newer_by=ranked_by(["uploaded_at", "doc_id"])
    ).merge_unique(entries)


def term_statistics(index: Table) -> DataFrame:
    """Return the document count, total occurrences and first path in sort order for each indexed term."""
    return (
        index.read()
        .select("relative_path", F.inline("terms"))
        .groupBy("term")
        .agg(
            F.count("*").alias("doc_count"),
            F.sum("occurrences").alias("occurrences"),
            F.min("relative_path").alias("first_path"),
        )
    )
