"""Test that task retries do not change results. Each task that reads the input fails once after emitting all rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierforge.llm.chat_format import format_conversations, transcript_digests
from tierforge.llm.decontamination import find_leaks
from tierforge.llm.embedding_dedup import find_near_duplicate_vectors
from tierforge.llm.html_text import extract_main_text
from tierforge.llm.licenses import scan_licenses
from tierforge.llm.line_dedup import dedup_lines
from tierforge.llm.packing import pack_documents
from tierforge.llm.simhash import drop_near_duplicates
from tierforge.llm.toxicity import fit_toxicity, score_toxicity
from tierforge.llm.warc import scan_warc, write_warc

JOBS = {
    "chats": lambda read: transcript_digests(
        format_conversations(read("conversations"), turns_per_segment=4)
    ),
    "near_copies": lambda read: drop_near_duplicates(read("documents")),
    "toxicity": lambda read: score_toxicity(
        read("documents"), fit_toxicity(read("documents"), read("labels"))
    ),
    "lines": lambda read: dedup_lines(read("documents")),
    "licenses": lambda read: scan_licenses(
        read("documents"), repo="source", path="lang"
    ),
    "pages": lambda read: extract_main_text(read("pages")),
    "leaks": lambda read: find_leaks(read("documents"), read("benchmark")),
    "packing": lambda read: pack_documents(
        read("documents"), tokens="n_chars", cluster="doc_id"
    ),
    "vectors": lambda read: find_near_duplicate_vectors(read("embeddings")),
}


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this executor is lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture(scope="module")
def read(spark, data_root):
    return lambda table: spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_change_results(read, job):
    expected = job(read).collect()
    assert expected
    assert_rows_equal(job(lambda table: inject_task_failure(read(table))), expected)


def test_task_retries_write_each_warc_record_exactly_once(spark, read, tmp_path):
    pages = read("pages")
    archive_dir = str(tmp_path / "archive")
    index = write_warc(
        inject_task_failure(pages), archive_dir, payload="html", file_bytes=2**14
    )
    assert_rows_equal(
        scan_warc(spark, archive_dir).filter("intact").select(index.columns), index
    )
    assert index.count() == pages.count()
