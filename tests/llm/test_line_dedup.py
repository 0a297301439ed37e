import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCS_SCHEMA, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan
from tierforge.llm.line_dedup import dedup_lines, dedup_new_batch, hash_lines
from tierforge.llm.line_runs import LineRuns
from tierforge.llm.queries import LINE_DEDUP_DIGESTS_SQL, line_dedup_digests


def test_corpus_line_dedup_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        line_dedup_digests(spark, data_dir), LINE_DEDUP_DIGESTS_SQL, data_dir
    )


@pytest.mark.parametrize("batches", [1, 7])
def test_dedup_requires_minimum_code_points_and_document_count(frame, batches):
    shared_line = "é" * 39 + "X"
    short_line = "é" * 39
    rare_line = "r" * 40
    texts = [
        f"{shared_line}\n{short_line}\n{rare_line}\n{rare_line}\n \t{shared_line.lower()}\r"
    ] * 4 + [f"{short_line}\n{shared_line}\n{shared_line}"]
    rows = [*enumerate(texts), (-1, shared_line), (7, shared_line.upper())]
    deduped_df = dedup_lines(frame(DOCS_SCHEMA, rows), batches=batches)
    shortened_rows = [
        (doc_id, f"{short_line}\n{rare_line}\n{rare_line}", 5, 2) for doc_id in range(4)
    ]
    assert_rows_equal(
        deduped_df,
        [
            *shortened_rows,
            (4, texts[4], 3, 0),
            (-1, "", 1, 1),
            (7, shared_line.upper(), 1, 0),
        ],
    )


def test_handles_nulls_duplicates_and_long_texts(frame):
    long_text = "notice\nown\n" * 50_000
    rows = [(1, long_text), (1, long_text), (1, "twice\nnotice"), (1, "twice")]
    rows += [(None, "notice"), (2, "notice"), (3, None), (4, "")]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "n_lines numbers line_hash batch keeper _match"
    )
    deduped_df = dedup_lines(docs_df, min_documents=2, min_chars=4)
    expected = [(1, "own\n" * 50_000, 100_001, 50_000)] * 2 + [
        (1, "twice", 2, 1),
        (1, "twice", 1, 0),
        (None, "", 1, 1),
    ]
    expected += [(2, "notice", 1, 0), (3, None, 1, 0), (4, "", 1, 0)]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert dedup_lines(frame(DOCS_SCHEMA, [])).isEmpty()


def test_runs_persist_across_jobs_and_are_compacted_into_sorted_levels(
    spark, frame, tmp_path
):
    def process_batch(doc_id: int) -> str:
        runs = LineRuns(spark, str(tmp_path), min_documents=2, runs_per_level=2)
        docs_df = frame(
            DOCS_SCHEMA,
            [
                (
                    doc_id,
                    "\n".join(
                        ["notice", *(f"line {n} of {doc_id}" for n in range(20))]
                    ),
                )
            ],
        )
        return (
            dedup_new_batch(docs_df, runs, f"day {doc_id}", min_chars=4)
            .first()
            .n_dropped
        )

    assert [process_batch(doc_id) for doc_id in (5, 5, 4, 3, 9, 6)] == [
        0,
        0,
        1,
        1,
        0,
        1,
    ]
    runs = LineRuns(spark, str(tmp_path), min_documents=2, runs_per_level=2)
    assert list(map(len, runs.levels)) == [1, 0, 1]
    assert [row.keeper for row in runs.frequent().collect()] == [9]
    for file in (tmp_path / runs.levels[2][0]).glob("*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    with pytest.raises(ValueError):
        LineRuns(spark, str(tmp_path), min_documents=3)


def test_new_batch_uses_sort_merge_anti_join_without_shuffling_runs(
    spark, frame, tmp_path
):
    runs = LineRuns(spark, str(tmp_path), min_documents=1)
    runs.add(hash_lines(frame(DOCS_SCHEMA, [(9, "old line")]), min_chars=1), "first")
    new_lines_df = runs.news(
        hash_lines(frame(DOCS_SCHEMA, [(1, "old line\nnew line")]), min_chars=1)
    )
    plan = get_final_plan(new_lines_df)
    assert new_lines_df.count() == 1
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "hashpartitioning(known_hash" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
