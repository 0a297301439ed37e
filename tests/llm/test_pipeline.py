"""End-to-end tests of the corpus pipeline on stored documents and synthetic edge cases."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal
from tierforge.llm.simhash import group_near_duplicates
from tierforge.sources.scratch import stage


def collect_outputs(spark, docs, data_dir) -> dict:
    outputs = {"documents": docs}
    for name, transform in corpus_pipeline.STAGES:
        outputs[name] = docs = stage(transform(spark, docs, data_dir))
    return outputs


def ids(df) -> set:
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_applies_its_transformation(spark, documents, data_dir):
    raw, non_toxic, line_deduped, deduped, clean, packed = collect_outputs(
        spark, documents, data_dir
    ).values()
    assert all(
        df.dtypes == raw.dtypes for df in (non_toxic, line_deduped, deduped, clean)
    )
    assert (
        ids(raw)
        > ids(non_toxic)
        == ids(line_deduped)
        > ids(deduped)
        > ids(clean)
        == ids(packed)
    )

    benign_ids = ids(
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic = 0")
    )
    assert len(benign_ids - ids(non_toxic)) <= 0.01 * len(benign_ids)
    assert (
        line_deduped.agg(F.sum("n_chars")).first()
        < non_toxic.agg(F.sum("n_chars")).first()
    )
    assert line_deduped.filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert ids(deduped) == {
        row.component_id for row in group_near_duplicates(line_deduped).collect()
    }
    benchmark_texts = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    assert not [
        row
        for row in clean.collect()
        if any(text in row.text for text in benchmark_texts)
    ]
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), packed)


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, frame, documents, data_dir
):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "twice the same")] * 2,
        (None, "no id"),
        (4, "long text " * 50_000),
    ]
    docs = frame(documents.schema, [(*row, None, None, None) for row in rows])
    docs = with_conflicting_columns(
        docs, "score n_lines n_dropped row fingerprint leaks n_tokens cluster_id _rank"
    )
    *filtered, packed = collect_outputs(spark, docs, data_dir).values()
    assert all(df.dtypes == docs.dtypes for df in filtered)
    assert_rows_equal(filtered[-1], docs.filter("doc_id IS DISTINCT FROM 2").distinct())
    assert ids(packed) == {1, 3, 4, None}


def test_empty_input_produces_empty_outputs(spark, frame, documents, data_dir):
    assert all(
        df.isEmpty()
        for df in collect_outputs(spark, frame(documents.schema, []), data_dir).values()
    )


def test_pipeline_runs_without_library_installed_on_executors(data_root, tmp_path):
    script = f"""
import sys
from pyspark.sql import SparkSession
settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
assert corpus_pipeline.run(spark, {os.path.join(data_root, "sf0.001")!r}).count()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
