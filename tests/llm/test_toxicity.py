"""Tests for the toxicity classifier, using nonsense words in place of real insults."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tierforge.llm.queries import is_held_out, toxicity_model, toxicity_scores
from tierforge.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorkwit", "Blaggle", "snurf"]


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [random_text(rng, 8) for _ in range(count)]


@pytest.fixture(scope="module")
def model(frame) -> ToxicityModel:
    rng, docs = random.Random(3), []
    for doc_id in range(400):
        sentences = random_sentences(rng, rng.randint(2, 12))
        if doc_id % 8 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)} ko"
        docs.append((doc_id, ". ".join(sentences)))
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs += [docs[0], (None, "no id"), (401, None)]
    return fit_toxicity(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs), "id toxic word"),
        frame(LABELS_SCHEMA, labels),
        max_per_class=200,
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(frame, model):
    text = "Ba ko 🙂 ri. You are 3.5 times a ZORKWIT, ko! Mu lo san?\nsnurf\nNe da."
    [row] = score_toxicity(frame(DOCS_SCHEMA, [(1, text)]), model).collect()
    assert [text[start : start + length] for start, length, _ in row.offending] == [
        "You are 3.5 times a ZORKWIT, ko",
        "snurf",
    ]
    first, second = (sentence.score for sentence in row.offending)
    assert (
        row.score == pytest.approx(1 - (1 - model.leak) * (1 - first) * (1 - second))
        and row.predicted == 1
    )


def test_document_length_does_not_affect_prediction(frame, model):
    long_text = ". ".join(random_sentences(random.Random(4), 30_000))
    scored = score_toxicity(
        frame(DOCS_SCHEMA, [(1, long_text), (2, f"{long_text}. Blaggle")]), model
    )
    assert_rows_equal(
        scored.select("doc_id", "predicted", "offending.start"),
        [(1, 0, []), (2, 1, [len(long_text) + 2])],
    )


def test_edge_case_rows_are_scored_and_preserved(frame, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "..."), (3, "snurf"), (4, "ba")]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "score predicted offending"
    )
    assert_rows_equal(drop_toxic(docs, model), docs.filter("doc_id IS DISTINCT FROM 3"))
    scores = [
        row.score for row in score_toxicity(docs, model).collect() if row.doc_id != 3
    ]
    assert scores == pytest.approx([model.leak] * 5)
    assert score_toxicity(frame(DOCS_SCHEMA, []), model).isEmpty()
    assert ToxicityModel.from_json(model.to_json()) == model


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 0), (3, 0)]])
def test_model_trained_on_too_few_labels_drops_no_documents(frame, labels):
    docs = frame(DOCS_SCHEMA, [(1, "ba ko"), (2, None), (3, "ri")])
    assert (
        drop_toxic(docs, fit_toxicity(docs, frame(LABELS_SCHEMA, labels))).count() == 3
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    large_data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    predictions = (
        toxicity_scores(spark, large_data_dir).filter("held_out").join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = sorted(
        predictions.groupBy("toxic").avg("predicted").collect()
    )
    # Allow for label noise: about 5% of documents labeled toxic contain no offensive words.
    assert recall >= 0.85 and false_positive_rate <= 0.01


def test_held_out_labels_and_partitioning_do_not_affect_the_model(
    spark, data_dir, tmp_path
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped = F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{data_dir}/documents.parquet").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(spark, data_dir)
