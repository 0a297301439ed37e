from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, connect_duckdb, message
from tierforge.models.defect_risk import score_defect_risk, train_defect_risk
from tierforge.models.demand import fit_weather_effects
from tierforge.models.intent import predict_intents, train_intents
from tierforge.models.regimes import cluster_regimes
from tierforge.models.store import ModelStore
from tierforge.queries.inputs import CURRENT_READINGS_SQL, midnight
from tierforge.queries.models import defect_risk_model, intent_model, machine_regimes
from tierforge.sources.schemas import MESSAGES_SCHEMA

READINGS = "ts timestamp_ntz, machine_type string, heat double, defects_detected bigint"
SECOND_DAY = "2024-12-02"


def roc_area(rows) -> float:
    positive_scores, negative_scores = (
        np.array([row.risk for row in rows if row.has_defect is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_intent_model_meets_accuracy_threshold_on_test_set(spark, data_dir):
    labels = (
        connect_duckdb(data_dir)
        .execute("SELECT conv_id, turn, intent_label FROM chat_messages")
        .fetchall()
    )
    labels = {(conv_id, turn): label for conv_id, turn, label in labels}
    predictions = intent_model(spark, data_dir).filter("fold = 'test'").collect()
    assert (
        len(predictions) > 50
        and np.mean([row.predicted_intent == labels[row[:2]] for row in predictions])
        >= 0.8
    )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        (("data", "suggestion"), ["data", "suggestion"]),
        (("action", "action"), ["action"] * 2),
        ((None, "other"), ["data"] * 2),
    ],
)
def test_saved_intent_model_scores_new_questions(frame, layer, labels, predicted):
    # These questions are synthetic. The conflicting label after the cutoff must not leak into training.
    texts = ["show the power data", "what would you advise"]
    rows = [(*message(i, 0, texts[i])[:-1], labels[i]) for i in (0, 1)]
    rows += [(*message(i, 0, texts[0], hours=30)[:-1], "action") for i in range(2, 9)]
    store = ModelStore(layer, "intent")
    train_intents(frame(MESSAGES_SCHEMA, rows), midnight(SECOND_DAY), store)
    questions_df = frame("question string", [("Show power",), ("Would you?",)])
    assert [
        row.predicted_intent for row in predict_intents(questions_df, store).collect()
    ] == predicted
    assert store.quality() == {
        "test_rows": 7,
        "accuracy": float(predicted[0] == "action"),
    }


def test_defect_risk_model_meets_auc_threshold_on_test_set(spark, data_dir):
    scored_rows = defect_risk_model(spark, data_dir).collect()
    assert all(0 <= row.risk <= 1 for row in scored_rows)
    assert roc_area([row for row in scored_rows if row.fold == "test"]) >= 0.7


def test_saved_risk_model_reproduces_scores_and_is_robust_to_outlier(frame, layer):
    rng = np.random.default_rng(5)
    heat_values = rng.normal(size=900).tolist()
    rows = [
        (at(i % 48), [None, "a"][i % 2], heat, int(heat + rng.normal() > 0))
        for i, heat in enumerate(heat_values)
    ]
    store = ModelStore(layer, "risk")
    readings_df = frame(
        READINGS, [*rows, (at(0), "a", 1e9, 0), (at(0), "new", 0.0, None)]
    )
    scored_df = train_defect_risk(readings_df, ["heat"], midnight(SECOND_DAY), store)
    assert store.quality()["roc_area"] == pytest.approx(
        roc_area(scored_df.filter("fold = 'test'").collect()), abs=1e-3
    )
    assert store.quality()["roc_area"] > 0.75
    assert_rows_equal(
        score_defect_risk(readings_df, store), scored_df.drop("fold", "has_defect")
    )


@pytest.mark.parametrize(
    ("rows", "risk"), [([(at(0), "a", 1.0, 0)], 0.0), ([(at(30), "a", 1.0, 1)], 0.5)]
)
def test_risk_falls_back_to_base_rate_without_both_classes(frame, layer, rows, risk):
    scored_df = train_defect_risk(
        frame(READINGS, rows), ["heat"], midnight(SECOND_DAY), ModelStore(layer, "risk")
    )
    assert scored_df.first().risk == risk


def test_regime_clusters_are_compact_and_converged(spark, data_dir):
    regimes = {row[:2]: row[2:] for row in machine_regimes(spark, data_dir).collect()}
    all_finite = "isfinite(temperature + vibration + power_usage + pressure)"
    operational_sql = (
        f"FROM {CURRENT_READINGS_SQL} WHERE status = 'Operational' AND {all_finite}"
    )
    readings = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT machine_id, ts, temperature, vibration, power_usage, pressure {operational_sql}"
        )
        .fetchall()
    )
    assert len(readings) == len(regimes)
    features = np.array([row[2:] for row in readings])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, distances = map(np.array, zip(*(regimes[row[:2]] for row in readings)))
    centroid_distances = np.linalg.norm(
        features[:, None]
        - [features[cluster_ids == regime].mean(axis=0) for regime in range(6)],
        axis=2,
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(features)), cluster_ids]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
    assert (distances**2).sum() <= 0.35 * (features**2).sum()


def test_clusters_do_not_depend_on_partitioning(spark):
    df = spark.range(6_000).select(
        "id",
        F.sin("id").alias("x"),
        F.cos(F.col("id") * 7).alias("y"),
        F.lit(0.1).alias("z"),
    )
    assert_rows_equal(
        cluster_regimes(df, ["id"], ["x", "y", "z"], 4),
        cluster_regimes(df.repartition(3), ["id"], ["x", "y", "z"], 4),
    )
    assert_rows_equal(
        cluster_regimes(df.limit(2), ["id"], ["z"], 4), [(0, 0, 0.0), (1, 0, 0.0)]
    )


def test_clustering_raises_when_not_converged(spark):
    df = spark.range(2_000).select("id", F.sqrt("id").alias("x"))
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_regimes(df, ["id"], ["x"], 4, max_steps=1)


def test_weather_effects_match_least_squares_and_are_null_if_rank_deficient(frame):
    rng = np.random.default_rng(6)
    weather_by_state = {
        "free": rng.integers(0, 30, (6, 2)),
        "dry": [(t, 0) for t in range(6)],
        "tied": [(t, 3 * t) for t in range(6)],
        "few": [(1, 2)],
    }
    weather = [
        (state, date(2024, 1, day + 1), Decimal(int(t)), Decimal(int(p)))
        for state in weather_by_state
        for day, (t, p) in enumerate(weather_by_state[state])
    ]
    sales = [
        (*row, int(rng.integers(1, 9)))
        for i, row in enumerate(weather)
        for _ in range(2 + i % 3)
    ]
    design = np.array([(1, *row[2:]) for row in sales if row[0] == "free"], dtype=float)
    effects_df = fit_weather_effects(
        frame(
            "state string, transaction_date date, quantity bigint",
            [(*row[:2], row[4]) for row in sales],
        ),
        frame(
            "state string, transaction_date date, temperature decimal(5,2), precipitation decimal(5,2)",
            weather,
        ),
    )
    coefficients = np.linalg.lstsq(design[:, :3], design[:, 3])[0].tolist()
    assert_rows_equal(
        effects_df,
        [
            ("free", 18, *coefficients),
            ("dry", 18, None, None, None),
            ("tied", 18, None, None, None),
        ],
    )
