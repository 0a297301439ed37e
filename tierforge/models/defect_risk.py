"""Logistic regression model that predicts the probability of a running machine producing defects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.models.store import TEST, TRAIN, ModelStore, fold
from tierforge.sources.scratch import stage

# Sensor values are clipped to these training set quantiles so that outliers do not distort the fit.
CLIP_QUANTILES = [0.005, 0.995]

# Feature hashing buckets for machine type. Hashing handles any cardinality, including types unseen in training.
TYPE_BUCKETS = 512

# Number of risk score bins used to compute ROC AUC.
RISK_STEPS = 10_000


@dataclass(frozen=True)
class RiskModel:
    """Fitted model parameters. Without weights (e.g. for single-class training data), predicts the base rate."""

    base_rate: float
    limits: dict[str, list[float]]
    intercept: float = 0.0
    sensor_weights: list[float] = field(default_factory=list)
    type_weights: list[float] = field(default_factory=list)

    def clipped_sensors(self) -> dict[str, Column]:
        return {
            name: F.least(F.greatest(name, F.lit(low)), F.lit(high))
            for name, (low, high) in self.limits.items()
        }

    def risk(self) -> Column:
        """Return the defect probability as a column expression, which also works on streaming DataFrames."""
        if not self.sensor_weights:
            return F.lit(self.base_rate)
        sensor_term = sum(
            value * weight
            for value, weight in zip(
                self.clipped_sensors().values(), self.sensor_weights
            )
        )
        type_term = F.get(F.lit(np.array(self.type_weights)), _type_bucket())
        return 1 / (1 + F.exp(-(sensor_term + type_term + self.intercept)))


def train_defect_risk(
    readings_df: DataFrame,
    sensor_cols: Sequence[str],
    test_from: Column,
    store: ModelStore,
) -> DataFrame:
    """Train on readings before ``test_from`` and return all readings with ``has_defect``, ``fold`` and ``risk``.

    Sensor values must be finite. The model and its test set metrics are saved to ``store``.
    """
    has_defect = F.col("defects_detected") > 0
    label_exprs = {
        "has_defect": has_defect,
        "fold": fold(has_defect.isNotNull(), F.col("ts") < test_from),
    }
    readings_df = stage(readings_df.withColumns(label_exprs))
    model = _fit(
        readings_df.filter(F.col("fold") == TRAIN).withColumn(
            "label", has_defect.cast("double")
        ),
        sensor_cols,
    )
    store.save(asdict(model))
    scored_df = readings_df.withColumn("risk", model.risk())
    store.report(roc_area(scored_df.filter(F.col("fold") == TEST)))
    return scored_df


def score_defect_risk(readings_df: DataFrame, store: ModelStore) -> DataFrame:
    """Add a ``risk`` column using the stored model. Sensor values must be finite."""
    return readings_df.withColumn("risk", RiskModel(**store.load()).risk())


def roc_area(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the labelled row count and ROC AUC. Tied scores get half credit."""
    bins_df = scored_df.groupBy(F.round(F.col("risk") * RISK_STEPS).alias("step")).agg(
        F.count_if("has_defect").cast("double").alias("bad"),
        F.count_if(~F.col("has_defect")).cast("double").alias("good"),
    )
    # The unpartitioned window is safe because it runs over one row per bin, not per reading.
    negatives_below = F.sum("good").over(Window.orderBy("step")) - F.col("good") / 2
    return bins_df.withColumn("wins", F.col("bad") * negatives_below).agg(
        (F.sum("bad") + F.sum("good")).cast("bigint").alias("test_rows"),
        F.try_divide(F.sum("wins"), F.sum("bad") * F.sum("good")).alias("roc_area"),
    )


def _fit(train_df: DataFrame, sensor_cols: Sequence[str]) -> RiskModel:
    quantiles = (
        F.percentile_approx(name, CLIP_QUANTILES, 2000) for name in sensor_cols
    )
    base_rate, *limits = train_df.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), *quantiles
    ).first()
    model = RiskModel(
        base_rate,
        {
            name: bounds
            for name, bounds in zip(sensor_cols, limits, strict=True)
            if bounds
        },
    )
    if base_rate in (0.0, 1.0) or not model.limits:
        return model

    bucket = _type_bucket().alias(
        "bucket", metadata={"ml_attr": {"type": "nominal", "num_vals": TYPE_BUCKETS}}
    )
    features_df = train_df.withColumns(model.clipped_sensors()).select(
        "label", *sensor_cols, bucket
    )
    features_df = (
        OneHotEncoder(inputCol="bucket", outputCol="type", dropLast=False)
        .fit(features_df)
        .transform(features_df)
    )
    features_df = VectorAssembler(
        inputCols=[*sensor_cols, "type"], outputCol="features"
    ).transform(features_df)
    lr_model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50).fit(features_df)
    weights = lr_model.coefficients.toArray().tolist()
    num_sensors = len(sensor_cols)
    return replace(
        model,
        intercept=lr_model.intercept,
        sensor_weights=weights[:num_sensors],
        type_weights=weights[num_sensors:],
    )


def _type_bucket() -> Column:
    return F.pmod(F.hash("machine_type"), F.lit(TYPE_BUCKETS))
