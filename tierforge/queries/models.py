"""Machine learning models trained on chat history, machine readings and sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.assistant.messages import MESSAGE_KEY
from tierforge.functions.rows import all_finite
from tierforge.models.defect_risk import train_defect_risk
from tierforge.models.demand import fit_weather_effects
from tierforge.models.intent import train_intents
from tierforge.models.regimes import cluster_regimes
from tierforge.models.store import ModelStore
from tierforge.queries.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    CURRENT_WEATHER_SQL,
    read_current_readings,
    read_current_transactions,
    read_current_weather,
    midnight,
    read,
)
from tierforge.sources.schemas import OPERATIONAL, READING_KEY, SENSOR_COLUMNS
from tierforge.sources.scratch import scratch_layer

FIRST_TEST_DAY = "2024-12-22"


def _read_operational_readings(
    spark: SparkSession, data_dir: str, sensor_columns: list[str], *extra_columns: str
) -> DataFrame:
    readings_df = read_current_readings(
        spark, data_dir, "status", *sensor_columns, *extra_columns
    )
    return readings_df.filter(
        (F.col("status") == OPERATIONAL) & all_finite(sensor_columns)
    )


def intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on hand-labelled questions, then classify every question as a data, suggestion or action request."""
    store = ModelStore(scratch_layer(spark, "models"), "intent")
    predictions_df = train_intents(
        read(spark, data_dir, "chat_messages"), midnight(FIRST_TEST_DAY), store
    )
    return predictions_df.select(*MESSAGE_KEY, "fold", "predicted_intent")


def defect_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sensor features and predict the defect probability of each reading from an operational machine."""
    readings_df = _read_operational_readings(
        spark, data_dir, SENSOR_COLUMNS, "machine_type", "defects_detected"
    )
    store = ModelStore(scratch_layer(spark, "models"), "defect_risk")
    predictions_df = train_defect_risk(
        readings_df, SENSOR_COLUMNS, midnight(FIRST_TEST_DAY), store
    )
    return predictions_df.select(*READING_KEY, "fold", "has_defect", "risk")


def machine_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings from operational machines into six operating regimes."""
    sensor_columns = ["temperature", "vibration", "power_usage", "pressure"]
    return cluster_regimes(
        _read_operational_readings(spark, data_dir, sensor_columns),
        READING_KEY,
        sensor_columns,
        6,
    )


def weather_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of purchase quantity on temperature and precipitation for each state."""
    transactions_df = read_current_transactions(
        spark, data_dir, "state", "transaction_date", "quantity"
    )
    weather_df = read_current_weather(
        spark, data_dir, "state", "transaction_date", "temperature", "precipitation"
    )
    return fit_weather_effects(transactions_df, weather_df)


WEATHER_DEMAND_MODEL_SQL = f"""
    WITH days AS (
        SELECT state, transaction_date, avg(temperature) AS t, avg(precipitation) AS p
        FROM {CURRENT_WEATHER_SQL} GROUP BY ALL),
    moments AS (
        SELECT state, count(*) AS examples, avg(t) AS mt, avg(p) AS mp, avg(quantity) AS mq, var_pop(t) AS tt,
               var_pop(p) AS pp, covar_pop(t, p) AS tp, covar_pop(t, quantity) AS tq, covar_pop(p, quantity) AS pq,
               CASE WHEN min(t) < max(t) AND min(p) < max(p) AND 1 - corr(t, p) ** 2 > 1e-12
                    THEN tt * pp - tp * tp END AS d
        FROM {CURRENT_TRANSACTIONS_SQL} JOIN days USING (state, transaction_date)
        WHERE quantity > 0 AND t IS NOT NULL AND p IS NOT NULL GROUP BY state HAVING count(*) >= 10)
    SELECT state, examples, mq - a * mt - b * mp AS intercept, a AS temperature_effect, b AS precipitation_effect
    FROM (SELECT *, (pp * tq - tp * pq) / d AS a, (tt * pq - tp * tq) / d AS b FROM moments)"""
