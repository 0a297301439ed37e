"""Running totals that handle corrections and duplicate delivery.

Spark's state store tracks the rows already counted, so each micro-batch is converted into deltas to the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierforge.functions.dates import period_start
from tierforge.functions.numbers import MONEY_TOTAL_TYPE, finite_or_null, sum_or_zero
from tierforge.functions.rows import all_not_null
from tierforge.functions.text import canonicalize
from tierforge.operators.skew import filter_by_batch_keys
from tierforge.operators.versions import precedence, filter_valid_records
from tierforge.plans.merging import MergeTarget
from tierforge.sources.layer import Layer
from tierforge.sources.schemas import DOWN_STATUSES, READING_KEY
from tierforge.sources.table import Keys
from tierforge.streaming.runner import Schedule, start_update_stream
from tierforge.streaming.state import SIGN, arrival, track_top_n_per_key
from tierforge.streaming.targets import StreamTarget

DAILY_REVENUE_TABLE = "daily_revenue"
DAILY_REVENUE_SCHEMA = f"transaction_date date, state string, transactions bigint, revenue {MONEY_TOTAL_TYPE}"

HOURLY_READINGS_TABLE = "hourly_readings"
HOURLY_READINGS_SCHEMA = """
    machine_id bigint, hour_start timestamp_ntz, readings bigint, down_readings bigint, max_temperature double,
    max_vibration double"""

_DAY_KEY = ("transaction_date", "state")
_HOUR_KEY = ("machine_id", "hour_start")
_SENSOR_MAX_COLUMNS = {"max_temperature": "temperature", "max_vibration": "vibration"}


def track_daily_revenue(
    versions: DataFrame, layer: Layer, schedule: Schedule | None = None
) -> StreamingQuery:
    """Maintain transaction counts and revenue per day and state. A correction retracts the previous version.

    The totals table does not grow with transaction volume, so every micro-batch overwrites it.
    """
    totals = layer.table(DAILY_REVENUE_TABLE).create(
        DAILY_REVENUE_SCHEMA, Keys(_DAY_KEY)
    )
    order_by = precedence(versions, ["transaction_id"], columns=[*_DAY_KEY, "amount"])
    deltas = track_top_n_per_key(
        filter_valid_records(versions, ["transaction_id"]), "transaction_id", order_by
    ).select(
        "transaction_date",
        canonicalize("state").alias("state"),
        F.col(SIGN).alias("transactions"),
        (F.col(SIGN) * F.col("amount")).alias("revenue"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        sums = F.sum("transactions").alias("transactions"), sum_or_zero("revenue").cast(
            MONEY_TOTAL_TYPE
        ).alias("revenue")
        updated_totals = (
            totals.read().unionByName(batch_df).groupBy(*_DAY_KEY).agg(*sums)
        )
        totals.replace(updated_totals.filter(F.col("transactions") > 0), label=label)

    return start_update_stream(
        deltas, layer, DAILY_REVENUE_TABLE, write_batch, [], schedule
    )


def track_hourly_readings(
    readings: DataFrame, layer: Layer, schedule: Schedule | None = None
) -> StreamingQuery:
    """Maintain distinct reading counts, down-status counts and maximum sensor values per machine and hour."""
    deduplicated = (
        readings.filter(all_not_null(READING_KEY))
        .withColumn("arrival", arrival())
        .groupBy(READING_KEY)
        .agg(
            F.min("arrival").alias("readings"),
            F.min(F.when(F.col("status").isin(DOWN_STATUSES), F.col("arrival"))).alias(
                "down_readings"
            ),
            *(
                F.max(finite_or_null(sensor)).alias(name)
                for name, sensor in _SENSOR_MAX_COLUMNS.items()
            ),
        )
    )
    # Count a reading only in the first batch that contains it, and as down only in the first that reports it down.
    count_deltas = {
        name: F.col(name).eqNullSafe(arrival()).cast("bigint")
        for name in ("readings", "down_readings")
    }
    deltas = deduplicated.withColumns(
        {**count_deltas, "hour_start": period_start(F.col("ts"), "hour")}
    )
    target = hourly_readings(layer)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        target.upserts.append(_aggregate_hourly(batch_df), label)

    return start_update_stream(
        deltas, layer, HOURLY_READINGS_TABLE, write_batch, [[target]], schedule
    )


def hourly_readings(layer: Layer) -> StreamTarget:
    totals = layer.table(HOURLY_READINGS_TABLE).create(
        HOURLY_READINGS_SCHEMA, Keys(_HOUR_KEY)
    )

    def apply_deltas(deltas: DataFrame) -> DataFrame:
        return _aggregate_hourly(
            filter_by_batch_keys(deltas, totals.read(), _HOUR_KEY).unionByName(deltas)
        )

    return StreamTarget(
        layer, MergeTarget(totals, totals.keys), totals.schema, apply_deltas
    )


def _aggregate_hourly(metrics: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("readings", "down_readings"))
    return metrics.groupBy(*_HOUR_KEY).agg(
        *sums, *(F.max(name).alias(name) for name in _SENSOR_MAX_COLUMNS)
    )
