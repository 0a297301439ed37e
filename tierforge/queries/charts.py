"""Chart data from the raw factory readings, including duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.functions.rows import all_finite
from tierforge.operators import charts
from tierforge.queries.inputs import read
from tierforge.sources.schemas import SENSOR_COLUMNS


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "raw_readings")


def _bin_sql(column: str) -> str:
    min_sql = f"min({column}) OVER ()"
    max_sql = f"max({column}) OVER ()"
    return f"CAST(if({min_sql} = {max_sql}, 0, least(floor(20 * ({column} - {min_sql}) / ({max_sql} - {min_sql})), 19)) AS INTEGER)"


def chart_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature by hour and machine type."""
    return charts.line(
        _read_raw_readings(spark, data_dir),
        "ts",
        "temperature",
        "hour",
        ["machine_type"],
    )


CHART_LINE_SQL = """
    SELECT machine_type, date_trunc('hour', ts) AS hour_start, count(*) AS point_count,
           avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
           max(temperature) AS max_temperature
    FROM raw_readings WHERE ts IS NOT NULL AND isfinite(temperature) GROUP BY ALL"""


def chart_line_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each machine's temperature series to at most four original points per day, preserving extremes."""
    return charts.downsample_line(
        _read_raw_readings(spark, data_dir), "ts", "temperature", "day", ["machine_id"]
    )


CHART_LINE_DOWNSAMPLE_SQL = """
    SELECT DISTINCT machine_id, ts, temperature FROM raw_readings
    WHERE machine_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature)
    WINDOW d AS (PARTITION BY machine_id, CAST(ts AS DATE))
    QUALIFY 1 IN (rank() OVER (d ORDER BY ts, temperature), rank() OVER (d ORDER BY ts DESC, temperature DESC),
                  rank() OVER (d ORDER BY temperature, ts), rank() OVER (d ORDER BY temperature DESC, ts))"""


def chart_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units produced per product type."""
    return charts.compute_bar_totals(
        _read_raw_readings(spark, data_dir),
        "product_type",
        "units_produced",
        total_as="units",
    )


CHART_BAR_SQL = """
    SELECT product_type, count(*) AS row_count, CAST(coalesce(sum(units_produced), 0) AS BIGINT) AS units,
           CAST(row_number() OVER (ORDER BY units DESC, product_type) AS INTEGER) AS bar_position
    FROM raw_readings GROUP BY product_type"""


def chart_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine type's share of total downtime."""
    return charts.compute_category_shares(
        _read_raw_readings(spark, data_dir), "machine_type", "downtime_minutes"
    )


CHART_SHARE_SQL = """
    SELECT machine_type, minutes AS downtime_minutes, minutes / nullif(sum(minutes) OVER (), 0) AS share
    FROM (SELECT machine_type,
                 coalesce(sum(downtime_minutes) FILTER (isfinite(downtime_minutes) AND downtime_minutes > 0), 0)
                     AS minutes
          FROM raw_readings GROUP BY 1)"""


def chart_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of power usage with 20 equal-width bins."""
    return charts.histogram(_read_raw_readings(spark, data_dir), "power_usage")


CHART_HISTOGRAM_SQL = f"""
    WITH binned AS (
        SELECT power_usage AS x, {_bin_sql("power_usage")} AS bin FROM raw_readings WHERE isfinite(power_usage)),
    bins AS (
        SELECT CAST(unnest(range(if(low = high, 1, 20))) AS INTEGER) AS bin, low, high
        FROM (SELECT min(x) AS low, max(x) AS high FROM binned) WHERE low IS NOT NULL)
    SELECT bin, low + bin * (high - low) / 20 AS lower_edge, low + (bin + 1) * (high - low) / 20 AS upper_edge,
           count(x) AS value_count
    FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL"""


def chart_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20 by 20 density grid of temperature against vibration, with their correlation."""
    return charts.compute_density_grid(
        _read_raw_readings(spark, data_dir), "temperature", "vibration"
    )


CHART_SCATTER_SQL = f"""
    WITH points AS (
        SELECT temperature AS x, vibration AS y, {_bin_sql("temperature")} AS x_bin, {_bin_sql("vibration")} AS y_bin
        FROM raw_readings WHERE isfinite(temperature) AND isfinite(vibration))
    SELECT x_bin, y_bin, count(*) AS point_count, avg(x) AS mean_x, avg(y) AS mean_y,
           (SELECT corr(x, y) FROM points HAVING min(x) < max(x) AND min(y) < max(y)) AS correlation
    FROM points GROUP BY x_bin, y_bin"""


def chart_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of 200 readings per machine type."""
    points_df = _read_raw_readings(spark, data_dir).select(
        "machine_type", "machine_id", "ts", "temperature", "vibration"
    )
    return charts.sample_points(
        points_df.filter(all_finite(["temperature", "vibration"])),
        ["machine_type"],
        200,
    )


def chart_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of vibration per machine type."""
    return charts.compute_box_stats(
        _read_raw_readings(spark, data_dir), "machine_type", "vibration"
    )


CHART_BOX_SQL = """
    SELECT machine_type, count(*) AS value_count, min(vibration) AS minimum, quantile_cont(vibration, 0.25) AS q1,
           median(vibration) AS median, quantile_cont(vibration, 0.75) AS q3, max(vibration) AS maximum
    FROM raw_readings WHERE isfinite(vibration) GROUP BY 1"""


def chart_box_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics for all sensors and machine types in a single scan."""
    stats_df = charts.compute_approx_box_stats(
        _read_raw_readings(spark, data_dir), "machine_type", SENSOR_COLUMNS
    )
    return stats_df.withColumnRenamed("measure", "sensor")


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations per machine type."""
    correlations_df = charts.compute_correlations(
        _read_raw_readings(spark, data_dir), "machine_type", SENSOR_COLUMNS
    )
    return correlations_df.withColumnsRenamed(
        {"measure_a": "sensor_a", "measure_b": "sensor_b"}
    )


_SENSOR_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT machine_type, '{a}' AS sensor_a, '{b}' AS sensor_b, {a} AS a, {b} AS b FROM raw_readings"
    for a in SENSOR_COLUMNS
    for b in SENSOR_COLUMNS
    if a < b
)

SENSOR_CORRELATIONS_SQL = f"""
    SELECT machine_type, sensor_a, sensor_b, count(x) AS pair_count,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT *, isfinite(a) AND isfinite(b) AS usable, if(usable, a, NULL) AS x, if(usable, b, NULL) AS y
          FROM ({_SENSOR_PAIRS_SQL}))
    GROUP BY 1, 2, 3"""
