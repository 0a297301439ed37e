"""Business reports on sales, weather and factory operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import month_start
from tierforge.functions.numbers import (
    MONEY_TOTAL_TYPE,
    weighted_mode,
    finite_or_null,
    sum_or_zero,
)
from tierforge.functions.rows import all_not_null
from tierforge.functions.text import canonicalize
from tierforge.operators.ordering import SlicedOrder, top_n_per_group
from tierforge.operators.skew import join_lookup
from tierforge.operators.timeline import find_active_episodes, with_open_interval
from tierforge.queries.inputs import (
    CURRENT_BRONZE_SQL,
    CURRENT_READINGS_SQL,
    CURRENT_TRANSACTIONS_SQL,
    CURRENT_WEATHER_SQL,
    CUSTOMERS,
    SALES,
    read_current_readings,
    read_current_transactions,
    read_current_weather,
    latest_records_sql,
    read,
)
from tierforge.sources.frames import create_local_dataframe, union_all
from tierforge.sources.schemas import DOWN_STATUSES, MAINTENANCE


def revenue_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, units and revenue by the most frequent weather condition in the buyer's state that day.

    Both sides are pre-aggregated to one row per state and day, so a high-volume state cannot skew the join.
    """
    join_keys = ["state", "transaction_date"]
    weather_df = read_current_weather(spark, data_dir, *join_keys, "weather_condition")
    grouped_weather = weather_df.groupBy(
        canonicalize("state").alias("state"),
        "transaction_date",
        canonicalize("weather_condition").alias("sky"),
    )
    daily_weather_df = (
        grouped_weather.count()
        .groupBy(join_keys)
        .agg(weighted_mode("sky", "count").alias("sky"))
    )
    daily_sales_df = (
        read_current_transactions(spark, data_dir, *join_keys, "quantity", "amount")
        .groupBy(canonicalize("state").alias("state"), "transaction_date")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("revenue"),
        )
    )
    return (
        daily_sales_df.join(daily_weather_df, join_keys, "left")
        .groupBy("sky")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )


REVENUE_BY_WEATHER_SQL = f"""
    WITH observed AS (
        SELECT upper(trim(state, ' ')) AS place, transaction_date AS day, upper(trim(weather_condition, ' ')) AS sky,
               count(*) AS n
        FROM {CURRENT_WEATHER_SQL} WHERE weather_condition IS NOT NULL GROUP BY ALL),
    skies AS (SELECT place, day, first(sky ORDER BY n DESC, sky) AS sky FROM observed GROUP BY place, day)
    SELECT sky, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
    FROM {CURRENT_TRANSACTIONS_SQL} LEFT JOIN skies ON place = upper(trim(state, ' ')) AND day = transaction_date
    GROUP BY sky"""


def star_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's current state and by month, with state subtotals and a grand total.

    Facts are pre-aggregated by customer and month, so a hot key such as a catch-all customer cannot skew the join.
    """
    bronze_df = read(spark, data_dir, "bronze_transactions")
    customer_states_df = CUSTOMERS.rows_from(bronze_df).select(
        "customer_id", canonicalize("state").alias("state")
    )
    monthly_sales_df = (
        SALES.rows_from(bronze_df)
        .groupBy(
            "customer_id", month_start(F.col("transaction_date")).alias("month_start")
        )
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("revenue"))
    )
    is_state_rolled_up = F.grouping("state") == 1
    is_month_rolled_up = F.grouping("month_start") == 1
    grain = (
        F.when(is_state_rolled_up, "total")
        .when(is_month_rolled_up, "state")
        .otherwise("state_month")
    )
    aggregations = (
        sum_or_zero("transactions").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )
    # A rollup of empty input has no grand total. A placeholder row forces one and is filtered out of the other grains.
    placeholder_df = create_local_dataframe(spark, [(0,)], "transactions bigint")
    rollup_input_df = union_all(
        [
            monthly_sales_df.join(customer_states_df, "customer_id", "left"),
            placeholder_df,
        ]
    )
    report_df = rollup_input_df.rollup("state", "month_start").agg(
        grain.alias("grain"), *aggregations
    )
    report_df = report_df.filter(
        (F.col("transactions") > 0) | (F.col("grain") == "total")
    )
    return report_df.select(
        "grain", "state", "month_start", "transactions", "customers", "revenue"
    )


STAR_REVENUE_REPORT_SQL = f"""
    SELECT ['state_month', 'state', NULL, 'total'][grouping(state, month_start) + 1] AS grain, state, month_start,
           count(*) AS transactions, count(DISTINCT customer_id) AS customers,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
    FROM (SELECT f.customer_id, f.amount, upper(trim(c.state, ' ')) AS state,
                 CAST(date_trunc('month', f.transaction_date) AS DATE) AS month_start
          FROM {CURRENT_BRONZE_SQL} f
          LEFT JOIN {latest_records_sql("bronze_transactions", "customer_id")} c ON f.customer_id = c.customer_id)
    GROUP BY ROLLUP (state, month_start)"""


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each state."""
    sales_df = read_current_transactions(
        spark, data_dir, "state", "product_id", "amount"
    ).dropna()
    totals_df = sales_df.groupBy(
        canonicalize("state").alias("state"), "product_id"
    ).agg(F.sum("amount").alias("revenue"), F.count("*").alias("transactions"))
    top_products_df = top_n_per_group(
        totals_df,
        ["state"],
        [F.desc("revenue"), "product_id"],
        5,
        rank_as="product_rank",
    )
    return top_products_df.select(
        "state", "product_rank", "product_id", "revenue", "transactions"
    )


TOP_PRODUCTS_PER_STATE_SQL = f"""
    SELECT state, CAST(rank() OVER (PARTITION BY state ORDER BY revenue DESC, product_id) AS INTEGER) AS product_rank,
           product_id, revenue, transactions
    FROM (SELECT upper(trim(state, ' ')) AS state, product_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue,
                 count(*) AS transactions
          FROM {CURRENT_TRANSACTIONS_SQL} WHERE state IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
          GROUP BY 1, 2)
    QUALIFY product_rank <= 5"""


def production_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily output and defect rate by machine type and product type, using each reading's latest version."""
    count_columns = ["units_produced", "defects_detected"]
    checked_units, defects = (
        sum_or_zero(F.when(all_not_null(count_columns), F.col(name)))
        for name in count_columns
    )
    return (
        read_current_readings(
            spark, data_dir, "machine_type", "product_type", *count_columns
        )
        .groupBy(
            F.col("ts").cast("date").alias("reading_day"),
            "machine_type",
            "product_type",
        )
        .agg(
            F.count_distinct("machine_id").alias("machines"),
            sum_or_zero("units_produced").alias("units"),
            checked_units.alias("checked_units"),
            defects.alias("defects"),
            F.try_divide(defects, checked_units).alias("defect_rate"),
        )
    )


PRODUCTION_QUALITY_DAILY_SQL = f"""
    SELECT CAST(ts AS DATE) AS reading_day, machine_type, product_type, count(DISTINCT machine_id) AS machines,
           CAST(coalesce(sum(units_produced), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(units_produced) FILTER (defects_detected IS NOT NULL), 0) AS BIGINT) AS checked_units,
           CAST(coalesce(sum(defects_detected) FILTER (units_produced IS NOT NULL), 0) AS BIGINT) AS defects,
           defects / nullif(checked_units, 0) AS defect_rate
    FROM {CURRENT_READINGS_SQL} GROUP BY 1, 2, 3"""


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's downtime episodes with their start time, end time and total downtime."""
    status = F.col("status")
    readings_df = read_current_readings(
        spark, data_dir, "status", "downtime_minutes"
    ).filter(status.isNotNull())
    sum_exprs = {
        "readings": F.lit(1),
        "maintenance_readings": (status == MAINTENANCE).cast("int"),
        "downtime_minutes": finite_or_null("downtime_minutes"),
    }
    order = SlicedOrder(read(spark, data_dir, "raw_readings"), ["machine_id"], "ts")
    return find_active_episodes(
        readings_df, ["machine_id"], "ts", status.isin(DOWN_STATUSES), sum_exprs, order
    )


DOWNTIME_EPISODES_SQL = f"""
    WITH flagged AS (
        SELECT *, status IN ('Maintenance', 'Offline') AS down FROM {CURRENT_READINGS_SQL} WHERE status IS NOT NULL),
    runs AS (
        SELECT *, lead(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS next_ts,
               rank() OVER (PARTITION BY machine_id ORDER BY ts)
                   - rank() OVER (PARTITION BY machine_id, down ORDER BY ts) AS run
        FROM flagged)
    SELECT machine_id, min(ts) AS started_at, last(next_ts ORDER BY ts) AS resumed_at, count(*) AS readings,
           count(*) FILTER (status = 'Maintenance') AS maintenance_readings,
           coalesce(sum(downtime_minutes) FILTER (isfinite(downtime_minutes)), 0) AS downtime_minutes
    FROM runs WHERE down GROUP BY machine_id, run"""


def fault_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum downtime by production line and fault code, attributing it to the latest fault open at each reading."""
    downtime_df = read_current_readings(
        spark, data_dir, "status", "downtime_minutes"
    ).filter(F.col("status").isin(DOWN_STATUSES))
    faults_df = read(spark, data_dir, "machine_faults")
    attributed_df = with_open_interval(
        downtime_df,
        faults_df,
        "machine_id",
        "ts",
        "raised_at",
        "cleared_at",
        "fault_id",
        "fault",
    )
    machine_lines_df = read(spark, data_dir, "machine_lines").select(
        "machine_id", "line_no"
    )
    return (
        join_lookup(attributed_df, machine_lines_df, ["machine_id"])
        .groupBy("line_no", "fault.fault_code")
        .agg(
            F.count_distinct("fault.fault_id").alias("faults"),
            F.count("*").alias("down_readings"),
            sum_or_zero(finite_or_null("downtime_minutes")).alias("downtime_minutes"),
        )
    )


FAULT_DOWNTIME_SQL = f"""
    WITH charged AS (
        SELECT DISTINCT ON (r.machine_id, ts) r.machine_id, downtime_minutes, fault_id, fault_code
        FROM {CURRENT_READINGS_SQL} r LEFT JOIN machine_faults f
            ON r.machine_id = f.machine_id AND raised_at <= ts AND ts < coalesce(cleared_at, 'infinity')
        WHERE status IN ('Maintenance', 'Offline') ORDER BY raised_at DESC, fault_id DESC)
    SELECT line_no, fault_code, count(DISTINCT fault_id) AS faults, count(*) AS down_readings,
           coalesce(sum(downtime_minutes) FILTER (isfinite(downtime_minutes)), 0) AS downtime_minutes
    FROM charged LEFT JOIN machine_lines USING (machine_id) GROUP BY 1, 2"""
