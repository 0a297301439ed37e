"""Per-state least squares regression of purchase quantity on daily temperature and precipitation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_EXAMPLES = 10

# The two regressors are treated as collinear if one minus their squared correlation is below this threshold.
COLLINEARITY_TOLERANCE = 1e-12

_STATE_DAY_KEYS = ["state", "transaction_date"]


def fit_weather_effects(
    transactions_df: DataFrame, weather_df: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Solve the normal equations for all states at once. Coefficients are null if there is no unique solution.

    Purchases in the same state and day share the same weather, so they are pre-aggregated to a count and a sum
    before the join. This leaves one row per state and day, regardless of transaction volume.
    """
    purchases = transactions_df.filter(F.col("quantity") > 0).groupBy(_STATE_DAY_KEYS)
    purchases = purchases.agg(
        F.count("*").alias("n"), F.sum(F.col("quantity").cast("double")).alias("bought")
    )
    daily_df = purchases.join(
        weather_df.groupBy(_STATE_DAY_KEYS).agg(
            _exact_mean("temperature").alias("t"),
            _exact_mean("precipitation").alias("p"),
        ),
        _STATE_DAY_KEYS,
    )

    n = F.col("n")
    state_window = Window.partitionBy("state")
    totals = {"t": n * F.col("t"), "p": n * F.col("p"), "q": F.col("bought")}
    daily_df = daily_df.dropna(subset=["t", "p"]).withColumns(
        {
            f"mean_{name}": F.sum(total).over(state_window)
            / F.sum(n).over(state_window)
            for name, total in totals.items()
        }
    )
    dt = F.col("t") - F.col("mean_t")
    dp = F.col("p") - F.col("mean_p")
    dq = F.col("bought") - n * F.col("mean_q")
    tt, pp, tp, tq, pq = (
        F.sum(term)
        for term in (n * dt * dt, n * dp * dp, n * dt * dp, dt * dq, dp * dq)
    )
    both_vary = (F.min("t") < F.max("t")) & (F.min("p") < F.max("p"))
    determinant = F.when(
        both_vary & (tt * pp - tp * tp > COLLINEARITY_TOLERANCE * tt * pp),
        tt * pp - tp * tp,
    )
    temperature_coef = (pp * tq - tp * pq) / determinant
    precipitation_coef = (tt * pq - tp * tq) / determinant
    intercept = (
        F.first("mean_q")
        - temperature_coef * F.first("mean_t")
        - precipitation_coef * F.first("mean_p")
    )
    coefficients_df = daily_df.groupBy("state").agg(
        F.sum(n).alias("examples"),
        intercept.alias("intercept"),
        temperature_coef.alias("temperature_effect"),
        precipitation_coef.alias("precipitation_effect"),
    )
    return coefficients_df.filter(F.col("examples") >= min_examples)


def _exact_mean(col_name: str) -> Column:
    """Average values with two decimal places as a ratio of integers, so equal means yield identical doubles."""
    return F.try_divide((F.sum(col_name) * 100).cast("double"), F.count(col_name) * 100)
