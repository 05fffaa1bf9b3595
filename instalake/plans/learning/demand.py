"""Forecasting daily applications per brand.

Most brands have too little data to estimate their own weekly seasonality or trend, so both are fitted on all brands
combined. Each brand's forecast is that pooled curve scaled by the brand's recent share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    isnotnull,
    lit,
    posexplode,
)

from instalake.operators.decisions import with_catalog
from instalake.sources.datasets import read_tables
from instalake.workspace import materialize

# Per-day exponential decay factor for estimating a brand's share.
DAILY_DECAY = 0.95
# Per-day decay factor for the pooled trend and seasonality, which change more slowly.
CURVE_DECAY = 0.985


def daily_demand(applications: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count applications by `day` and `brand`. The brand is null for smartphones missing from the catalog."""
    enriched = with_catalog(applications, catalog)
    return enriched.groupBy(col("received_at").cast("date").alias("day"), "brand").agg(
        count("*").alias("actual")
    )


def forecast_demand(demand: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Forecast `days` days from `start_date` for each known brand, using all earlier days weighted by recency."""
    history = demand.where(isnotnull("brand") & (col("day") < start_date)).withColumn(
        "age", datediff(lit(start_date), "day")
    )
    totals = dict(history.groupBy("age").agg(F.sum("actual")).collect())
    history_days = max(totals, default=1)
    ages = np.arange(history_days, 0, -1)
    curve = _fit_seasonal_trend(
        np.array([totals.get(age, 0) for age in ages], dtype=float), days
    )

    weighted = F.sum(col("actual") * F.pow(DAILY_DECAY, "age"))
    shares = history.groupBy("brand").agg(
        (weighted / float(curve[:history_days] @ DAILY_DECAY**ages)).alias("share")
    )
    future = shares.select(
        "brand",
        "share",
        posexplode(lit(curve[history_days:].tolist())).alias("offset", "level"),
    )
    # The median minimizes absolute error; for counts it is an integer that tends to lie just below the mean.
    median = floor(col("share") * col("level") + 1 / 3).cast("double")
    return future.select(
        "brand",
        date_add(lit(start_date), col("offset")).alias("forecast_date"),
        median.alias("forecast"),
    )


def backtest_demand(
    applications: DataFrame, catalog: DataFrame, days: int = 14
) -> DataFrame:
    """Hold out the last `days` days, forecast them from earlier data, and return forecasts alongside actuals."""
    demand = materialize(daily_demand(applications, catalog))
    end_date = demand.agg(F.max("day")).first()[0] or date.today()
    forecasts = forecast_demand(demand, end_date - timedelta(days=days - 1), days)
    joined = forecasts.join(
        demand.withColumnRenamed("day", "forecast_date"),
        ["brand", "forecast_date"],
        "left",
    )
    return joined.select(
        "brand", "forecast_date", coalesce("actual", lit(0)).alias("actual"), "forecast"
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the per-brand forecast on the latest two weeks."""
    return backtest_demand(*read_tables(spark, data_dir, "applications", "smartphones"))


def _fit_seasonal_trend(totals: np.ndarray, days_ahead: int) -> np.ndarray:
    """Fit an exponential trend with multiplicative weekday seasonality to `totals` and extend it by `days_ahead`."""
    steps = np.arange(-len(totals), days_ahead)
    trend = np.exp(np.clip(steps * _weekly_growth(totals) / 7, -50, 50))
    weekdays = steps[: len(totals)] % 7
    weights = CURVE_DECAY ** -steps[: len(totals)]
    observed, expected = (
        np.bincount(weekdays, weights * level, 7)
        for level in (totals, trend[: len(totals)])
    )
    # Smooth towards the average day with a pseudocount of one application to keep every weekday factor positive.
    seasonality = (observed + 1) / (
        expected + expected.sum() / max(observed.sum(), 1.0)
    )
    return trend * seasonality[steps % 7]


def _weekly_growth(totals: np.ndarray) -> float:
    """Estimate weekly log growth as the weighted median of the slopes at lags of 1, 2, 4, ... weeks.

    The median makes the estimate robust to a single outlier week.
    """
    log_totals = np.log1p(totals[len(totals) % 7 :].reshape(-1, 7).sum(axis=1))[::-1]
    if len(log_totals) < 4:
        return 0.0
    lags = [2**power for power in range((len(log_totals) - 1).bit_length())]
    slopes = np.concatenate(
        [(log_totals[:-lag] - log_totals[lag:]) / lag for lag in lags]
    )
    weights = np.concatenate(
        [lag * CURVE_DECAY ** (7 * np.arange(lag, len(log_totals))) for lag in lags]
    )
    order = np.argsort(slopes)
    return slopes[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
