"""Forecast monthly uploads per channel, which determine the quota a crawl needs."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    col,
    expr,
    lit,
    posexplode,
    when,
)

from viewledger.analytics.activity import upload_series
from viewledger.functions.times import shift_month
from viewledger.session import materialize

_SMOOTHING_FACTORS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# At a constant (Poisson) upload rate, variance equals the mean. These variance-to-mean ratios
# separate steady channels, drifting channels, and channels that started or stopped uploading.
_DISPERSION_THRESHOLDS = (2, 8)


def forecast_uploads(
    videos: DataFrame, first_month: date, history_months: int = 9, horizon: int = 3
) -> DataFrame:
    """Return forecast and actual uploads for `horizon` months starting at `first_month`.

    The forecast is the exponentially smoothed level of the preceding `history_months`. Steady
    channels need a low smoothing factor and changing channels a high one, so channels are grouped
    into dispersion classes, and each class uses the factor with the lowest backtest error.
    Channels with no uploads in the history window are excluded.
    """
    horizon_end = shift_month(first_month, horizon)
    channels = materialize(
        upload_series(videos, horizon_end, history_months + horizon)
        .select(
            "channelid",
            F.slice("series", 1, history_months).alias("past"),
            F.slice("series", history_months + 1, horizon).alias("future"),
        )
        .filter(array_max("past") > 0)
        .withColumn("pace_class", _dispersion_class(history_months))
    )
    level = lit(0.0)
    for pace_class, products in _cross_products(channels, history_months).items():
        errors = [
            _backtest_error(products, alpha, horizon) for alpha in _SMOOTHING_FACTORS
        ]
        weights = _smoothing_weights(
            _SMOOTHING_FACTORS[np.argmin(errors)], history_months
        ).tolist()
        smoothed = sum(
            weight * col("past")[month] for month, weight in enumerate(weights)
        )
        level = when(col("pace_class") == pace_class, smoothed).otherwise(level)
    return channels.select("*", posexplode("future").alias("step", "actual")).select(
        "channelid",
        add_months(lit(shift_month(first_month, 0)), "step").alias("month"),
        "actual",
        level.alias("forecast"),
    )


def _dispersion_class(history_months: int) -> Column:
    """Count the dispersion thresholds that a channel's variance-to-mean ratio exceeds."""
    mean = aggregate("past", lit(0.0), lambda acc, x: acc + x) / history_months
    sum_squares = aggregate("past", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    variance = (sum_squares - history_months * mean * mean) / max(history_months - 1, 1)
    return sum(
        (variance > threshold * mean).cast("int")
        for threshold in _DISPERSION_THRESHOLDS
    )


def _smoothing_weights(alpha: float, months: int) -> np.ndarray:
    """Return weights that sum to 1 and decay by a factor of `1 - alpha` per month of age."""
    weights = (1 - alpha) ** np.arange(months)[::-1]
    return weights / weights.sum()


def _cross_products(channels: DataFrame, history_months: int) -> dict[int, np.ndarray]:
    """Compute the cross-product (Gram) matrix of monthly uploads for each dispersion class.

    The squared error of any linear forecast can be derived from this matrix, so one pass over the
    data is enough to evaluate all smoothing factors.
    """
    months = range(history_months)
    sums_sql = ", ".join(
        f"sum(double(past[{i}]) * past[{j}])" for i in months for j in months
    )
    rows = channels.groupBy("pace_class").agg(expr(f"array({sums_sql})")).collect()
    return {
        pace_class: np.reshape(flat, (history_months, history_months))
        for pace_class, flat in rows
    }


def _backtest_error(products: np.ndarray, alpha: float, horizon: int) -> float:
    """Return the total squared error of a rolling-origin backtest over the history window."""
    history_months, error = len(products), 0.0
    for origin in range(1, history_months):
        for target in range(origin, min(origin + horizon, history_months)):
            error_weights = np.zeros(history_months)
            error_weights[:origin], error_weights[target] = (
                _smoothing_weights(alpha, origin),
                -1.0,
            )
            error += error_weights @ products @ error_weights
    return error
