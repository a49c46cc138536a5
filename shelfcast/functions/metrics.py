"""Forecast accuracy metrics. Aggregates ignore rows where the actual or the prediction is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import is_true


def absolute_error(actual_col: str, prediction_col: str) -> Column:
    """Return the absolute error for each row."""
    return F.abs(F.col(actual_col) - F.col(prediction_col))


def wape(actual_col: str, prediction_col: str) -> Column:
    """Return total absolute error divided by total absolute demand, or null if demand is zero."""
    demand = F.when(F.col(prediction_col).isNotNull(), F.abs(actual_col))
    return F.try_divide(
        F.sum(absolute_error(actual_col, prediction_col)), F.sum(demand)
    )


def bias(actual_col: str, prediction_col: str) -> Column:
    """Return the mean signed error. Positive values indicate over-forecasting."""
    return F.avg(F.col(prediction_col) - F.col(actual_col))


def beats(error_col: str, baseline_error_col: str) -> Column:
    """Return whether the error is strictly below the baseline error, or false if either is null."""
    return is_true(F.col(error_col) < F.col(baseline_error_col))


def improvement_pct(error_col: str, baseline_error_col: str) -> Column:
    """Return the percentage reduction from the baseline error, or null if that is zero or null."""
    return (1 - F.try_divide(error_col, baseline_error_col)) * 100
