"""Prediction intervals for next week's demand, used to size safety stock.

Relative errors are larger for slow-moving and volatile SKUs than for fast-moving and stable ones.
Training weeks are therefore grouped into bands by demand level and volatility, and each band's
interval comes from the percentiles of its relative errors. This needs only a single aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_lower
from shelfcast.operators.features import TARGET

COVERAGE = 0.8

# Each band's interval is smoothed towards its neighbourhood average, weighted as this many rows.
NEIGHBOUR_WEIGHT_ROWS = 20

_N_VOLATILITY_BUCKETS = 3
# Enough log2 buckets to cover the largest possible unit count.
_N_LEVEL_BUCKETS = 66
_DECAY_PER_BAND = 0.25
_PERCENTILE_ACCURACY = 1000


def _expected_demand() -> Column:
    return (F.col("lag_1") + 2 * F.col("roll_mean_4")) / 3


def _band_id() -> Column:
    """Combine the log2 demand bucket and one of three volatility buckets into a band ID."""
    level_bucket = F.floor(F.log2(_expected_demand() * 4 + 1))
    volatility = F.col("roll_std_4") / F.pow(F.col("roll_mean_4") + 1, 0.7)
    return (
        level_bucket * _N_VOLATILITY_BUCKETS
        + F.least(F.floor(volatility * 2), F.lit(2))
    ).cast("int")


@dataclass(frozen=True)
class DemandIntervals:
    """Lower and upper relative error bounds for each band."""

    by_band: Sequence[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `lower_units` and `upper_units` columns."""
        error_bounds = F.lit(list(self.by_band))[_band_id()]
        lower, upper = (
            clip_lower(_expected_demand() + error_bounds[i] * (_expected_demand() + 1))
            for i in (0, 1)
        )
        return df.withColumns({"lower_units": lower, "upper_units": upper})


def fit_intervals(train_df: DataFrame, coverage: float = COVERAGE) -> DemandIntervals:
    """Fit prediction intervals that cover a `coverage` fraction of the training weeks.

    Bands with fewer observations are smoothed more strongly towards their neighbours.
    """
    tail_prob = (1 - coverage) / 2
    relative_error = (F.col(TARGET) - _expected_demand()) / (_expected_demand() + 1)
    quantiles = F.percentile_approx(
        "miss", [tail_prob, 1 - tail_prob], _PERCENTILE_ACCURACY
    )
    errors_df = train_df.select(_band_id().alias("band"), relative_error.alias("miss"))
    n_bands = _N_LEVEL_BUCKETS * _N_VOLATILITY_BUCKETS
    counts = np.zeros((n_bands, 1))
    bounds = np.zeros((n_bands, 2))
    for band, *stats in (
        errors_df.groupBy("band").agg(F.count("*"), quantiles).collect()
    ):
        counts[band], bounds[band] = stats
    if not counts.any():
        return DemandIntervals(bounds.tolist())
    distance = sum(
        abs(axis - axis[:, None])
        for axis in divmod(np.arange(n_bands), _N_VOLATILITY_BUCKETS)
    )
    kernel = _DECAY_PER_BAND**distance
    neighbour_bounds = kernel @ (counts * bounds) / (kernel @ counts)
    smoothed_bounds = (counts * bounds + NEIGHBOUR_WEIGHT_ROWS * neighbour_bounds) / (
        counts + NEIGHBOUR_WEIGHT_ROWS
    )
    return DemandIntervals(smoothed_bounds.tolist())
