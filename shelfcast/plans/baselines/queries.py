"""Queries for the holdout split and baseline forecasts that require no training."""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.forecasting.holdout import prepare_model_rows, time_split
from shelfcast.forecasting.model import build_linear_model
from shelfcast.operators.features import build_features, drop_warmup
from shelfcast.operators.weekly import get_latest_week_per_sku, weekly_demand_from_raw
from shelfcast.sources.inputs import Inputs

# Planner heuristic: a weighted average of recent weeks, minus one unit so slow movers decay to zero.
RULE_WEIGHTS = {"lag_1": 0.25, "lag_2": 0.125, "lag_4": 0.125, "roll_mean_4": 0.5}
RULE_INTERCEPT = -1.0


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks with complete features, with the last six held out as `test`."""
    return (
        time_split(prepare_model_rows(_load_weekly_demand(spark, data_dir)))
        .labelled()
        .drop("naive_pred")
    )


def _load_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_demand_from_raw(Inputs(spark, data_dir).sales)
