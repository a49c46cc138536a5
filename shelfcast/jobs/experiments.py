"""Publish backtest predictions and accuracy metrics."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.backtest import (
    accuracy,
    build_backtest_report,
    predict_holdout,
)
from shelfcast.forecasting.baselines import with_mean_fallback
from shelfcast.forecasting.holdout import Split
from shelfcast.forecasting.model import DemandModel
from shelfcast.operators.features import TARGET
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import BACKTEST_REPORT, SKU_DATE_KEY
from shelfcast.sources.sinks import write_csv, write_json_report, write_parquet
from shelfcast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
ACCURACY = "accuracy"


def publish_backtest(
    predictions_df: DataFrame,
    output: Folder,
    by: Sequence[str] = (),
    predicted: str = "model_pred",
) -> DataFrame:
    """Write predictions and report WAPE and bias for the model and baseline per `by` group."""
    with VersionedFolder(output).publish("backtest") as run_folder:
        published_df = write_parquet(predictions_df, run_folder / PREDICTIONS)
        write_csv(accuracy(published_df, by, predicted), run_folder / ACCURACY)
    log.info("wrote the backtest's accuracy to %s", (run_folder / ACCURACY).path)
    return published_df


def publish_seasonal_backtest(
    split: Split, model: DemandModel, output: Folder
) -> DataFrame:
    """Write predictions for a `full_week_split` and accuracy against naive and seasonal baselines.

    The JSON report uses the seasonal baseline.
    """
    predictions_df = predict_holdout(split, model, shown=["seasonal_pred"]).select(
        *SKU_DATE_KEY,
        split.cutoff_day.alias("cutoff"),
        TARGET,
        "naive_pred",
        with_mean_fallback("seasonal_pred", split.train).alias("seasonal_pred"),
        "model_pred",
    )
    seasonal_split = replace(
        split, rows=split.rows.withColumn("naive_pred", F.col("seasonal_pred"))
    )
    with VersionedFolder(output).publish("backtest") as run_folder:
        published_df = write_parquet(predictions_df, run_folder / PREDICTIONS)
        baseline_cols = ["naive_pred", "seasonal_pred"]
        unpivoted_df = published_df.unpivot(
            [TARGET, "model_pred"], baseline_cols, "baseline", "naive_pred"
        )
        write_csv(accuracy(unpivoted_df, ["baseline"]), run_folder / ACCURACY)
        write_json_report(
            build_backtest_report(seasonal_split, model),
            run_folder / BACKTEST_REPORT.name,
        )
    log.info("wrote the backtest to %s", run_folder.path)
    return published_df
