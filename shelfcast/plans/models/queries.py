"""Queries to train, explain, backtest and apply the gradient-boosted demand model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.forecasting import backtest
from shelfcast.forecasting.holdout import (
    Split,
    full_week_split,
    prepare_model_rows,
    time_split,
)
from shelfcast.forecasting.intervals import fit_intervals
from shelfcast.forecasting.model import BoostingConfig, try_load_model
from shelfcast.jobs.experiments import publish_backtest, publish_seasonal_backtest
from shelfcast.operators import features
from shelfcast.operators.cleaning import clean_products, clean_sales, clean_stock
from shelfcast.operators.enrichment import join_products
from shelfcast.operators.weekly import (
    get_latest_week_per_sku,
    weekly_demand_from_raw,
    aggregate_raw_weekly_sales,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import BACKTEST_REPORT, FEATURE_IMPORTANCE, SKU_DATE_KEY
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.sinks import read_json_report, write_csv, write_json_report


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for each holdout week, fitted on the training weeks."""
    split = _split(spark, data_dir)
    intervals = fit_intervals(split.train).predict(split.test)
    return intervals.select(
        *SKU_DATE_KEY, features.TARGET, "lower_units", "upper_units"
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each of the last six weeks one step ahead with a model trained on earlier weeks."""
    split = _split(spark, data_dir)
    return backtest.predict_holdout(split, BoostingConfig().fit(split.train))


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the naive last-week baseline on the holdout and write a JSON report."""
    split = _split(spark, data_dir)
    report = backtest.build_backtest_report(split, BoostingConfig().fit(split.train))
    report_dir = create_scratch_folder(spark) / BACKTEST_REPORT.name
    write_json_report(report, report_dir)
    return read_json_report(report_dir, BACKTEST_REPORT)


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six weeks recursively from the holdout cutoff and report accuracy per step."""
    split = _split(spark, data_dir)
    predictions = backtest.recursive_backtest(split, BoostingConfig().fit(split.train))
    return publish_backtest(
        predictions, create_scratch_folder(spark), by=["step"], predicted="forecast"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest from three successive cutoffs and report accuracy per fold."""
    predictions = backtest.rolling_origin_backtest(
        _split(spark, data_dir), BoostingConfig()
    )
    return publish_backtest(
        predictions, create_scratch_folder(spark), by=["fold", "cutoff"]
    )


def category_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with a separate model for each large category and report accuracy per category."""
    products = clean_products(Inputs(spark, data_dir).products)
    weekly = join_products(_load_weekly_demand(spark, data_dir), products, ["category"])
    predictions = backtest.category_backtest(
        time_split(prepare_model_rows(weekly)), BoostingConfig()
    )
    return publish_backtest(predictions, create_scratch_folder(spark), by=["category"])


def promo_feature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model with additional campaign, holiday and previous-week promotion features."""
    inputs = Inputs(spark, data_dir)
    weekly = features.build_weekly_demand_with_promotions(
        clean_sales(inputs.sales), inputs.calendar
    )
    split = time_split(prepare_model_rows(weekly))
    model = BoostingConfig(
        features=features.FEATURES + features.PROMOTION_FEATURES
    ).fit(split.train)
    predictions = backtest.predict_holdout(
        split, model, shown=features.PROMOTION_FEATURES
    )
    return publish_backtest(predictions, create_scratch_folder(spark))


def stockout_adjusted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model trained without stockout weeks, whose sales understate demand."""
    stock = clean_stock(Inputs(spark, data_dir).stock)
    weekly_features = features.build_stockout_adjusted_features(
        _load_weekly_demand(spark, data_dir), stock
    )
    split = time_split(materialize(features.drop_warmup(weekly_features)))
    model = BoostingConfig().fit(split.train.filter("NOT out_of_stock"))
    output_cols = [
        features.TARGET,
        *features.HISTORY_FEATURES,
        "naive_pred",
        "model_pred",
    ]
    predictions = model.predict(split.test, "model_pred").select(
        *SKU_DATE_KEY, "out_of_stock", *output_cols
    )
    return publish_backtest(
        predictions, create_scratch_folder(spark), by=["out_of_stock"]
    )


def full_week_backtest(
    spark: SparkSession, data_dir: str, season_lag: int = 52
) -> DataFrame:
    """Backtest against the naive and seasonal naive baselines, excluding the final partial week."""
    split = full_week_split(clean_sales(Inputs(spark, data_dir).sales), season_lag)
    return publish_seasonal_backtest(
        split, BoostingConfig().fit(split.train), create_scratch_folder(spark)
    )


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two learning rates on the six weeks before the holdout."""
    return backtest.tune_hyperparameters(_split(spark, data_dir), BoostingConfig())


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation error per boosting iteration to show the effect of using fewer trees."""
    return backtest.compute_learning_curve(_split(spark, data_dir), BoostingConfig())


def _load_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_demand_from_raw(Inputs(spark, data_dir).sales)


def _split(spark: SparkSession, data_dir: str) -> Split:
    return time_split(prepare_model_rows(_load_weekly_demand(spark, data_dir)))
