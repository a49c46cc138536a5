"""Backtests that compare models with the naive last-week baseline on holdout weeks."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.forecasting.baselines import with_mean_fallback
from shelfcast.forecasting.holdout import Split
from shelfcast.forecasting.model import BoostingConfig, DemandModel
from shelfcast.forecasting.recursion import forecast_forward
from shelfcast.forecasting.training_set import TrainingSet, build_training_set
from shelfcast.functions.metrics import (
    absolute_error,
    beats,
    bias,
    improvement_pct,
    wape,
)
from shelfcast.functions.text import format_percent
from shelfcast.operators.features import TARGET, has_complete_features
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.running import with_rank
from shelfcast.sources.schemas import SKU_DATE_KEY
from shelfcast.sources.scratch import materialize, create_scratch_folder, scratch_scope

ROLLING_FOLDS = 3
MIN_CATEGORY_ROWS = 1000
TUNING_DEPTHS = (3, 6)
TUNING_RATE_PERCENTS = (5, 10)

_PREDICTION_COLUMNS = ("naive_pred", "model_pred")


def predict_holdout(
    split: Split, model: DemandModel, shown: Sequence[str] = ()
) -> DataFrame:
    """Return one-step-ahead predictions, using each holdout week's own features."""
    return model.predict(split.test, "model_pred").select(
        *SKU_DATE_KEY, TARGET, *shown, *_PREDICTION_COLUMNS
    )


def accuracy(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    prediction_col: str = "model_pred",
) -> DataFrame:
    """Compute pooled WAPE and bias for the baseline and the model, grouped by `group_cols`."""
    return predictions_df.groupBy(*group_cols).agg(
        F.count("*").alias("test_rows"),
        wape(TARGET, "naive_pred").alias("baseline_wape"),
        bias(TARGET, "naive_pred").alias("baseline_bias"),
        wape(TARGET, prediction_col).alias("model_wape"),
        bias(TARGET, prediction_col).alias("model_bias"),
    )


def build_backtest_report(split: Split, model: DemandModel) -> DataFrame:
    """Build a one-row report for a model fitted on `split.train`, comparing unrounded metrics."""
    metric_cols = ["baseline_wape", "baseline_bias", "model_wape", "model_bias"]
    baseline = with_mean_fallback("naive_pred", split.train)
    return accuracy(
        predict_holdout(split, model).withColumn("naive_pred", baseline)
    ).select(
        F.lit(model.name).alias("model_name"),
        F.lit(split.horizon).alias("horizon_weeks"),
        split.train.agg(F.count("*")).scalar().alias("train_rows"),
        "test_rows",
        split.cutoff_day.cast("string").alias("train_period_end"),
        *(F.bround(name, 4).alias(name) for name in metric_cols),
        beats("model_wape", "baseline_wape").alias("model_beats_baseline"),
        F.bround(improvement_pct("model_wape", "baseline_wape"), 2).alias(
            "wape_improvement_pct"
        ),
    )


def scorecard(report_df: DataFrame, model_ready: bool) -> DataFrame:
    """Format a backtest report as a scorecard for planners."""
    verdict = F.when(F.col("model_beats_baseline"), "beats baseline").otherwise(
        "below baseline"
    )
    return report_df.select(
        F.lit(model_ready).alias("model_ready"),
        format_percent(F.col("model_wape") * 100).alias("model_wape_text"),
        format_percent(F.col("baseline_wape") * 100).alias("baseline_wape_text"),
        format_percent(F.col("wape_improvement_pct")).alias("improvement_text"),
        verdict.alias("verdict"),
        "horizon_weeks",
        "train_period_end",
        "train_rows",
        "test_rows",
    )


def forecast_vs_actual(features_df: DataFrame, model: DemandModel | None) -> DataFrame:
    """Return weekly actuals, baseline and fitted values. Fitted values are null without a model."""
    if model is None:
        scored_df = features_df.withColumn("ml_forecast", F.lit(None).cast("double"))
    else:
        # Score warm-up weeks with zero-filled features, then mask them, to evaluate the input once.
        filled_df = features_df.withColumn("_is_warm", has_complete_features()).fillna(
            0, list(model.features)
        )
        fitted = F.when(F.col("_is_warm"), F.col("ml_forecast"))
        scored_df = model.predict(filled_df, "ml_forecast").withColumn(
            "ml_forecast", fitted
        )
    return scored_df.select(*SKU_DATE_KEY, TARGET, "naive_pred", "ml_forecast")


def recursive_backtest(split: Split, model: DemandModel) -> DataFrame:
    """Forecast the holdout recursively from the cutoff, as in production, and join actual sales."""
    origins_df = split.rows.filter(F.col("date") == split.cutoff_day)
    origins_df = origins_df.withColumn("naive_pred", F.col(TARGET).cast("double"))
    return (
        forecast_forward(origins_df, model, split.horizon, shown=["naive_pred"])
        .join(split.test.select(*SKU_DATE_KEY, TARGET), list(SKU_DATE_KEY))
        .select(*SKU_DATE_KEY, "step", TARGET, "naive_pred", "forecast")
    )


def rolling_origin_backtest(
    split: Split, boosting: BoostingConfig, n_folds: int = ROLLING_FOLDS
) -> DataFrame:
    """Refit and predict on `split` and the preceding splits. Fold 1 is the most recent."""
    splits = [split]
    while len(splits) < n_folds:
        splits.append(splits[-1].previous())

    def run_fold(fold_id: int, fold: Split) -> DataFrame:
        predictions_df = predict_holdout(fold, boosting.fit(fold.train))
        return predictions_df.select(
            F.lit(fold_id).alias("fold"), fold.cutoff_day.alias("cutoff"), "*"
        )

    actions = [
        partial(run_fold, fold_id, fold) for fold_id, fold in enumerate(splits, start=1)
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(split.rows.sparkSession, actions)
    )


def category_backtest(
    split: Split, boosting: BoostingConfig, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Backtest per-category models, falling back to a global model below `min_rows` training rows.

    Each model is a distributed fit on its category's partition, so category size isn't limited.
    Predictions are written right after each fit, so the number of categories isn't limited either.
    """
    spark = split.rows.sparkSession
    scratch_dir = create_scratch_folder(split.rows.sparkSession)
    counts_df = split.train.filter(F.isnotnull("category")).groupBy("category").count()
    eligible_df = materialize(
        counts_df.filter(F.col("count") >= min_rows).select("category")
    )
    scope_ids_df = materialize(with_rank(eligible_df, ["category"], "scope"))
    scoped_df = join_lookup(
        split.rows, scope_ids_df, "category", "sku_id", "left"
    ).fillna({"scope": 0})
    scoped_df.write.partitionBy("scope").parquet((scratch_dir / "rows").path)

    def run_scope(scope: int) -> None:
        partition_dir = scratch_dir / "rows" / f"scope={scope}"
        partition_dir.create()
        scope_split = replace(
            split, rows=spark.read.schema(split.rows.schema).parquet(partition_dir.path)
        )
        model = boosting.fit(scope_split.train if scope else split.train)
        predictions_df = model.predict(scope_split.test, "model_pred")
        model_scope = F.lit("category" if scope else "global").alias("model_scope")
        output_df = predictions_df.select(
            *SKU_DATE_KEY, "category", model_scope, TARGET, *_PREDICTION_COLUMNS
        )
        output_df.write.parquet((scratch_dir / "predictions" / str(scope)).path)

    run_concurrently(
        spark, (partial(run_scope, scope) for scope in range(scope_ids_df.count() + 1))
    )
    return spark.read.parquet(
        (scratch_dir / "predictions").path, recursiveFileLookup=True
    )


def tune_hyperparameters(
    split: Split,
    boosting: BoostingConfig,
    depths: Sequence[int] = TUNING_DEPTHS,
    rate_percents: Sequence[int] = TUNING_RATE_PERCENTS,
) -> DataFrame:
    """Grid search depth and learning rate on the last training weeks, leaving the holdout unused."""
    validation = split.previous()

    def evaluate(training_set: TrainingSet, depth: int, rate_pct: int) -> DataFrame:
        candidate = replace(boosting, max_depth=depth, learning_rate=rate_pct / 100)
        return accuracy(
            predict_holdout(validation, candidate.fit_condensed(training_set))
        ).select(
            F.lit(depth).alias("max_depth"),
            F.lit(rate_pct).alias("rate_pct"),
            F.lit(training_set.n_rows).cast("bigint").alias("fit_rows"),
            F.col("test_rows").alias("validation_rows"),
            "baseline_wape",
            "model_wape",
        )

    with scratch_scope():
        training_set = build_training_set(validation.train, boosting.features)
        actions = [
            partial(evaluate, training_set, *params)
            for params in product(depths, rate_percents)
        ]
        scores_df = reduce(
            DataFrame.unionByName, run_concurrently(split.rows.sparkSession, actions)
        )
    rank_window = Window.orderBy(
        F.asc_nulls_last("model_wape"), "max_depth", "rate_pct"
    )
    return scores_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def compute_learning_curve(split: Split, boosting: BoostingConfig) -> DataFrame:
    """Compute validation MAE on the last training weeks after each boosting iteration.

    `is_production` flags the configured number of trees.
    """
    validation = split.previous()
    model = boosting.fit(validation.train)
    errors = F.lit(model.errors_by_size(validation.test)).cast("array<double>")
    baseline_df = validation.test.agg(
        F.avg(absolute_error(TARGET, "naive_pred")).alias("naive_mae")
    )
    curve_df = baseline_df.select(
        F.posexplode(errors).alias("n_trees", "model_mae"), "naive_mae"
    )
    n_trees = F.col("n_trees") + 1
    return curve_df.withColumns(
        {"n_trees": n_trees, "is_production": n_trees == boosting.n_trees}
    )
