"""A global regression model that predicts weekly units for all SKUs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.boosting import GRADIENT_PER_RESIDUAL, HistogramRegressor
from shelfcast.forecasting.training_set import (
    WEIGHT_COL,
    TrainingSet,
    build_training_set,
)
from shelfcast.functions.numbers import clip_lower
from shelfcast.operators.features import FEATURES, TARGET
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

MAX_BINS = 255

_FEATURES_COL = "_features"
_PREDICTION_COL = "_prediction"
_FIT_CACHE_SIZE = 16


@dataclass(frozen=True)
class DemandModel:
    """A common interface to an MLlib pipeline of either boosted trees or a fixed linear rule."""

    pipeline: PipelineModel

    @property
    def trees(self) -> GBTRegressionModel | None:
        """The boosted tree ensemble, or None for a linear rule."""
        last_stage = self.pipeline.stages[-1]
        return last_stage if isinstance(last_stage, GBTRegressionModel) else None

    @property
    def features(self) -> Sequence[str]:
        """The feature columns that the model may read."""
        if not self.trees:
            return FEATURES
        assembler, _ = self.pipeline.stages
        return assembler.getInputCols()

    @property
    def name(self) -> str:
        """A description of the fitted model, for use in reports."""
        if not (trees := self.trees):
            return "fixed linear rule"
        return (
            f"MLlib gradient-boosted trees ({trees.getNumTrees} trees, "
            f"depth {trees.getMaxDepth()}, "
            f"learning rate {trees.getStepSize() * GRADIENT_PER_RESIDUAL})"
        )

    def predict_unfloored(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the raw prediction, which may be negative, as `output_col`."""
        return self.pipeline.transform(df).select(
            *df.columns, F.col(_PREDICTION_COL).alias(output_col)
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted units as `output_col`, clipping negative values to 0."""
        return self.predict_unfloored(df, output_col).withColumn(
            output_col, clip_lower(F.col(output_col))
        )

    def errors_by_size(self, df: DataFrame) -> list[float]:
        """Return the mean absolute error of unclipped predictions after each boosting iteration."""
        if not self.trees or df.isEmpty():
            return []
        assembled_df = PipelineModel(self.pipeline.stages[:-1]).transform(df)
        return self.trees.evaluateEachIteration(
            assembled_df.withColumn(WEIGHT_COL, F.lit(1)), "absolute"
        )

    def save(self, folder: Folder) -> None:
        """Save the model to `folder`, which must not already exist."""
        self.pipeline.write().session(folder.spark).save(folder.path)


def load_model(folder: Folder) -> DemandModel:
    """Load a model saved by `DemandModel.save`."""
    return DemandModel(PipelineModel.read().session(folder.spark).load(folder.path))


def try_load_model(folder: Folder) -> DemandModel | None:
    """Load an optional model for reporting, returning None if it is missing or corrupt."""
    try:
        return load_model(folder)
    except Exception as error:
        log.warning(
            "no usable model in %s: %s", folder.path, str(error).partition("\n")[0]
        )
        return None


def build_linear_model(
    weights: Mapping[str, float], intercept: float = 0.0
) -> DemandModel:
    """Build a linear model from fixed feature weights, without fitting."""
    if unknown_features := set(weights) - set(FEATURES):
        raise ValueError(f"not features: {', '.join(sorted(unknown_features))}")
    terms = [f"{float(weight)!r}D * {name}" for name, weight in weights.items()]
    formula = " + ".join([*terms, f"{float(intercept)!r}D"])
    transformer = SQLTransformer(
        statement=f"SELECT *, {formula} AS {_PREDICTION_COL} FROM __THIS__"
    )
    return DemandModel(PipelineModel([transformer]))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees with squared error loss.

    All `n_trees` are always trained: holdout error falls slowly, with plateaus of dozens of
    trees, so early stopping would reduce accuracy. Nearly every tree level triggers a Spark job,
    so fitting takes minutes unless the data fits in a single partition.
    """

    n_trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    min_rows_per_leaf: int = 20
    features: tuple[str, ...] = FEATURES

    def fit(self, train_df: DataFrame) -> DemandModel:
        """Fit on all rows of `train_df`, falling back to a naive lag-1 forecast if it is empty.

        Fitted models are cached by training data and config within a Spark application, so
        reports that use the same model don't retrain it.
        """
        with scratch_scope():
            return self.fit_condensed(build_training_set(train_df, self.features))

    def fit_condensed(self, training: TrainingSet) -> DemandModel:
        """Like `fit`, but on a pre-aggregated training set that can be reused across configs."""
        if training.n_rows == 0:
            log.warning("no rows to learn from; last week is repeated instead")
            return build_linear_model({"lag_1": 1.0})
        return _fit_boosted_trees(self, training)

    def regressor(self, n_rows: int) -> HistogramRegressor:
        """Build the estimator for a training set aggregated from `n_rows` weekly rows."""
        # MLlib expects the minimum leaf size as a fraction of total weight, strictly below 0.5.
        min_weight_fraction = min((self.min_rows_per_leaf - 0.5) / n_rows, 0.499)
        return HistogramRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=TARGET,
            weightCol=WEIGHT_COL,
            predictionCol=_PREDICTION_COL,
            lossType="squared",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / GRADIENT_PER_RESIDUAL,
            seed=self.seed,
            maxBins=MAX_BINS,
            minWeightFractionPerNode=min_weight_fraction,
        )


@lru_cache(_FIT_CACHE_SIZE)
def _fit_boosted_trees(boosting: BoostingConfig, training: TrainingSet) -> DemandModel:
    assembler = VectorAssembler(
        inputCols=list(boosting.features), outputCol=_FEATURES_COL
    )
    regressor = boosting.regressor(training.n_rows)
    trees = regressor.fit_columns(training.groups, boosting.features, training.n_tasks)
    return DemandModel(PipelineModel([assembler, trees]))


def clear_fit_cache() -> None:
    """Clear the models cached by `BoostingConfig.fit`, forcing the next fit to retrain."""
    _fit_boosted_trees.cache_clear()
