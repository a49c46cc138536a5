"""Tests for histogram-based gradient boosting, using MLlib's GBTRegressor as the reference."""

import gc

import numpy as np
import pytest
from pyspark import RDD, SparkContext, cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from shelfcast.forecasting import boosting, histograms
from shelfcast.forecasting.boosting import HistogramRegressor
from shelfcast.sources.scratch import materialize

SETTINGS = {"maxBins": 255, "weightCol": "weight", "minWeightFractionPerNode": 0.01}


@pytest.fixture(scope="module")
def examples(spark):
    """Training data with high-cardinality (above maxBins), sparse and low-cardinality features."""
    features = {
        "fine": F.rand(1),
        "sparse": F.floor(F.pow(F.rand(2), 12) * 2000),
        "coarse": F.col("id") % 5,
    }
    label = 50 * F.col("fine") * F.col("coarse") + F.sqrt("sparse") * 4 + F.randn(3)
    df = spark.range(0, 3000, 1, 3).withColumns(features)
    df = materialize(df.withColumns({"label": label, "weight": F.col("id") % 3 + 1}))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def test_model_matches_mllib_after_lineage_truncation(examples, monkeypatch):
    monkeypatch.setattr(histograms, "_TREES_PER_LINEAGE", 2)
    model, mllib = (
        regressor_cls(maxIter=5, maxDepth=4, predictionCol=name, **SETTINGS).fit(
            examples
        )
        for regressor_cls, name in (
            (HistogramRegressor, "own"),
            (GBTRegressor, "plain"),
        )
    )
    assert (
        model.transform(mllib.transform(examples))
        .filter("abs(own - plain) > 1e-9")
        .isEmpty()
    )
    np.testing.assert_allclose(
        model.featureImportances.toArray(), mllib.featureImportances.toArray()
    )


def test_levels_below_root_aggregate_at_most_half_of_rows(examples, monkeypatch):
    level_weights = []
    original_histograms = histograms.Residuals.histograms

    def histograms_spy(residuals, splits, nodes):
        sums = original_histograms(residuals, splits, nodes)
        level_weights.append(sums[:, 0, 0].sum())
        return sums

    monkeypatch.setattr(histograms.Residuals, "histograms", histograms_spy)
    HistogramRegressor(maxIter=1, maxDepth=4, **SETTINGS).fit(examples)
    root, *levels = level_weights
    assert root == 6000 and len(levels) == 3 and max(levels) <= 3000


@pytest.fixture
def calls(monkeypatch):
    """Spy on a method, recording each call's positional arguments in the returned list."""

    def spy(target, name):
        call_args, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            call_args.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return call_args

    return spy


def test_cache_refreshes_every_ten_trees_and_model_matches_mllib(examples, calls):
    persist_calls = calls(RDD, "persist")
    model, mllib = (
        regressor_cls(maxIter=13, maxDepth=3, predictionCol=name, **SETTINGS).fit(
            examples
        )
        for regressor_cls, name in (
            (HistogramRegressor, "own"),
            (GBTRegressor, "plain"),
        )
    )
    assert [blocks.getNumPartitions() > 1 for blocks, _ in persist_calls] == [
        True,
        True,
    ]
    assert (
        model.transform(mllib.transform(examples))
        .filter("abs(own - plain) > 1e-9")
        .isEmpty()
    )


def test_single_partition_fits_same_model_in_one_job(examples, calls):
    settings = {"maxIter": 4, "maxDepth": 3, **SETTINGS}
    distributed = HistogramRegressor(predictionCol="spread", **settings).fit(examples)
    jobs = calls(RDD, "collect")
    single = HistogramRegressor(predictionCol="lone", **settings).fit(
        examples.coalesce(1)
    )
    assert len(jobs) == 1
    assert (
        single.transform(distributed.transform(examples))
        .filter("abs(lone - spread) > 1e-9")
        .isEmpty()
    )


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_tree_with_hundreds_of_leaves_updates_all_residuals(spark, n_partitions):
    value = F.col("id") % 200
    df = spark.range(0, 600, 1, n_partitions).select(
        value.alias("label"), F.lit(1).alias("n")
    )
    df = VectorAssembler(inputCols=["label"], outputCol="features").transform(df)
    model = HistogramRegressor(maxIter=2, maxDepth=8, maxBins=255, weightCol="n").fit(
        df
    )
    assert model.trees[0].numNodes == 399
    assert model.transform(df).filter("abs(prediction - label) > 1e-9").isEmpty()


@pytest.fixture
def residuals(spark):
    value = (F.col("id") % 200).cast("double")
    columns = {
        "features": F.array(*[value] * 7),
        "weight": F.lit(1).cast("bigint"),
        "label": value,
    }
    df = spark.range(600).repartition(3).withColumns(columns)
    cached_residuals = histograms.Residuals(df, [np.arange(199) + 0.5] * 7)
    yield cached_residuals
    cached_residuals.release()


def test_workers_have_few_gc_tracked_objects_between_passes(residuals):
    def count_objects(blocks):
        list(blocks)
        yield len(gc.get_objects())

    assert residuals._sum(count_objects) < 3 * 21_000


def test_speculative_root_split_saves_passes_without_changing_model(
    examples, calls, monkeypatch
):
    settings = {"maxIter": 6, "maxDepth": 3, **SETTINGS}
    jobs = calls(RDD, "collect")
    baseline = HistogramRegressor(predictionCol="guessed", **settings).fit(examples)
    assert len(jobs) < 6 * 3
    monkeypatch.setattr(boosting, "_first_level", lambda *_: ({0: (0, 0, 1)}, [1]))
    misspeculated = HistogramRegressor(predictionCol="misled", **settings).fit(examples)
    predictions = misspeculated.transform(baseline.transform(examples))
    assert predictions.filter("abs(misled - guessed) > 1e-9").isEmpty()


def test_closure_size_grows_slowly_between_cache_refreshes(residuals, calls):
    sum_calls = calls(histograms.Residuals, "_sum")
    boosting._grow_trees([1.0] + [0.1] * 8, 3, 1, residuals)
    first_size, *_, last_size = (len(cloudpickle.dumps(func)) for _, func in sum_calls)
    assert last_size - first_size < 8 * 1000


def test_histogram_lineage_excludes_upstream_query(residuals, calls):
    jobs = calls(RDD, "collect")
    assert residuals.histograms({}, [0])[0, 0, 0].sum() == 600
    ((histogram_rdd,),) = jobs
    assert b"Shuffled" not in histogram_rdd.toDebugString()


def test_conversion_to_mllib_model_avoids_python_workers(examples, calls):
    parallelize_calls = calls(SparkContext, "parallelize")
    model = HistogramRegressor(maxIter=2, maxDepth=1, **SETTINGS).fit(examples)
    assert not parallelize_calls and model.totalNumNodes == 6


def test_row_routing_skips_inactive_branches():
    bins = np.array([[0, 1, 2, 3]], np.uint8)
    block = (bins, np.ones(4, np.uint8), np.array([5.0, 6, 7, 8]))
    missing_feature = 9
    splits = {0: (0, 1, 1), 1: (missing_feature, 0, 3), 2: (0, 2, 5)}
    ((sums,),) = histograms._compute_histograms(splits, [6], (2, 1, 4), (), [block])
    assert sums.tolist() == [[[0, 0, 0, 1]], [[0, 0, 0, 8]]]
