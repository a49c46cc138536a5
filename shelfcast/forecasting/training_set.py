"""Lossless aggregation of weekly SKU rows into a weighted training set.

Under squared error loss, rows with identical features are equivalent to one row with their mean
label, weighted by their count. Slow-moving SKUs have many such rows, so they are aggregated once
rather than scanned in every boosting pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import total
from shelfcast.operators.features import TARGET
from shelfcast.sources.scratch import materialize

WEIGHT_COL = "_weight"

# Starting a task and merging its histograms costs about as much as scanning this many rows.
_TASK_COST_IN_ROWS = 25_000
_MIN_ROWS_TO_DISTRIBUTE = 200_000


@dataclass(frozen=True)
class TrainingSet:
    """One weighted row per distinct feature combination, aggregated from `n_rows` weekly rows.

    Training sets from the same Spark application compare equal if they contain the same rows.
    """

    groups: DataFrame = field(compare=False)
    n_tasks: int = field(compare=False)
    n_rows: int
    checksum: int
    application: str


def build_training_set(train_df: DataFrame, feature_cols: Sequence[str]) -> TrainingSet:
    """Aggregate rows with identical features into a weighted training set."""
    agg_exprs = [F.avg(TARGET).alias(TARGET), F.count("*").alias(WEIGHT_COL)]
    grouped_df = materialize(train_df.groupBy(*feature_cols).agg(*agg_exprs))
    stats_df = grouped_df.agg(
        F.count("*"), total(WEIGHT_COL), F.bit_xor(F.xxhash64(*grouped_df.columns))
    )
    n_groups, n_rows, checksum = stats_df.first()
    # The square root balances scan cost against merge cost. Cap it at the default parallelism,
    # since passes are so short that a second wave of tasks would double their runtime.
    sc = train_df.sparkSession.sparkContext
    parallelism = min(math.isqrt(n_groups // _TASK_COST_IN_ROWS), sc.defaultParallelism)
    n_tasks = parallelism if n_groups >= _MIN_ROWS_TO_DISTRIBUTE else 1
    return TrainingSet(grouped_df, n_tasks, n_rows, checksum, sc.applicationId)
