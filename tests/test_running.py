import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.running import (
    with_preceding_max,
    with_preceding_sum,
    with_rank,
)
from tests.compare import assert_same_rows
from tests.rows import make_df


@pytest.fixture
def rows(spark, as_if_large):
    rng = random.Random(3)
    groups = ["hot"] * 8 + ["a", "b", "c"]
    scores = [0, 0, 0, None, -3, 5, 9]
    records = [
        (rng.choice(groups), rng.choice(scores), row_id) for row_id in range(600)
    ]
    return make_df(
        spark, "part string, score bigint, id int", [*records, ("single", 1, 600)]
    )


@pytest.mark.parametrize("by", [[], ["part"]])
def test_rank_and_running_aggregates_match_window_functions(rows, by):
    order = [F.desc_nulls_last("score"), "id"]
    score = F.col("score")
    window = Window.partitionBy(*by).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_rank(rows, order, "result", by),
        rows.withColumn("result", F.row_number().over(window).cast("bigint")),
    )
    assert_same_rows(
        with_preceding_sum(rows, order, score, "result", by),
        rows.withColumn(
            "result", F.coalesce(F.sum(score).over(preceding_window), F.lit(0))
        ),
    )
    assert_same_rows(
        with_preceding_max(rows, order, F.hash("id"), "result", by),
        rows.withColumn("result", F.max(F.hash("id")).over(preceding_window)),
    )
