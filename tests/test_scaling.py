"""Physical plan tests for column pruning, shuffles and data skew."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shelfcast.operators.enrichment import build_analysis_table
from shelfcast.operators.joins import bloom_filter_by_keys
from shelfcast.operators.running import with_rank
from shelfcast.plans.catalog import get_all_queries
from shelfcast.sources.inputs import Inputs
from tests.compare import get_physical_plan

QUERIES = get_all_queries()
N_ROWS = 400_000


def get_shuffle_keys(df: DataFrame) -> list[str]:
    return sorted(
        re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def inputs(spark, awkward_dir, as_if_large):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def lopsided(spark, as_if_large):
    """Return a skewed DataFrame in which 90% of rows share one key."""
    key = F.when(F.col("id") % 10 > 0, "sales/hot").otherwise(
        F.concat(F.lit("sales/"), "id")
    )
    return spark.range(N_ROWS).select(
        F.col("id").alias("line_id"), key.alias("file_name")
    )


def test_analysis_table_shuffles_sales_once_to_deduplicate_and_once_by_sku(inputs):
    dedup_keys = ["sku_id, date"] * 2
    timeline_and_product_keys = ["sku_id"] * 2
    expected = timeline_and_product_keys + dedup_keys
    assert get_shuffle_keys(build_analysis_table(inputs.extracts)) == expected


def test_demand_features_shuffle_twice_skip_median_and_prune_columns(spark, inputs):
    features = QUERIES["demand_features"](spark, inputs.folder.path)
    assert get_shuffle_keys(features) == ["sku_id", "sku_id, date"]
    assert not re.search(
        "percentile|SortAggregate|promo_flag|loaded_on", get_physical_plan(features)
    )


def test_rank_distributes_skewed_group_across_partitions(lopsided, set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")
    assert (
        get_max_partition_share(
            with_rank(lopsided, ["line_id"], "rank", by=["file_name"])
        )
        < 0.25
    )


def test_plan_vs_naive_does_not_broadcast_materialized_weekly_demand(
    spark, awkward_dir
):
    plan = get_physical_plan(QUERIES["plan_vs_naive_by_category"](spark, awkward_dir))
    assert (
        re.findall(r"(\w+Join) \[sku_id, (?:date|issued_on)\]", plan)
        == ["SortMergeJoin"] * 2
    )
