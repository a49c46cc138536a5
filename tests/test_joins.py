import pytest
from pyspark.sql import functions as F

from shelfcast.operators import joins
from tests.compare import assert_same_rows
from tests.rows import make_df, collect_sorted


def test_lookup_join_balances_skewed_key_and_preserves_rows(spark, as_if_large):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select("id", key)
    lookup = spark.range(0, 30_000, 20).select(
        F.col("id").alias("key"), F.lit("x").alias("found")
    )
    joined = joins.join_lookup(df, lookup, "key", spread="id", how="left")
    sizes = [
        size
        for _, size in collect_sorted(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) < 0.25 * sum(sizes)
    assert_same_rows(joined, df.join(lookup, "key", "left"))


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 1])
def test_sparse_join_matches_regular_join(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    df = spark.range(5000).select(F.nullif("id", F.lit(7)).alias("key"))
    lookup = spark.range(0, 9000, 50).select(
        F.col("id").alias("key"), F.lit(1).alias("note")
    )
    for how in ("inner", "left", "left_anti"):
        assert_same_rows(
            joins.join_sparse(df, lookup, "key", how), df.join(lookup, "key", how)
        )
    n_shuffled = joins.bloom_filter_by_keys(df, lookup, ["key"]).count()
    assert n_shuffled == 5000 if filter_words == 1 else n_shuffled < 250


def test_fits_broadcast_compares_measured_size_to_threshold(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert joins.fits_broadcast(make_df(spark, "text string", [("short",), (None,)]))
    assert not joins.fits_broadcast(make_df(spark, "text string", [("long" * 300,)]))


def test_split_by_keys_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(2000).select(F.nullif("id", F.lit(7)).alias("key"))
    keys = spark.range(0, 2000, 40).toDF("key")
    candidates, unmatched = joins.split_by_keys(df, keys, ["key"])
    assert_same_rows(candidates.unionByName(unmatched), df)
    assert unmatched.join(keys, "key").isEmpty()
