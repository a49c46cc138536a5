"""Tests that sales are shuffled once, with hot SKUs deduplicated before that shuffle."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.operators import dedup
from shelfcast.plans.catalog import get_all_queries, has_sql
from shelfcast.sources.schemas import INGEST_SEQ, SKU_DATE_KEY
from tests.compare import assert_same_rows, expected_table, get_physical_plan
from tests.rows import day, collect_sorted

QUERIES = [
    "clean_sales",
    "sales_stock_asof",
    "merge_sales_files",
    "stockout_lost_sales",
    "promo_and_calendar_uplift",
    "sales_integrity_checks",
    "stock_reconciliation",
]


def test_only_hot_skus_are_pre_aggregated(spark):
    n_hot, row_id = dedup.FLOOD_ROWS + 2, F.col("id")
    df = spark.range(n_hot + 6).select(
        row_id.alias(INGEST_SEQ),
        F.when(row_id < n_hot, "flood").otherwise("calm").alias("sku_id"),
        F.date_add(F.lit(day(1)), (row_id % 2).cast("int")).alias("date"),
    )
    assert collect_sorted(dedup.dedup_hot_keys(df).groupBy("sku_id").count()) == [
        ("calm", 6),
        ("flood", 2),
    ]
    deduped = dedup.dedup_sku_days_with_count(df, "copies")
    assert collect_sorted(deduped, "copies") == [(3,), (3,), (n_hot / 2,), (n_hot / 2,)]
    assert_same_rows(deduped.drop("copies"), dedup.dedup_keep_first(df, SKU_DATE_KEY))


@pytest.mark.parametrize("name", QUERIES)
def test_sales_are_aggregated_by_day_only_for_hot_skus(
    spark, awkward_dir, monkeypatch, name
):
    query = get_all_queries()[name]
    expected = (
        expected_table(name, awkward_dir)
        if has_sql(name)
        else query(spark, awkward_dir)
    )
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
    monkeypatch.setattr(dedup, "FLOOD_ROWS", 40)
    actual = query(spark, awkward_dir)
    plan = "\n".join([*plans, get_physical_plan(actual)])
    subplans = re.findall(
        r"partial_min_by\(units_sold, ingest_seq\)(.*?)FileScan", plan, re.DOTALL
    )
    assert subplans and all("_bucket" in subplan for subplan in subplans)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "stockout_lost_sales",
        "stock_reconciliation",
        "promo_and_calendar_uplift",
        "sales_integrity_checks",
    ],
)
def test_daily_sales_are_shuffled_once(
    spark, awkward_dir, as_if_large, monkeypatch, capsys, name
):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    get_all_queries()[name](spark, awkward_dir).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\bunits_sold#", capsys.readouterr().out))
        == 1
    )
