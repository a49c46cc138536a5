"""Queries for fast, approximate profiling of the extracts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profiling
from shelfcast.operators.cleaning import clean_products
from shelfcast.operators.weekly import weekly_demand_from_raw
from shelfcast.sources.inputs import Inputs


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of the four raw extracts."""
    return profiling.profile_columns(Inputs(spark, data_dir).extracts.by_name())


def approx_flooding_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with over 1% of all sales rows, a sign of a catch-all code or a duplicated feed."""
    return profiling.find_heavy_hitter_skus(Inputs(spark, data_dir).sales)


def approx_sku_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price per SKU from raw sales."""
    return profiling.estimate_price_medians(Inputs(spark, data_dir).sales)


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct SKUs sold per category, by month and overall, from raw sales."""
    inputs = Inputs(spark, data_dir)
    return profiling.active_skus(inputs.sales, clean_products(inputs.products))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly SKU demand per category."""
    inputs = Inputs(spark, data_dir)
    weekly = weekly_demand_from_raw(inputs.sales)
    return profiling.estimate_demand_quantiles(weekly, clean_products(inputs.products))
