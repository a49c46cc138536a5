"""Queries for weekly demand, demand features and sales reports."""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.operators import demand
from shelfcast.operators.cleaning import clean_products, clean_sales
from shelfcast.operators.features import build_features
from shelfcast.operators.weekly import (
    weekly_demand_from_raw,
    aggregate_raw_weekly_sales,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import create_scratch_folder


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand with the naive baseline and seven features, free of lookahead leakage."""
    return build_features(weekly_demand_from_raw(Inputs(spark, data_dir).sales))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks more than three standard deviations from the SKU's trailing four-week mean."""
    return demand.detect_demand_outliers(
        weekly_demand_from_raw(Inputs(spark, data_dir).sales)
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's ABC class by share of total demand, along with its demand variability."""
    return demand.assign_abc_classes(
        weekly_demand_from_raw(Inputs(spark, data_dir).sales)
    )


def forecast_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose forecast is missing or dated in the past, with the reason."""
    inputs = Inputs(spark, data_dir)
    weekly = aggregate_raw_weekly_sales(inputs.sales)
    return demand.find_forecast_coverage_gaps(weekly, clean_products(inputs.products))


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly units, revenue and cost of goods by subcategory, by category and in total."""
    inputs = Inputs(spark, data_dir)
    return demand.rollup_monthly_sales(
        clean_sales(inputs.sales), clean_products(inputs.products)
    )


def promo_and_calendar_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand uplift per category from promotions, campaigns, holidays and seasons."""
    inputs = Inputs(spark, data_dir)
    sales = clean_sales(inputs.sales)
    products = clean_products(inputs.products)
    return demand.compute_demand_uplift(sales, products, inputs.calendar)
