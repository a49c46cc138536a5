"""Queries that clean and join the raw extracts and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.operators import checks, cleaning, enrichment
from shelfcast.operators.dedup import dedup_exact
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.sinks import write_text_log


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily sales, impute missing amounts where possible and clip negatives to 0."""
    return cleaning.clean_sales(Inputs(spark, data_dir).sales)


def distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw sales, keeping the first ingested row and an occurrence count."""
    return dedup_exact(Inputs(spark, data_dir).sales)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products, normalize categories and impute missing costs."""
    return cleaning.clean_products(Inputs(spark, data_dir).products)


def clean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last stock count per SKU and day, with negative quantities clipped to 0."""
    return cleaning.clean_stock(Inputs(spark, data_dir).stock)


def sales_stock_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned sale to the latest stock count as of its date, including the count's age."""
    inputs = Inputs(spark, data_dir)
    sales = cleaning.dedup_skewed_sales(inputs.sales)
    stock = cleaning.clean_stock(inputs.stock)
    daily_sales = cleaning.dedup_daily_sales(enrichment.join_stock_asof(sales, stock))
    return cleaning.clean_days(daily_sales).select(
        "date",
        "sku_id",
        "units_sold",
        "snapshot_date",
        "age_days",
        *cleaning.STOCK_QUANTITIES
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU-date keys with conflicting sales or stock rows, where deduplication loses data."""
    inputs = Inputs(spark, data_dir)
    return checks.find_conflicting_keys(inputs.sales, inputs.stock)


def sales_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with sales that predate launch or lack a product, calendar date or stock count."""
    raw = Inputs(spark, data_dir).extracts
    sales = cleaning.clean_sales(raw.sales)
    products = cleaning.clean_products(raw.products)
    return checks.sales_integrity_checks(sales, products, raw.calendar, raw.stock)


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned sales priced 10x above or below the SKU's median, which cleaning doesn't fix."""
    return checks.find_suspect_prices(
        cleaning.clean_sales(Inputs(spark, data_dir).sales)
    )


def misspelled_sku_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match unknown SKU IDs in the sales data to the most likely known SKU."""
    inputs = Inputs(spark, data_dir)
    return checks.find_misspelled_sku_ids(
        inputs.sales, cleaning.clean_products(inputs.products)
    )
