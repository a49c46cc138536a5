"""Queries for CSV ingestion and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import load
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SKU_DATE_KEY, STOCK
from shelfcast.sources.scratch import create_scratch_folder


def load_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sales CSV files into typed rows, quarantining malformed lines."""
    return load.load_feed(
        Inputs(spark, data_dir).delivered_lines, "sales", create_scratch_folder(spark)
    )


def load_stock_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stock CSV files into typed rows, quarantining malformed lines."""
    return load.load_feed(
        Inputs(spark, data_dir).delivered_lines, "stock", create_scratch_folder(spark)
    )


def load_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product CSV files into typed rows, quarantining malformed lines."""
    lines = Inputs(spark, data_dir).delivered_lines
    return load.load_feed(lines, "products", create_scratch_folder(spark))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejected CSV lines with the rejection reason, so they can be fixed upstream."""
    return load.publish_quarantine(
        Inputs(spark, data_dir).delivered_lines, create_scratch_folder(spark)
    )


def merge_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table after merging in the CSV files, keeping the first row per SKU and day."""
    table = load.get_or_create_sales_table(
        Inputs(spark, data_dir).sales, create_scratch_folder(spark)
    )
    load.merge_sales(table, load_sales_csv(spark, data_dir))
    return table.read()
