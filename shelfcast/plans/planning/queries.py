"""Risk valuations, work lists and lookups for planners and buyers."""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.operators import markdowns
from shelfcast.operators.cleaning import (
    clean_products,
    clean_sales,
    dedup_by_first_arrival,
)
from shelfcast.operators.risk import (
    MARKDOWN,
    REORDER,
    get_latest_stock_counts,
    score_forward,
)
from shelfcast.operators.weekly import (
    weekly_demand_from_raw,
    aggregate_raw_weekly_sales,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import PRODUCTS
from shelfcast.sources.scratch import create_scratch_folder

CATCH_ALL_SKU = "GEN-0000000"


def markdown_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the markdown price that would clear the overstock of each SKU flagged for clearance."""
    inputs = Inputs(spark, data_dir)
    risk = score_forward(inputs.plan, inputs.stock)
    products = clean_products(inputs.products)
    return markdowns.build_markdown_plan(risk, clean_sales(inputs.sales), products)
