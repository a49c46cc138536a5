"""Queries that replay stored data through each streaming job and return its final table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.forecasting.model import BoostingConfig, load_model
from shelfcast.operators.cleaning import clean_products
from shelfcast.operators.features import build_features, drop_warmup
from shelfcast.operators.risk import horizon_demand
from shelfcast.operators.weekly import weekly_demand_from_raw
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope
from shelfcast.streaming import intake, next_week, sales, stock
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.replay import Replay, run_replay


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt per ingested file with its loaded, quarantined and skipped line counts."""
    lines = Inputs(spark, data_dir).delivered_lines
    return _replay_tables(intake.csv_intake, lines, cut=Replay.in_whole_files)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows, missing and negative values, and late arrivals by load date."""
    return _replay_tables(sales.quality_counters, Inputs(spark, data_dir).sales)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales to the first arrival per SKU and date; add category and calendar data."""
    inputs = Inputs(spark, data_dir)
    products = clean_products(inputs.products)
    build_job = partial(
        sales.deduplicated_sales, products=products, calendar=inputs.calendar
    )
    return _replay_tables(build_job, inputs.sales)


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated daily sales into weekly units per SKU, including late arrivals."""
    return _replay_tables(sales.weekly_demand, Inputs(spark, data_dir).sales)


def stream_plan_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned week's error against the sales received so far."""
    inputs = Inputs(spark, data_dir)
    return _replay_tables(
        partial(sales.plan_tracking, archive=inputs.plan_archive), inputs.sales
    )


def stream_next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each SKU's model features for the week after its latest observed week."""
    return _replay_tables(next_week.next_week_features, Inputs(spark, data_dir).sales)


def stream_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest stock count, floored at 0."""
    return _replay_tables(stock.stock_position, Inputs(spark, data_dir).stock)


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock counts that changed their SKU's recommended action on arrival."""
    inputs = Inputs(spark, data_dir)
    return _replay_tables(
        partial(stock.risk_alerts, demand=horizon_demand(inputs.plan)), inputs.stock
    )


def stream_weeks_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weeks of cover per SKU and week from the sales and stock streams."""
    inputs = Inputs(spark, data_dir)
    return _replay_tables(stock.weeks_of_cover, inputs.sales, inputs.stock)


def _replay_tables(
    build_job: Callable[..., StreamJob],
    *tables: DataFrame,
    cut: Callable[[DataFrame], Replay] = Replay.in_arrival_order,
    prepare: Callable[[], None] = lambda: None,
) -> DataFrame:
    spark = tables[0].sparkSession
    output = create_scratch_folder(spark)
    with scratch_scope():
        _, *replays = run_concurrently(
            spark, [prepare, *(partial(cut, df) for df in tables)]
        )
        return run_replay(
            build_job(*(replay.stream for replay in replays), output=output), *replays
        )
