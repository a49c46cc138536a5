"""Ingest delivered CSV files and merge their records into stored tables."""

import logging
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.jobs.deliveries import QUARANTINE, store_delivery
from shelfcast.jobs.stages import DELIVERIES
from shelfcast.operators.changes import DELETED, diff
from shelfcast.operators.cleaning import (
    STOCK_QUANTITIES,
    clean_stock,
    clip_negatives,
    dedup_daily_sales,
    dedup_skewed_sales,
)
from shelfcast.operators.dedup import dedup_keep_first, dedup_keep_last
from shelfcast.operators.enrichment import semi_join_by_date
from shelfcast.operators.intake import accepted_rows, screen_lines, rejected_lines
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SALES, SKU_DATE_KEY, STOCK
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.sinks import read_parquet, write_parquet
from shelfcast.sources.stored_tables import KeyedTable
from shelfcast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

ACCEPTED = "accepted"

_MERGED = "_MERGED"


def load_and_merge(inputs: Inputs, output: Folder) -> None:
    """Store the delivery for later runs and merge pending sales and stock into their tables."""
    store_delivery(inputs, output)
    deliveries_newest_first = (
        run.folder for run in VersionedFolder(output / DELIVERIES).newest_first()
    )
    pending_deliveries = list(
        takewhile(
            lambda delivery: not (delivery / _MERGED).exists(), deliveries_newest_first
        )
    )
    for delivery in reversed(pending_deliveries):
        merge_sales(
            get_or_create_sales_table(inputs.sales, output),
            read_parquet(delivery / SALES.name),
        )
        upsert_stock(
            get_or_create_stock_table(inputs.stock, output),
            read_parquet(delivery / STOCK.name),
        )
        delivery.add_marker(_MERGED)


def load_feed(lines_df: DataFrame, feed: str, output: Folder) -> DataFrame:
    """Publish a feed's valid lines as a typed table and quarantine the rejected lines."""
    with VersionedFolder(output / f"loaded_{feed}").publish(
        "delivery"
    ) as run_folder, scratch_scope():
        validated_df = materialize(screen_lines(lines_df, [feed]))
        accepted_df, _ = run_concurrently(
            output.spark,
            [
                lambda: write_parquet(
                    accepted_rows(validated_df, feed), run_folder / ACCEPTED
                ),
                lambda: write_parquet(
                    rejected_lines(validated_df), run_folder / QUARANTINE
                ),
            ],
        )
    log.info("loaded the %s files into %s", feed, run_folder.path)
    return accepted_df


def publish_quarantine(lines_df: DataFrame, output: Folder) -> DataFrame:
    """Publish the rejected lines of all feeds as one table."""
    with VersionedFolder(output / QUARANTINE).publish("delivery") as run_folder:
        return write_parquet(rejected_lines(screen_lines(lines_df)), run_folder)


def get_or_create_sales_table(raw_sales_df: DataFrame, output: Folder) -> KeyedTable:
    """Return the sales table, creating it from `raw_sales_df` if it doesn't exist.

    The table holds the first record for each SKU and date.
    """
    table = KeyedTable(output / SALES.name, SKU_DATE_KEY)
    if not table.exists():
        deduped_df = dedup_daily_sales(dedup_skewed_sales(raw_sales_df))
        table.replace(
            deduped_df.select(*SALES.columns, F.lit("stored").alias("origin"))
        )
    return table


def merge_sales(table: KeyedTable, delivery_df: DataFrame) -> None:
    """Insert the first record for each new SKU and date, leaving existing rows unchanged."""
    deduped_df = dedup_keep_first(delivery_df, SKU_DATE_KEY, "line_id")
    inserts_df = deduped_df.join(
        _read_delivery_dates(table, delivery_df), list(SKU_DATE_KEY), "left_anti"
    )
    table.upsert(inserts_df.select(*SALES.columns, F.lit("file").alias("origin")))


def get_or_create_stock_table(raw_stock_df: DataFrame, output: Folder) -> KeyedTable:
    """Return the cleaned stock table, creating it from `raw_stock_df` if it doesn't exist."""
    table = KeyedTable(output / STOCK.name, SKU_DATE_KEY)
    if not table.exists():
        table.replace(clean_stock(raw_stock_df).select(*STOCK.columns))
    return table


def upsert_stock(table: KeyedTable, delivery_df: DataFrame) -> DataFrame:
    """Upsert the last record for each SKU and date, clipping negative quantities to 0.

    Returns the changed keys with their `change_kind`.
    """
    latest_df = dedup_keep_last(delivery_df, SKU_DATE_KEY, "line_id").select(
        *STOCK.columns
    )
    clipped_df = clip_negatives(latest_df, STOCK_QUANTITIES)
    diff_df = diff(_read_delivery_dates(table, delivery_df), clipped_df, SKU_DATE_KEY)
    changes_df = materialize(diff_df.filter(F.col("change_kind") != DELETED))
    table.apply(changes_df)
    return changes_df.select(*SKU_DATE_KEY, "change_kind")


def _read_delivery_dates(table: KeyedTable, delivery_df: DataFrame) -> DataFrame:
    """Read the stored rows for the delivery's dates, pruning other months from the scan."""
    return semi_join_by_date(table.read_around(delivery_df), delivery_df)
