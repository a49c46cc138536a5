"""Deduplication operators that keep one row per key.

The general-purpose functions use aggregations. Partial aggregation runs before the shuffle, so even
a key that holds a third of the table shuffles only one row per task. Most daily sales rows have no
duplicates, though, and an aggregation would buffer, spill and shuffle them needlessly. So
`dedup_hot_keys` aggregates only the SKUs that could cause skew, and `dedup_sku_days` removes the
remaining duplicates as part of the sort by SKU.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.operators.joins import HOT_KEYS
from shelfcast.sources.schemas import INGEST_SEQ, LOADER_COLUMNS, SKU_DATE_KEY
from shelfcast.sources.scratch import materialize

FLOOD_ROWS = 50_000

_SKU_BUCKETS = 1 << 16


def dedup_exact(rows: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, keeping the first ingest sequence and a `copies` count."""
    data_columns = [name for name in rows.columns if name not in LOADER_COLUMNS]
    return rows.groupBy(*data_columns).agg(
        F.min(INGEST_SEQ).alias(INGEST_SEQ), F.count("*").alias("copies")
    )


def dedup_keep_first(
    rows: DataFrame, keys: Sequence[str], order: str = INGEST_SEQ
) -> DataFrame:
    """Keep the row with the lowest `order` per key. `order` must be unique and non-null."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def dedup_hot_keys(rows: DataFrame, count_column: str | None = None) -> DataFrame:
    """Deduplicate hot SKUs to the first ingested row per day. Keys must be non-null.

    Any other SKU has at most `FLOOD_ROWS` rows or `1 / HOT_KEYS` of the total, so the result is
    safe to shuffle by SKU. If given, `count_column` holds the number of raw rows per output row.
    """
    bucket = F.pmod(F.hash("sku_id"), F.lit(_SKU_BUCKETS))
    large_buckets = (
        rows.groupBy(bucket.alias("_bucket"))
        .count()
        .filter(F.col("count") > FLOOD_ROWS)
    )
    hot_buckets = materialize(
        large_buckets.orderBy(F.desc("count")).limit(HOT_KEYS).select("_bucket")
    )
    cold_rows, hot_rows = (
        rows.join(F.broadcast(hot_buckets), bucket == F.col("_bucket"), how)
        for how in ("left_anti", "left_semi")
    )
    if count_column is None:
        return cold_rows.unionByName(dedup_keep_first(hot_rows, SKU_DATE_KEY))
    deduped_hot_rows = _select_row_per_key(
        hot_rows, SKU_DATE_KEY, INGEST_SEQ, F.min_by, **{count_column: F.count("*")}
    )
    return cold_rows.withColumn(count_column, F.lit(1)).unionByName(deduped_hot_rows)


def dedup_sku_days(rows: DataFrame, count_column: str | None = None) -> DataFrame:
    """Keep the first ingested row per SKU and day from the output of `dedup_hot_keys`.

    If given, `count_column` is summed per SKU and day.
    """
    sku_window = Window.partitionBy("sku_id")
    previous_date = F.lag("date").over(sku_window.orderBy("date", INGEST_SEQ))
    flagged = rows.withColumn("_is_repeat", previous_date.eqNullSafe(F.col("date")))
    if count_column is not None:
        same_day_window = sku_window.orderBy("date").rangeBetween(
            Window.currentRow, Window.currentRow
        )
        flagged = flagged.withColumn(
            count_column, F.sum(count_column).over(same_day_window)
        )
    return flagged.filter("NOT _is_repeat").drop("_is_repeat")


def dedup_sku_days_with_count(rows: DataFrame, name: str) -> DataFrame:
    """Keep the first row per SKU and day, with the original row count in column `name`."""
    return dedup_sku_days(dedup_hot_keys(rows, name), name)


def dedup_keep_last(
    rows: DataFrame, keys: Sequence[str], order: str = INGEST_SEQ
) -> DataFrame:
    """Keep the row with the highest `order` per key. `order` must be unique and non-null."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by the `order` columns, which must have no ties."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(rows.columns)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: Callable[[str, str], Column],
    **extra_aggregates: Column,
) -> DataFrame:
    # One aggregate per column allows a hash aggregate on numeric tables. A struct forces a sort.
    aggregates = [
        agg_func(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return (
        rows.groupBy(*keys)
        .agg(*aggregates, *alias_columns(extra_aggregates))
        .select(*rows.columns, *extra_aggregates)
    )
