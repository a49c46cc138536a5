"""Joins that enrich sales with product, calendar and stock data."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.asof import asof_join
from shelfcast.operators.cleaning import (
    clean_days,
    clean_products,
    clean_stock,
    dedup_daily_sales,
    dedup_skewed_sales,
)
from shelfcast.sources.schemas import LOADER_COLUMNS, SKU_DATE_KEY, Extracts


def join_products(
    df: DataFrame, products: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Left join product columns, all by default. They are null for unknown SKUs.

    The product table grows with the data, so Spark decides whether it is small enough to broadcast.
    """
    product_lookup = (
        products if columns is None else products.select("sku_id", *columns)
    )
    return df.join(product_lookup, "sku_id", "left")


def join_by_date(df: DataFrame, date_lookup: DataFrame, how: str = "left") -> DataFrame:
    """Broadcast join a table that has at most one row per date.

    A century has only 36,525 dates regardless of data volume, so broadcasting is safe. Shuffling
    by date would concentrate all rows in a few hundred tasks.
    """
    return df.join(F.broadcast(date_lookup), "date", how)


def semi_join_by_date(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows whose date also occurs in `other`, without shuffling `df`."""
    return join_by_date(df, other.select("date").distinct(), "left_semi")


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar columns, defaulting a null `is_holiday` to 0."""
    return join_by_date(df, calendar).fillna({"is_holiday": 0})


def join_stock_asof(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Join the latest cleaned stock snapshot as of each sale, with the snapshot's date and age."""
    joined = asof_join(sales, stock.withColumn("snapshot_date", F.col("date")))
    return joined.withColumn("age_days", F.datediff("date", "snapshot_date"))


def build_analysis_table(raw: Extracts) -> DataFrame:
    """Clean the extracts and join them into one row per SKU and sales day."""
    reference_tables = (
        clean_products(raw.products),
        raw.calendar,
        clean_stock(raw.stock),
    )
    return enrich_daily_sales(
        dedup_skewed_sales(raw.sales),
        *reference_tables,
        lambda df: clean_days(dedup_daily_sales(df))
    )


def enrich_daily_sales(
    daily_sales: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    stock: DataFrame,
    clean_func: Callable[[DataFrame], DataFrame] = clean_days,
) -> DataFrame:
    """Clean sales with `clean_func` and add product, calendar and stock columns.

    The default `clean_func` expects deduplicated sales. The as-of join runs first, while rows are
    narrow, and its shuffle and sort by SKU are reused for the median price and the product join.
    Conflicting column names get the suffix `_sku`, `_cal` or `_stock`.
    """
    existing_columns = daily_sales.drop(*LOADER_COLUMNS).columns
    products = _rename_conflicting_columns(
        products, existing_columns, ["sku_id"], "_sku"
    )
    existing_columns += products.columns
    calendar = _rename_conflicting_columns(calendar, existing_columns, ["date"], "_cal")
    existing_columns += calendar.columns
    stock = _rename_conflicting_columns(stock, existing_columns, SKU_DATE_KEY, "_stock")
    enriched = join_calendar(
        join_products(clean_func(asof_join(daily_sales, stock)), products), calendar
    )
    return enriched.select(*dict.fromkeys([*existing_columns, *stock.columns]))


def _rename_conflicting_columns(
    df: DataFrame,
    existing_columns: Collection[str],
    join_keys: Collection[str],
    suffix: str,
) -> DataFrame:
    conflicts = [
        name
        for name in df.columns
        if name in existing_columns and name not in join_keys
    ]
    return df.withColumnsRenamed({name: name + suffix for name in conflicts})
