"""Cleaning rules for the raw sales, product and stock extracts."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_lower
from shelfcast.functions.text import strip_whitespace, title_case
from shelfcast.operators.dedup import (
    dedup_keep_first,
    dedup_keep_last,
    dedup_sku_days,
    dedup_hot_keys,
)
from shelfcast.sources.schemas import (
    LOADER_COLUMNS,
    PRODUCTS,
    SALES,
    STOCK,
    TableSchema,
)

# Fraction of the list price used to impute a missing unit cost.
ASSUMED_COST_RATIO = 0.62

SALES_AMOUNTS = ("units_sold", "revenue", "unit_price")
STOCK_QUANTITIES = ("on_hand_units", "on_order_units")


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a not-null predicate on all `columns` that can be pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def drop_null_keys(raw: DataFrame, schema: TableSchema) -> DataFrame:
    """Drop rows with a null in any key column, since they cannot be repaired."""
    return raw.filter(all_not_null(schema.keys))


def get_null_key_rows(raw: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the rows that `drop_null_keys` removes."""
    return raw.filter(~all_not_null(schema.keys))


def dedup_by_first_arrival(raw: DataFrame, schema: TableSchema) -> DataFrame:
    """Keep the first ingested row per key, unrepaired, even if a later one is more complete."""
    return dedup_keep_first(drop_null_keys(raw, schema), schema.keys).drop(
        *LOADER_COLUMNS
    )


def dedup_skewed_sales(raw: DataFrame) -> DataFrame:
    """Drop null keys and deduplicate only hot SKUs, so the sales are safe to shuffle by SKU."""
    return dedup_hot_keys(drop_null_keys(raw, SALES))


def dedup_daily_sales(sales: DataFrame) -> DataFrame:
    """Keep the first ingested row per SKU and day from the output of `dedup_skewed_sales`.

    The result is partitioned by SKU and sorted by date.
    """
    return dedup_sku_days(sales).drop(*LOADER_COLUMNS)


def normalize_label(label: Column | str) -> Column:
    """Trim a label and convert it to title case."""
    return title_case(strip_whitespace(label))


def normalize_labels(rows: DataFrame, column: str = "category") -> DataFrame:
    """Normalize the whitespace and casing of the labels in `column`."""
    return rows.withColumn(column, normalize_label(column))


def impute_unit_cost(
    products: DataFrame, cost_ratio: float = ASSUMED_COST_RATIO
) -> DataFrame:
    """Impute a missing unit cost as `cost_ratio` times the list price."""
    return products.withColumn(
        "unit_cost", F.coalesce("unit_cost", F.col("list_price") * cost_ratio)
    )


def impute_revenue(sales: DataFrame) -> DataFrame:
    """Impute missing revenue as units sold times unit price."""
    derived_revenue = F.col("units_sold") * F.col("unit_price")
    return sales.withColumn("revenue", F.coalesce("revenue", derived_revenue))


def derive_unit_price(sales: DataFrame) -> DataFrame:
    """Derive a missing unit price from revenue and units, where units sold is positive."""
    derived_price = F.when(
        F.col("units_sold") > 0, F.try_divide("revenue", "units_sold")
    )
    return sales.withColumn("unit_price", F.coalesce("unit_price", derived_price))


def impute_group_median(
    rows: DataFrame, column: str = "unit_price", keys: Sequence[str] = ("sku_id",)
) -> DataFrame:
    """Fill nulls with the exact median of their group. Deduplicate first to bound group sizes."""
    median = F.median(column).over(Window.partitionBy(*keys))
    return rows.withColumn(column, F.coalesce(column, median))


def clip_negatives(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip negative values in `columns` to 0, preserving nulls."""
    return rows.withColumns({name: clip_lower(F.col(name)) for name in columns})


def drop_unrecoverable(
    sales: DataFrame, columns: Sequence[str] = SALES_AMOUNTS
) -> DataFrame:
    """Drop rows that still have a null in any of `columns` after the repairs."""
    return sales.filter(all_not_null(columns))


def fill_and_cast(sales: DataFrame) -> DataFrame:
    """Truncate `units_sold` to an integer and default a null `promo_flag` to 0."""
    return sales.withColumns(
        {
            "units_sold": F.col("units_sold").cast("bigint"),
            "promo_flag": F.coalesce("promo_flag", F.lit(0)),
        }
    )


class Repair(NamedTuple):
    """A named cleaning rule that modifies one column."""

    rule: str
    column: str
    apply: Callable[[DataFrame], DataFrame]


# Order matters: revenue is imputed only from source prices, derived prices count towards
# the median, and imputed revenue can be negative and need clipping.
SALES_REPAIRS = (
    Repair("revenue_rebuilt", "revenue", impute_revenue),
    Repair("price_derived", "unit_price", derive_unit_price),
    Repair("price_median", "unit_price", impute_group_median),
    Repair(
        "units_floored", "units_sold", partial(clip_negatives, columns=["units_sold"])
    ),
    Repair("revenue_floored", "revenue", partial(clip_negatives, columns=["revenue"])),
)


def apply_sales_repairs(days: DataFrame) -> DataFrame:
    """Apply `SALES_REPAIRS` to deduplicated sales, keeping every row."""
    return reduce(lambda df, repair: repair.apply(df), SALES_REPAIRS, days)


def finalize_sales(repaired_sales: DataFrame) -> DataFrame:
    """Drop incomplete rows from repaired sales, fill defaults and cast to the final types."""
    return fill_and_cast(drop_unrecoverable(repaired_sales))


def clean_days(days: DataFrame) -> DataFrame:
    """Repair and finalize daily sales that are already deduplicated."""
    return finalize_sales(apply_sales_repairs(days))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Clean raw sales into at most one complete, non-negative row per SKU and day."""
    return clean_days(dedup_daily_sales(dedup_skewed_sales(raw)))


def clean_products(raw: DataFrame, cost_ratio: float = ASSUMED_COST_RATIO) -> DataFrame:
    """Deduplicate by SKU, normalize categories and impute missing costs from list prices."""
    return impute_unit_cost(
        normalize_labels(dedup_by_first_arrival(raw, PRODUCTS)), cost_ratio
    )


def clean_stock(raw: DataFrame) -> DataFrame:
    """Keep the last ingested snapshot per SKU and day, and clip negative quantities to 0."""
    snapshots = dedup_keep_last(drop_null_keys(raw, STOCK), STOCK.keys).drop(
        *LOADER_COLUMNS
    )
    return clip_negatives(snapshots, STOCK_QUANTITIES)
