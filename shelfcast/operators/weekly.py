"""Weekly demand: one row per SKU and Monday-to-Sunday week, dated on the Sunday."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.columns import make_struct
from shelfcast.functions.dates import (
    DAYS_PER_WEEK,
    shift_weeks,
    week_ending,
    week_range,
)
from shelfcast.functions.numbers import clip_lower, to_demand_units
from shelfcast.operators.cleaning import (
    derive_unit_price,
    impute_revenue,
    drop_null_keys,
)
from shelfcast.operators.dedup import dedup_keep_last
from shelfcast.sources.schemas import INGEST_SEQ, SALES, SKU_DATE_KEY

# Sentinels for days with invalid or zero units. Fractions are safe because demand truncates them.
_UNUSABLE, _NONE_SOLD = 0.25, 0.5


def sku_window() -> WindowSpec:
    """Return a window partitioned by SKU."""
    return Window.partitionBy("sku_id")


def sku_date_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by date."""
    return sku_window().orderBy("date")


def aggregate_weekly_sales(daily_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum cleaned daily sales per SKU and week. Weeks without rows are omitted."""
    week = week_ending("date").alias("date")
    return daily_sales.groupBy("sku_id", week).agg(
        F.sum("units_sold").alias("weekly_units"), *extra_aggs
    )


def fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Zero-fill missing weeks between each SKU's first and last week."""
    fill_end = F.coalesce(
        shift_weeks(F.lead("date").over(sku_date_window()), -1), F.col("date")
    )
    metrics = [
        F.when(F.col("week") == F.col("date"), F.col(name)).otherwise(0).alias(name)
        for name in weekly.drop(*SKU_DATE_KEY).columns
    ]
    return (
        weekly.withColumn("until", fill_end)
        .withColumn("week", F.explode(week_range("date", "until")))
        .select("sku_id", F.col("week").alias("date"), *metrics)
    )


def weekly_demand(daily_sales: DataFrame) -> DataFrame:
    """Build a zero-filled weekly series from cleaned or analysis-ready daily sales."""
    return fill_missing_weeks(aggregate_weekly_sales(daily_sales))


def weekly_demand_from_raw(raw_sales: DataFrame) -> DataFrame:
    """Return the same rows as `weekly_demand(clean_sales(raw_sales))` at about half the cost."""
    return fill_missing_weeks(aggregate_raw_weekly_sales(raw_sales))


def aggregate_raw_weekly_sales(raw_sales: DataFrame) -> DataFrame:
    """Deduplicate, clean and sum raw sales per SKU and week, shuffling only weekly rows.

    Demand depends only on whether a SKU has a median price, not on its value, so the daily rows
    don't need to be shuffled by SKU.
    """
    return filter_valid_weeks(summarize_weeks(prepare_daily_sales(raw_sales)))


def prepare_daily_sales(raw_sales: DataFrame) -> DataFrame:
    """Align raw sales to their week and derive `units` (null if invalid) and `is_priced`."""
    imputed = derive_unit_price(impute_revenue(drop_null_keys(raw_sales, SALES)))
    return align_to_week_end(imputed).select(
        *SKU_DATE_KEY,
        "days_early",
        INGEST_SEQ,
        F.when(F.isnotnull("revenue"), F.col("units_sold")).alias("units"),
        F.isnotnull("unit_price").alias("is_priced"),
    )


def summarize_weeks(daily_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `prepare_daily_sales` rows by week. `weekly_units` is null if no day is valid."""
    units, is_priced = zip(*_first_sales_per_weekday(), strict=True)
    return daily_sales.groupBy(*SKU_DATE_KEY).agg(
        F.when(F.coalesce(*units).isNotNull(), sum_daily_units(units)).alias(
            "weekly_units"
        ),
        F.greatest(*is_priced).alias("has_price"),
        *extra_aggs,
    )


def filter_valid_weeks(summaries: DataFrame) -> DataFrame:
    """Drop weeks with no valid day and SKUs that never had a price, as sales cleaning does."""
    # Date order isn't needed here, but it lets the next window reuse the sort.
    unbounded_window = sku_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sku_has_price = F.max("has_price").over(unbounded_window)
    return (
        summaries.withColumn("has_price", sku_has_price)
        .filter(F.col("has_price") & F.isnotnull("weekly_units"))
        .select(*SKU_DATE_KEY, "weekly_units")
    )


def align_to_week_end(df: DataFrame) -> DataFrame:
    """Set `date` to the week-ending Sunday and record the offset in `days_early`."""
    week_end = week_ending("date")
    return df.withColumns(
        {"date": week_end, "days_early": F.datediff(week_end, "date")}
    )


def first_per_weekday(column: Column | str) -> list[Column]:
    """Return one aggregate per weekday that selects `column` from the first ingested row.

    Expects `align_to_week_end` rows. Grouping by week with one aggregate per day deduplicates
    without an extra shuffle and uses constant memory regardless of the number of duplicates.
    """
    return [
        F.min_by(column, _arrival_on_weekday(day_offset))
        for day_offset in range(DAYS_PER_WEEK)
    ]


def collect_first_arrivals() -> Column:
    """Collect the first ingested `prepare_daily_sales` row for each weekday into an array."""
    daily_structs = [
        make_struct(
            days_early=day_offset,
            ingest_seq=F.min(_arrival_on_weekday(day_offset)),
            units=units,
            is_priced=is_priced,
        )
        for day_offset, (units, is_priced) in enumerate(_first_sales_per_weekday())
    ]
    return F.array(*daily_structs)


def _first_sales_per_weekday() -> list[tuple[Column, Column]]:
    """Return `units` and `is_priced` aggregates for each weekday's first ingested row.

    Both are encoded in one number, with `is_priced` as the sign, which halves the aggregation
    buffer per week. Units below 1 may be decoded as 0.
    """
    magnitude = F.coalesce(clip_lower(F.col("units"), _NONE_SOLD), F.lit(_UNUSABLE))
    return [
        (
            F.when(F.abs(encoded) > _NONE_SOLD, F.abs(encoded)).when(
                F.abs(encoded) > _UNUSABLE, 0.0
            ),
            encoded > 0,
        )
        for encoded in first_per_weekday(
            magnitude * F.when(F.col("is_priced"), 1).otherwise(-1)
        )
    ]


def _arrival_on_weekday(day_offset: int) -> Column:
    return F.when(F.col("days_early") == day_offset, F.col(INGEST_SEQ))


def sum_daily_units(daily_units: Sequence[Column]) -> Column:
    """Convert daily quantities to demand units and sum them, treating nulls as 0."""
    return reduce(
        add, (F.coalesce(to_demand_units(units), F.lit(0)) for units in daily_units)
    )


def get_latest_week_per_sku(weekly: DataFrame) -> DataFrame:
    """Return the latest row for each SKU, regardless of its age."""
    return dedup_keep_last(weekly, ["sku_id"], "date")
