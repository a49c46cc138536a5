"""Weekly SKU features, built only from data available before the predicted week begins.

Training, the recursive forecast and streaming all take their features from `week_features`, which
prevents training-serving skew.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_ending
from shelfcast.functions.numbers import to_flag, is_true
from shelfcast.operators.enrichment import join_by_date
from shelfcast.operators.weekly import (
    fill_missing_weeks,
    sku_date_window,
    aggregate_weekly_sales,
)
from shelfcast.sources.schemas import SKU_DATE_KEY

TARGET = "weekly_units"
LAGS = (1, 2, 4)
HISTORY_WEEKS = 4

# Feature columns, in the order the model expects.
HISTORY_FEATURES = ("lag_1", "lag_2", "lag_4", "roll_mean_4", "roll_std_4")
FEATURES = (*HISTORY_FEATURES, "week_of_year", "month")
PROMOTION_FEATURES = ("event_days", "holiday_days", "promo_last_week")


def naive_baseline(season_lag: int = 1) -> Column:
    """Return the SKU's units from `season_lag` weeks earlier. The series must have no gaps."""
    if season_lag < 1:
        raise ValueError(f"the lag must be at least one week, not {season_lag}")
    return F.lag(TARGET, season_lag).over(sku_date_window()).cast("double")


def lag_features(
    previous_weeks: Sequence[Column], lags: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Select named lag features from `previous_weeks`, which is ordered most recent first."""
    return {f"lag_{lag}": previous_weeks[lag - 1] for lag in lags}


def rolling_mean(previous_weeks: Sequence[Column]) -> Column:
    """Return the mean of `previous_weeks`, or null if any of them is null."""
    return reduce(add, previous_weeks) / len(previous_weeks)


def rolling_std(previous_weeks: Sequence[Column]) -> Column:
    """Return the sample standard deviation of `previous_weeks`, or null if any of them is null."""
    mean = rolling_mean(previous_weeks)
    deviations = [week - mean for week in previous_weeks]
    return F.sqrt(
        reduce(add, (dev * dev for dev in deviations)) / (len(previous_weeks) - 1)
    )


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the ISO week and the month of `date`."""
    return {"week_of_year": F.weekofyear(date), "month": F.month(date)}


def week_features(
    previous_weeks: Sequence[Column], week_end: Column | str
) -> dict[str, Column]:
    """Build all `FEATURES` for the week ending on `week_end` from the four preceding weeks."""
    return {
        **lag_features(previous_weeks),
        "roll_mean_4": rolling_mean(previous_weeks),
        "roll_std_4": rolling_std(previous_weeks),
        **calendar_features(week_end),
    }


def lag_column_names() -> list[str]:
    """Return the lag column names for the four previous weeks, most recent first."""
    return [f"units_{lag}_back" for lag in range(1, HISTORY_WEEKS + 1)]


def lag_columns() -> list[Column]:
    """Return the columns named by `lag_column_names`."""
    return [F.col(name) for name in lag_column_names()]


def build_features(weekly: DataFrame, season_lag: int = 1) -> DataFrame:
    """Add the baseline `naive_pred` and the `FEATURES` to a gap-free weekly series."""
    lag_names = lag_column_names()
    lagged = weekly.withColumns(
        {name: naive_baseline(lag) for lag, name in enumerate(lag_names, start=1)}
    )
    features = {
        "naive_pred": naive_baseline(season_lag),
        **week_features(lag_columns(), "date"),
    }
    return lagged.withColumns(features).drop(*lag_names)


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop each SKU's first four weeks, whose features are incomplete."""
    return features.filter(has_complete_features())


def has_complete_features() -> Column:
    """Check that a row has all its features, using the longest lag since it is populated last."""
    return F.isnotnull(f"lag_{HISTORY_WEEKS}")


def build_weekly_demand_with_promotions(
    daily_sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate cleaned sales into a gap-free weekly series with the `PROMOTION_FEATURES`.

    Campaigns and holidays are known in advance, so they come from the predicted week. A SKU's
    promotion is only observed in its sales, so it is lagged by one week to avoid leakage.
    """
    weekly_calendar = calendar.groupBy(week_ending("date").alias("date")).agg(
        F.count("promo_event").cast("int").alias("event_days"),
        F.count_if(F.col("is_holiday") == 1).cast("int").alias("holiday_days"),
    )
    promoted = F.max(to_flag(F.col("promo_flag") == 1)).alias("promoted")
    weekly = fill_missing_weeks(aggregate_weekly_sales(daily_sales, promoted))
    return (
        join_by_date(weekly, weekly_calendar)
        .fillna({"event_days": 0, "holiday_days": 0})
        .withColumn("promo_last_week", F.lag("promoted", 1, 0).over(sku_date_window()))
        .select(*SKU_DATE_KEY, TARGET, *PROMOTION_FEATURES)
    )


def build_stockout_adjusted_features(weekly: DataFrame, stock: DataFrame) -> DataFrame:
    """Build features as in `build_features`, correcting for demand censored by stockouts.

    A week with a zero on-hand snapshot in the cleaned `stock` is `out_of_stock`. For later weeks'
    features, its units are raised to at least the mean of the last four in-stock weeks. The target
    and baseline keep the actual units sold.
    """
    stockouts = stock.filter(F.col("on_hand_units") == 0).withColumn(
        "date", week_ending("date")
    )
    # Aggregate to one row per SKU so the join reuses the weekly data's partitioning.
    stockout_weeks = stockouts.groupBy("sku_id").agg(
        F.collect_set("date").alias("empty_weeks")
    )
    is_stockout = F.col("out_of_stock")
    stock_status_window = Window.partitionBy("sku_id", is_stockout).orderBy("date")
    in_stock_mean = F.when(
        ~is_stockout,
        F.avg(TARGET).over(stock_status_window.rowsBetween(1 - HISTORY_WEEKS, 0)),
    )
    last_in_stock_mean = F.last("level", ignorenulls=True).over(sku_date_window())
    adjusted = (
        weekly.join(stockout_weeks, "sku_id", "left")
        .withColumn(
            "out_of_stock", is_true(F.array_contains("empty_weeks", F.col("date")))
        )
        .withColumns(
            {
                "level": in_stock_mean,
                "sold": F.col(TARGET),
                "sold_before": naive_baseline(),
            }
        )
        .withColumn(TARGET, F.greatest("sold", F.when(is_stockout, last_in_stock_mean)))
    )
    unadjusted_columns = [
        F.col("sold").alias(TARGET),
        F.col("sold_before").alias("naive_pred"),
    ]
    return build_features(adjusted).select(
        *SKU_DATE_KEY, is_stockout, *unadjusted_columns, *FEATURES
    )
