"""Demand reports: monthly totals, uplifts, ABC classes, outliers and forecast coverage gaps."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns, sum_columns
from shelfcast.functions.dates import month_start, weeks_between
from shelfcast.functions.numbers import is_true, total
from shelfcast.operators.enrichment import join_calendar, join_products
from shelfcast.operators.features import (
    HISTORY_WEEKS,
    lag_column_names,
    lag_columns,
    rolling_mean,
    rolling_std,
)
from shelfcast.operators.running import with_preceding_sum
from shelfcast.operators.weekly import sku_date_window, sku_window
from shelfcast.sources.scratch import materialize

# A SKU is in class A, or else B, if higher-ranked SKUs hold less than this percentage of demand.
CLASS_A_PCT = 80
CLASS_B_PCT = 95

OUTLIER_DEVIATIONS = 3

_EXACT_DECIMAL_TYPE = "decimal(20, 0)"


def rollup_monthly_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up monthly units, revenue and cost of goods by subcategory, by category and in total.

    Pre-aggregating by SKU and month shrinks the join and avoids a distinct count.
    """
    sku_months = sales.groupBy("sku_id", month_start("date").alias("month_start")).agg(
        F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue")
    )
    group_columns = ["month_start", "category", "subcategory"]
    grain = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    metrics = {
        "n_skus": F.count("*"),
        "units": F.sum("units"),
        "revenue": F.sum("revenue"),
        "goods_cost": total(F.col("units") * F.col("unit_cost")),
    }
    return (
        join_products(sku_months, products, ["category", "subcategory", "unit_cost"])
        .groupingSets(
            [group_columns[:1], group_columns[:2], group_columns], *group_columns
        )
        .agg(grain.alias("grain"), *alias_columns(metrics))
        .select("month_start", "grain", "category", "subcategory", *metrics)
    )


def compute_demand_uplift(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each demand driver's lift per category, relative to the same SKUs' baseline days."""
    drivers = {
        "promo": F.when(F.col("promo_flag") == 1, "yes"),
        "holiday": F.when(F.col("is_holiday") == 1, "yes"),
        "event": F.col("promo_event"),
        "season": F.col("season"),
    }
    driver_totals = (
        join_calendar(sales, calendar)
        .groupBy("sku_id", *alias_columns(drivers))
        .agg(F.count("*").alias("n_rows"), F.sum("units_sold").alias("units"))
    )
    baseline_daily_units = _sum_over_baseline_days("units") / _sum_over_baseline_days(
        "n_rows"
    )
    with_baseline = driver_totals.withColumn(
        "usual_units", baseline_daily_units * F.col("n_rows")
    )
    metrics = ["n_rows", "units", "usual_units"]
    return (
        join_products(
            with_baseline.filter(F.isnotnull("usual_units")), products, ["category"]
        )
        .unpivot(["category", *metrics], list(drivers), "driver", "driver_value")
        .filter(F.isnotnull("driver_value"))
        .groupBy("category", "driver", "driver_value")
        .agg(*sum_columns(metrics))
        .withColumn("lift", F.try_divide("units", "usual_units"))
    )


def _sum_over_baseline_days(column: str) -> Column:
    is_baseline = F.coalesce("promo", "holiday", "event").isNull()
    return F.sum(F.when(is_baseline, F.col(column))).over(sku_window())


def assign_abc_classes(weekly: DataFrame) -> DataFrame:
    """Assign ABC classes by cumulative share of demand, and measure each SKU's variability."""
    units = F.col("weekly_units")
    sku_stats = materialize(
        weekly.groupBy("sku_id").agg(
            F.sum(units).alias("total_units"),
            F.avg((units == 0).cast("int")).alias("zero_week_share"),
            F.try_divide(F.stddev_samp(units), F.avg(units)).alias("variation"),
        )
    )
    grand_total = sku_stats.agg(F.sum("total_units").cast(_EXACT_DECIMAL_TYPE)).scalar()
    scaled_units_before = F.col("units_before").cast(_EXACT_DECIMAL_TYPE) * 100
    abc_class = (
        F.when(scaled_units_before < grand_total * CLASS_A_PCT, "A")
        .when(scaled_units_before < grand_total * CLASS_B_PCT, "B")
        .otherwise("C")
    )
    rank_order = [F.desc("total_units"), "sku_id"]
    return with_preceding_sum(
        sku_stats, rank_order, F.col("total_units"), "units_before"
    ).select(
        "sku_id",
        "total_units",
        "units_before",
        abc_class.alias("abc_class"),
        "zero_week_share",
        "variation",
    )


def detect_demand_outliers(
    weekly: DataFrame, z_threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return weeks more than `z_threshold` standard deviations from the prior four-week mean."""
    lags = {
        name: F.lag("weekly_units", lag).over(sku_date_window())
        for lag, name in enumerate(lag_column_names(), start=1)
    }
    previous_weeks = lag_columns()
    z_score = F.try_divide(F.col("weekly_units") - F.col("roll_mean_4"), "roll_std_4")
    # Prefilter cheaply in floating point, then use exact arithmetic to resolve borderline cases.
    is_candidate = F.abs("z_score") > z_threshold * 0.99
    return (
        weekly.withColumns(lags)
        .withColumns(
            {
                "roll_mean_4": rolling_mean(previous_weeks),
                "roll_std_4": rolling_std(previous_weeks),
            }
        )
        .withColumn("z_score", z_score)
        .filter(F.when(is_candidate, _exceeds_deviation_threshold(z_threshold)))
        .drop(*lags)
    )


def _exceeds_deviation_threshold(z_threshold: int) -> Column:
    """Check `(units - mean)**2 > z_threshold**2 * variance`, rearranged to avoid division."""
    n = HISTORY_WEEKS
    diffs = [
        (week - F.col("weekly_units")).cast(_EXACT_DECIMAL_TYPE)
        for week in lag_columns()
    ]
    diff_sum = reduce(add, diffs)
    scaled_variance = (
        n * reduce(add, (diff * diff for diff in diffs)) - diff_sum * diff_sum
    )
    return (n - 1) * diff_sum * diff_sum > z_threshold**2 * n * scaled_variance


def find_forecast_coverage_gaps(weekly: DataFrame, products: DataFrame) -> DataFrame:
    """Find SKUs that get no forecast, or a stale one for past weeks. `weekly` may have gaps."""
    sku_history = materialize(
        weekly.groupBy("sku_id").agg(
            (weeks_between(F.min("date"), F.max("date")) + 1).alias("n_weeks"),
            F.max("date").alias("last_week"),
        )
    )
    reason = (
        F.when(F.isnull("n_weeks"), "no_sales")
        .when(F.col("n_weeks") <= HISTORY_WEEKS, "short_history")
        .when(
            F.col("last_week") < sku_history.agg(F.max("last_week")).scalar(), "stale"
        )
    )
    master_skus = products.select("sku_id", F.lit(True).alias("in_master"))
    return (
        master_skus.join(sku_history, "sku_id", "full")
        .select(
            "sku_id",
            is_true(F.col("in_master")).alias("in_master"),
            F.coalesce("n_weeks", F.lit(0)).alias("n_weeks"),
            "last_week",
            reason.alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )
