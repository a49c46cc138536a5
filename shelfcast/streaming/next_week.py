"""Incrementally update each SKU's next-week features and forecast as sales arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.model import DemandModel
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import shift_weeks, weeks_between
from shelfcast.operators.features import (
    FEATURES,
    HISTORY_WEEKS,
    lag_column_names,
    lag_columns,
    week_features,
)
from shelfcast.operators.weekly import sku_window
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import SKU_DATE_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_tables import KeyedTable
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.sales import aggregate_deduplicated_weeks


def next_week_features(sales: DataFrame, output: Folder) -> StreamJob:
    """Maintain features for the week after each SKU's latest, once it has four weeks of history."""
    return _build_next_week_job(sales, output, lambda features: features)


def next_week_forecast(
    sales: DataFrame, model: DemandModel, output: Folder
) -> StreamJob:
    """Maintain next-week forecasts from a fitted model. Only SKUs with new sales are rescored."""

    def score(features: DataFrame) -> DataFrame:
        return model.predict(features, "forecast").select(
            *SKU_DATE_KEY, "roll_mean_4", "forecast"
        )

    return _build_next_week_job(sales, output, score)


def _build_next_week_job(
    sales: DataFrame, output: Folder, transform: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    state_table = KeyedTable(output / "recent_weeks", ["sku_id"])
    table = KeyedTable(output / "table", ["sku_id"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updated_weeks = materialize(
            batch_df.select(*SKU_DATE_KEY, "weekly_units"), output.spark
        )
        weeks = updated_weeks.withColumns(
            {"first_week": F.col("date"), "is_new": F.lit(True)}
        )
        if state_table.exists():
            previous_state = state_table.read().join(
                updated_weeks, "sku_id", "left_semi"
            )
            weeks = weeks.unionByName(_unpivot_lag_state(previous_state))
        updated_state = state_table.upsert(_build_lag_state(weeks))
        eligible_skus = updated_state.filter(
            weeks_between("first_week", "date") >= HISTORY_WEEKS
        )
        features = eligible_skus.withColumns(week_features(lag_columns(), "date"))
        table.upsert(transform(features.select(*SKU_DATE_KEY, *FEATURES)))

    return StreamJob(aggregate_deduplicated_weeks(sales), process_batch, output, table)


def _build_lag_state(weeks: DataFrame) -> DataFrame:
    """Return each SKU's first week, next week, and units for the four weeks before the next week.

    A series only grows, so weeks outside the lag window are never needed again. A micro-batch
    therefore needs one state row per SKU rather than its full history.
    """
    next_week = shift_weeks(F.max("date").over(sku_window()), 1)
    lag_weeks = weeks_between("date", "coming_week")
    lag_exprs = {
        name: F.max_by("weekly_units", F.when(lag_weeks == lag, F.col("is_new"))).cast(
            "double"
        )
        for lag, name in enumerate(lag_column_names(), start=1)
    }
    return (
        weeks.withColumn("coming_week", next_week)
        .groupBy("sku_id", "coming_week")
        .agg(F.min("first_week").alias("first_week"), *alias_columns(lag_exprs))
        .withColumnRenamed("coming_week", "date")
        .fillna(0.0, lag_column_names())
    )


def _unpivot_lag_state(lag_state: DataFrame) -> DataFrame:
    """Unpivot `_build_lag_state` output into weekly rows so updated weeks can replace them."""
    return lag_state.select("*", F.posexplode(F.array(*lag_columns()))).select(
        "sku_id",
        shift_weeks("date", -1 - F.col("pos")).alias("date"),
        F.col("col").alias("weekly_units"),
        "first_week",
        F.lit(False).alias("is_new"),
    )
