"""Streaming jobs that maintain tables derived from raw sales rows."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_constant, week_ending
from shelfcast.functions.metrics import bias, wape
from shelfcast.operators.cleaning import SALES_AMOUNTS, all_not_null, drop_null_keys
from shelfcast.operators.dedup import dedup_sku_days, dedup_hot_keys
from shelfcast.operators.enrichment import (
    join_calendar,
    join_products,
    semi_join_by_date,
)
from shelfcast.operators.joins import bloom_filter_by_keys
from shelfcast.operators.plan_history import get_effective_plan
from shelfcast.operators.weekly import (
    align_to_week_end,
    first_per_weekday,
    sum_daily_units,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import INGEST_SEQ, LOADED_ON, SALES, SKU_DATE_KEY
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.stored_tables import KeyedTable
from shelfcast.streaming.job import StreamJob, build_upsert_job

# Sales are expected to arrive one day after the sale date.
EXPECTED_DELAY_DAYS = 1


def quality_counters(sales: DataFrame, output: Folder) -> StreamJob:
    """Count total, incomplete, negative and late rows per load date."""
    delay_days = F.datediff(LOADED_ON, "date")
    counters = sales.groupBy(LOADED_ON).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~all_not_null(SALES.keys)).alias("n_null_key"),
        F.count_if(~all_not_null(SALES_AMOUNTS)).alias("n_missing"),
        F.count_if((F.col("units_sold") < 0) | (F.col("revenue") < 0)).alias(
            "n_negative"
        ),
        F.count_if(delay_days > EXPECTED_DELAY_DAYS).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return build_upsert_job(counters, [LOADED_ON], output)


def deduplicated_sales(
    sales: DataFrame, products: DataFrame, calendar: DataFrame, output: Folder
) -> StreamJob:
    """Keep the first ingested row per SKU and date, enriched with category and calendar data.

    Duplicates can arrive arbitrarily late, so Spark's state store would hold a second copy of the
    whole table. Instead, each micro-batch is deduplicated against the stored rows for its dates.
    """
    categories = materialize(products.select("sku_id", "category"))
    table = KeyedTable(output / "table", SKU_DATE_KEY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = dedup_hot_keys(batch_df).withColumn("is_new", F.lit(True))
        if table.exists():
            keys = batch_df.filter(table.period().isin(table.periods())).select(
                *SKU_DATE_KEY
            )
            keys = materialize(keys, output.spark)
            existing = bloom_filter_by_keys(
                semi_join_by_date(table.read_around(keys), keys), keys, SKU_DATE_KEY
            )
            candidates = candidates.unionByName(
                existing.select(*SKU_DATE_KEY, INGEST_SEQ), allowMissingColumns=True
            )
        new_sales = dedup_sku_days(candidates).filter("is_new")
        enriched_sales = join_calendar(join_products(new_sales, categories), calendar)
        table.upsert(
            enriched_sales.select(
                *batch_df.columns, "category", "is_holiday", "promo_event"
            )
        )

    valid_sales = drop_null_keys(sales, SALES).select(*SALES.columns, INGEST_SEQ)
    return StreamJob(valid_sales, process_batch, output, table)


def aggregate_deduplicated_weeks(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum units and count days per SKU and week, using each day's first ingested row.

    A day is skipped if that row has null units. The state is one fixed-size row per SKU and week,
    which is also used for deduplication.
    """
    daily_units = first_per_weekday("units_sold")
    n_days = reduce(add, (units.isNotNull().cast("int") for units in daily_units))
    return (
        align_to_week_end(drop_null_keys(df, SALES))
        .groupBy(*SKU_DATE_KEY)
        .agg(
            sum_daily_units(daily_units).alias("weekly_units"),
            n_days.alias("n_days"),
            *extra_aggs
        )
        .filter(F.col("n_days") > 0)
    )


def weekly_demand(sales: DataFrame, output: Folder) -> StreamJob:
    """Maintain weekly units per SKU, updating a week whenever late data arrives."""
    return build_upsert_job(
        aggregate_deduplicated_weeks(sales), list(SKU_DATE_KEY), output
    )


def plan_tracking(sales: DataFrame, archive: DataFrame, output: Folder) -> StreamJob:
    """Update each planned week's error metrics as its sales arrive.

    A micro-batch reads the plan and the accumulated sales only for the weeks it contains.
    """
    plan = KeyedTable(create_scratch_folder(output.spark), SKU_DATE_KEY, period="week")
    plan.replace(get_effective_plan(archive))
    date_range = plan.read().agg(F.min("date"), F.max("date")).first()
    sales_in_range = sales.filter(
        week_ending("date").between(*map(date_constant, date_range))
    )
    sku_weeks = KeyedTable(output / "sku_weeks", SKU_DATE_KEY, period="week")
    table = KeyedTable(output / "table", ["date"], period="year")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        weeks = materialize(batch_df, output.spark)
        updated_weeks = sku_weeks.upsert(
            weeks.join(plan.read_around(weeks), list(SKU_DATE_KEY))
        )
        table.upsert(_compute_plan_errors(sku_weeks.read_around(updated_weeks)))

    return StreamJob(
        aggregate_deduplicated_weeks(sales_in_range), process_batch, output, table
    )


def _compute_plan_errors(sku_weeks: DataFrame) -> DataFrame:
    by_week = sku_weeks.withColumnRenamed("planned_units", "planned").groupBy("date")
    return by_week.agg(
        F.count("*").alias("n_skus"),
        F.sum("weekly_units").alias("actual_units"),
        F.sum("planned").alias("planned_units"),
        wape("weekly_units", "planned").alias("wape"),
        bias("weekly_units", "planned").alias("bias"),
    )
