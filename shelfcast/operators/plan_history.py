"""Evaluation of archived plans: forecast accuracy and the resulting recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import beats, bias, improvement_pct, wape
from shelfcast.operators.asof import asof_join
from shelfcast.operators.cleaning import STOCK_QUANTITIES, drop_null_keys
from shelfcast.operators.dedup import get_latest_per_key
from shelfcast.operators.enrichment import join_products, semi_join_by_date
from shelfcast.operators.risk import add_risk_columns
from shelfcast.sources.schemas import (
    INGEST_SEQ,
    LOADED_ON,
    PLAN_ARCHIVE,
    RISK,
    SKU_DATE_KEY,
    STOCK,
)
from shelfcast.sources.scratch import materialize

FIRST_SCORING = "New"
OUTCOME_DAYS = 42


def deduplicate_plans(archive: DataFrame) -> DataFrame:
    """Remove the duplicate rows that retried uploads leave in the archive."""
    return archive.select(*PLAN_ARCHIVE.columns).distinct()


def get_effective_plan(archive: DataFrame) -> DataFrame:
    """Return planned units per SKU and week from the latest plan issued before the week ended."""
    return (
        archive.filter(F.col("issued_on") < F.col("date"))
        .groupBy(*SKU_DATE_KEY)
        .agg(F.max_by("planned_units", "issued_on").alias("planned_units"))
    )


def compute_plan_accuracy_by_lead(archive: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute plan WAPE and bias by lead time, in days from the issue date to the planned week."""
    return (
        deduplicate_plans(archive)
        .join(semi_join_by_date(weekly, archive), list(SKU_DATE_KEY), "left")
        .groupBy(F.datediff("date", "issued_on").alias("lead_days"))
        .agg(
            F.count("*").alias("n_planned"),
            F.count("weekly_units").alias("n_scored"),
            wape("weekly_units", "planned_units").alias("wape"),
            bias("weekly_units", "planned_units").alias("bias"),
        )
    )


def plan_vs_naive_by_category(
    archive: DataFrame, weekly: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare plan WAPE per category with a naive forecast that repeats the issue week's demand."""
    plan_dates = archive.select(F.explode(F.array("date", "issued_on")).alias("date"))
    # Force a sort-merge join: weekly rows compress so well that millions of them look small
    # enough to broadcast.
    weekly = materialize(semi_join_by_date(weekly, plan_dates)).hint("merge")
    naive_forecast = weekly.withColumnsRenamed(
        {"date": "issued_on", "weekly_units": "naive_units"}
    )
    scored = (
        deduplicate_plans(archive)
        .join(weekly, list(SKU_DATE_KEY))
        .join(naive_forecast, ["sku_id", "issued_on"])
    )
    return (
        join_products(scored, products, ["category"])
        .groupBy("category")
        .agg(
            F.count("*").alias("n_scored"),
            wape("weekly_units", "planned_units").alias("plan_wape"),
            wape("weekly_units", "naive_units").alias("naive_wape"),
        )
        .withColumn("plan_beats_naive", beats("plan_wape", "naive_wape"))
        .withColumn("improvement_pct", improvement_pct("plan_wape", "naive_wape"))
    )


def build_risk_history(archive: DataFrame, raw_stock: DataFrame) -> DataFrame:
    """Score every archived plan against the latest stock snapshot available on its issue date."""
    demand = (
        deduplicate_plans(archive)
        .groupBy("issued_on", "sku_id")
        .agg(F.sum("planned_units").alias("horizon_demand"))
    )
    snapshots = drop_null_keys(raw_stock, STOCK).select(
        "sku_id",
        F.greatest("date", LOADED_ON).alias("issued_on"),
        F.col("date").alias("snapshot_date"),
        INGEST_SEQ,
        *STOCK_QUANTITIES,
    )
    recency_order = ["snapshot_date", INGEST_SEQ]
    latest_snapshots = get_latest_per_key(
        snapshots, ["sku_id", "issued_on"], recency_order
    )
    scored = add_risk_columns(
        asof_join(demand, latest_snapshots, on="issued_on", prefer=recency_order)
    )
    return scored.select("issued_on", *RISK.columns, "snapshot_date")


def count_action_transitions(risk_history: DataFrame) -> DataFrame:
    """Count SKUs per recommended action transition and issue date, including unchanged actions."""
    scoring_window = Window.partitionBy("sku_id").orderBy("issued_on")
    transitions = risk_history.select(
        "issued_on",
        F.lag("recommended_action", 1, FIRST_SCORING)
        .over(scoring_window)
        .alias("from_action"),
        F.col("recommended_action").alias("to_action"),
    )
    return transitions.groupBy(*transitions.columns).agg(F.count("*").alias("n_skus"))


def evaluate_stockout_flags(
    risk_history: DataFrame, stock: DataFrame, outcome_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Compute stockout rates for flagged and unflagged SKUs in the `outcome_days` after scoring.

    Risk flags and cleaned snapshots are unioned into one timeline per SKU to avoid a range join.
    """
    risk_flags = risk_history.select(
        "sku_id", F.col("issued_on").alias("date"), "stockout_risk"
    )
    timeline = risk_flags.unionByName(
        stock.select(*SKU_DATE_KEY, "on_hand_units"), allowMissingColumns=True
    )
    outcome_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1, outcome_days)
    )
    return (
        timeline.withColumn("lowest", F.min("on_hand_units").over(outcome_window))
        .filter(F.isnotnull("stockout_risk"))
        .groupBy(F.col("date").alias("issued_on"), "stockout_risk")
        .agg(
            F.count("*").alias("n_skus"),
            F.count("lowest").alias("n_observed"),
            F.count_if(F.col("lowest") == 0).alias("n_ran_out"),
        )
        .withColumn("ran_out_share", F.try_divide("n_ran_out", "n_observed"))
    )
