"""Queries for stock positions, risk scores, and evaluation of historical plans and scores."""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.operators import plan_history, replenishment, risk, stock
from shelfcast.operators.cleaning import clean_products, clean_sales, clean_stock
from shelfcast.operators.features import build_features, drop_warmup
from shelfcast.operators.weekly import (
    weekly_demand_from_raw,
    aggregate_raw_weekly_sales,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SKU_DATE_KEY
from shelfcast.sources.scratch import materialize, create_scratch_folder


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned SKUs by recommended action."""
    inputs = Inputs(spark, data_dir)
    return risk.count_actions(risk.score_forward(inputs.plan, inputs.stock))


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counted SKU's stock position as used in scoring, with the age of the count."""
    return stock.stock_position(Inputs(spark, data_dir).stock)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each SKU's out-of-stock periods, during which sales understate demand."""
    return stock.find_stockout_episodes(clean_stock(Inputs(spark, data_dir).stock))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost in each completed stockout."""
    inputs = Inputs(spark, data_dir)
    stock_counts = materialize(
        clean_stock(inputs.stock).select(*SKU_DATE_KEY, "on_hand_units")
    )
    sales = clean_sales(inputs.sales)
    return replenishment.estimate_lost_sales(
        stock_counts, sales, clean_products(inputs.products)
    )


def reorder_point_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selling SKU's reorder point with that implied by recent demand and lead time."""
    inputs = Inputs(spark, data_dir)
    weekly = materialize(aggregate_raw_weekly_sales(inputs.sales))
    return replenishment.review_reorder_points(
        weekly, risk.get_latest_stock_counts(inputs.stock)
    )


def reorder_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the service and stock levels from applying the reorder policy every week."""
    inputs = Inputs(spark, data_dir)
    weekly_features = drop_warmup(build_features(weekly_demand_from_raw(inputs.sales)))
    return replenishment.simulate_reorder_policy(
        weekly_features, clean_stock(inputs.stock)
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive stock counts against sales to find unexplained losses and gains."""
    inputs = Inputs(spark, data_dir)
    return stock.reconcile_stock_counts(
        clean_stock(inputs.stock), clean_sales(inputs.sales)
    )


def weekly_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value by category and week."""
    inputs = Inputs(spark, data_dir)
    return stock.compute_weekly_stock_value(
        inputs.stock, clean_products(inputs.products)
    )


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKU action transitions between consecutive scoring runs to measure stability."""
    inputs = Inputs(spark, data_dir)
    history = plan_history.build_risk_history(inputs.plan_archive, inputs.stock)
    return plan_history.count_action_transitions(history)


def stockout_flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stockout rates over the following six weeks for flagged and unflagged SKUs."""
    inputs = Inputs(spark, data_dir)
    history = plan_history.build_risk_history(inputs.plan_archive, inputs.stock)
    return plan_history.evaluate_stockout_flags(history, clean_stock(inputs.stock))


def plan_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of archived plans by forecast lead time."""
    inputs = Inputs(spark, data_dir)
    weekly = weekly_demand_from_raw(inputs.sales)
    return plan_history.compute_plan_accuracy_by_lead(inputs.plan_archive, weekly)


def plan_vs_naive_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archived plans with a naive last-known-week baseline, by category."""
    inputs = Inputs(spark, data_dir)
    weekly = weekly_demand_from_raw(inputs.sales)
    products = clean_products(inputs.products)
    return plan_history.plan_vs_naive_by_category(inputs.plan_archive, weekly, products)
