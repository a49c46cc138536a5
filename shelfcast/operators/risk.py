"""Stockout and overstock risk, scored by comparing forward demand with the latest stock count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import to_flag, clip_lower
from shelfcast.operators.cleaning import (
    STOCK_QUANTITIES,
    clip_negatives,
    drop_null_keys,
)
from shelfcast.operators.dedup import get_latest_per_key
from shelfcast.sources.schemas import INGEST_SEQ, DEMAND_PLAN, FORECAST, RISK, STOCK

# The recommended actions.
REORDER = "Reorder now"
MARKDOWN = "Markdown / clear"
WATCH = "Watch / volatile"
HEALTHY = "Healthy"
ACTIONS = (REORDER, MARKDOWN, WATCH, HEALTHY)

# Stock on hand above this multiple of demand is overstock. Demand is clipped to the floor so that
# a SKU with no demand and only one or two units left is not flagged.
OVERSTOCK_MULTIPLE = 2
DEMAND_FLOOR = 1


def normalize_forward_demand(forward_demand: DataFrame) -> DataFrame:
    """Normalize a demand plan or forecast to a common schema: `sku_id`, `date` and `units`."""
    table = FORECAST if "forecast" in forward_demand.columns else DEMAND_PLAN
    (units_col,) = table.values
    return table.conform(forward_demand).select(
        *table.keys, F.col(units_col).alias("units")
    )


def horizon_demand(forward_demand: DataFrame) -> DataFrame:
    """Sum each SKU's demand over the plan or forecast horizon."""
    return (
        normalize_forward_demand(forward_demand)
        .groupBy("sku_id")
        .agg(F.sum("units").alias("horizon_demand"))
    )


def get_latest_stock_counts(raw_stock: DataFrame, repaired: bool = False) -> DataFrame:
    """Return the latest stock count per SKU, keeping the last ingested row if it was recounted.

    Negative quantities are clipped to 0 if `repaired` is true, and left unchanged otherwise.
    """
    stock_counts = drop_null_keys(STOCK.conform(raw_stock), STOCK).select(
        INGEST_SEQ, *STOCK.columns
    )
    latest = get_latest_per_key(stock_counts, ["sku_id"], ["date", INGEST_SEQ]).drop(
        INGEST_SEQ
    )
    return clip_negatives(latest, STOCK_QUANTITIES) if repaired else latest


def available_stock() -> Column:
    """Return on-hand plus on-order units, or null if either is null."""
    return F.col("on_hand_units") + F.col("on_order_units")


def stockout_flag() -> Column:
    """Return 1 if horizon demand exceeds available stock."""
    return to_flag(F.col("horizon_demand") > available_stock())


def overstock_flag(
    multiple: float = OVERSTOCK_MULTIPLE, demand_floor: float = DEMAND_FLOOR
) -> Column:
    """Return 1 if stock on hand exceeds `multiple` times demand. Open orders are excluded."""
    return to_flag(
        F.col("on_hand_units")
        > multiple * clip_lower(F.col("horizon_demand"), demand_floor)
    )


def recommend_action() -> Column:
    """Map the stockout and overstock flags to a recommended action."""
    has_stockout_risk = F.col("stockout_risk") == 1
    has_overstock_risk = F.col("overstock_risk") == 1
    return (
        F.when(has_stockout_risk & has_overstock_risk, WATCH)
        .when(has_stockout_risk, REORDER)
        .when(has_overstock_risk, MARKDOWN)
        .otherwise(HEALTHY)
    )


def add_risk_columns(df: DataFrame) -> DataFrame:
    """Add available stock, risk flags and the recommended action. Null stock is not flagged."""
    flagged = df.withColumns(
        {
            "available_stock": available_stock(),
            "stockout_risk": stockout_flag(),
            "overstock_risk": overstock_flag(),
        }
    )
    return flagged.withColumn("recommended_action", recommend_action())


def join_demand_and_stock(demand: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Left join the latest stock counts onto horizon demand. Only SKUs in `demand` are returned."""
    return demand.join(stock_counts, "sku_id", "left")


def score_risk(demand: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Build the risk table from the outputs of `horizon_demand` and `get_latest_stock_counts`."""
    return add_risk_columns(join_demand_and_stock(demand, stock_counts)).select(
        *RISK.columns
    )


def score_forward(
    forward_demand: DataFrame, raw_stock: DataFrame, repaired: bool = False
) -> DataFrame:
    """Build the risk table for a demand plan or forecast."""
    return score_risk(
        horizon_demand(forward_demand), get_latest_stock_counts(raw_stock, repaired)
    )


def score_launches(
    forward_demand: DataFrame, raw_stock: DataFrame, repaired: bool = False
) -> DataFrame:
    """Build the risk table for new SKUs. Stock quantities default to 0 for SKUs with no count."""
    joined = join_demand_and_stock(
        horizon_demand(forward_demand), get_latest_stock_counts(raw_stock, repaired)
    )
    filled_quantities = {
        name: F.when(F.isnull("date"), 0).otherwise(F.col(name))
        for name in STOCK_QUANTITIES
    }
    return add_risk_columns(joined.withColumns(filled_quantities)).select(*RISK.columns)


def count_actions(risk: DataFrame) -> DataFrame:
    """Count SKUs per recommended action and rank the actions by descending count."""
    action_counts = risk.groupBy("recommended_action").agg(F.count("*").alias("n_skus"))
    rank_window = Window.orderBy(
        F.desc("n_skus"), "recommended_action"
    )  # At most four rows.
    return action_counts.withColumn("count_rank", F.row_number().over(rank_window))
