"""Markdown pricing to clear overstock, based on historical price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.enrichment import join_products
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.risk import MARKDOWN, OVERSTOCK_MULTIPLE
from shelfcast.operators.weekly import aggregate_weekly_sales
from shelfcast.sources.scratch import materialize

# Minimum variation in a category's log prices needed to estimate its elasticity.
MIN_PRICE_VARIATION = 1e-6


def estimate_price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the slope of log weekly units on log price per category, with SKU fixed effects."""
    paid_sales = sales.filter((F.col("units_sold") > 0) & (F.col("revenue") > 0))
    weekly = aggregate_weekly_sales(paid_sales, F.sum("revenue").alias("revenue"))
    log_price = F.log(F.col("revenue") / F.col("weekly_units"))
    log_units = F.log("weekly_units")
    sku_stats = weekly.groupBy("sku_id").agg(
        F.count("*").alias("n_weeks"),
        F.regr_sxy(log_units, log_price).alias("covariation"),
        F.regr_sxx(log_units, log_price).alias("variation"),
    )
    variation = F.sum("variation")
    slope = F.when(variation >= MIN_PRICE_VARIATION, F.sum("covariation") / variation)
    by_category = join_products(sku_stats, products, ["category"]).groupBy("category")
    return by_category.agg(F.sum("n_weeks").alias("n_weeks"), slope.alias("elasticity"))


def build_markdown_plan(
    risk: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the price that would clear the excess stock of each SKU flagged for markdown.

    The price is null unless the SKU has a list price, positive demand and negative elasticity.
    """
    # Wrap the category in a struct to make the join null-safe.
    join_key = F.struct("category").alias("group")
    elasticities = materialize(
        estimate_price_elasticity(sales, products).select(
            join_key, "n_weeks", "elasticity"
        )
    )
    markdown_skus = risk.filter(F.col("recommended_action") == MARKDOWN)
    overstock = join_products(
        markdown_skus.select("sku_id", "horizon_demand", "on_hand_units"),
        products,
        ["category", "unit_cost", "list_price"],
    )
    demand = F.col("horizon_demand")
    elasticity = F.col("elasticity")
    required_lift = F.col("on_hand_units") / (OVERSTOCK_MULTIPLE * demand)
    price = F.when(
        (elasticity < 0) & (demand > 0),
        F.col("list_price") * required_lift ** (1 / elasticity),
    )
    return join_lookup(
        overstock.select("*", join_key), elasticities, "group", "sku_id", "left"
    ).select(
        *overstock.columns,
        F.coalesce("n_weeks", F.lit(0)).alias("n_weeks"),
        elasticity,
        price.alias("markdown_price"),
        (price < F.col("unit_cost")).alias("below_cost"),
    )
