"""Stock count reports: current position, stockouts, reconciliation and inventory value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns, sum_columns
from shelfcast.functions.dates import shift_weeks, week_ending, week_range
from shelfcast.functions.numbers import total
from shelfcast.operators.cleaning import STOCK_QUANTITIES, clean_stock, drop_null_keys
from shelfcast.operators.enrichment import join_products
from shelfcast.operators.risk import available_stock, get_latest_stock_counts
from shelfcast.operators.weekly import sku_date_window
from shelfcast.sources.schemas import SKU_DATE_KEY, STOCK


def stock_position(raw_stock: DataFrame) -> DataFrame:
    """Return each SKU's latest raw stock count and its age relative to the latest count overall."""
    return get_latest_stock_counts(raw_stock).select(
        "sku_id",
        "date",
        *STOCK.values,
        available_stock().alias("available_stock"),
        F.datediff(_get_latest_count_date(raw_stock).scalar(), "date").alias(
            "age_days"
        ),
    )


def find_stockout_episodes(stock: DataFrame) -> DataFrame:
    """Find runs of consecutive zero counts in cleaned stock, keyed by SKU and restock date."""
    lookahead_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_stock_date = F.when(F.col("on_hand_units") > 0, F.col("date"))
    episodes = (
        stock.withColumn("restocked_on", F.min(in_stock_date).over(lookahead_window))
        .filter(F.col("on_hand_units") == 0)
        .groupBy("sku_id", "restocked_on")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_counts"),
        )
    )
    return episodes.select(
        "sku_id",
        "first_date",
        "last_date",
        "n_counts",
        "restocked_on",
        F.datediff("restocked_on", "first_date").alias("days_out"),
    )


def reconcile_stock_counts(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile each pair of consecutive cleaned stock counts with the cleaned sales between them.

    A count precedes same-day sales. A gain is a receipt if the opening count had open orders.
    Counts and sales are unioned so that one window computes the running total and pairs the counts.
    Cleaned sales are already partitioned by SKU, so only the counts need to be shuffled.
    """
    stock_counts = stock.filter(F.isnotnull("on_hand_units")).select(
        *SKU_DATE_KEY, *STOCK_QUANTITIES
    )
    events = stock_counts.repartition("sku_id").unionByName(
        sales.select(*SKU_DATE_KEY, "units_sold"), allowMissingColumns=True
    )
    event_window = Window.partitionBy("sku_id").orderBy(
        "date", F.isnull("on_hand_units")
    )
    cumulative_sold = F.coalesce(F.sum("units_sold").over(event_window), F.lit(0))
    count_pairs = (
        events.withColumn("sold_before", cumulative_sold)
        .filter(F.isnotnull("on_hand_units"))
        .withColumn("next", F.lead(F.struct("*")).over(event_window))
        .filter(F.isnotnull("next"))
    )
    sold_units = F.col("next.sold_before") - F.col("sold_before")
    discrepancy = F.col("next.on_hand_units") - F.col("on_hand_units") + sold_units
    finding = (
        F.when(discrepancy == 0, "balanced")
        .when(discrepancy < 0, "loss")
        .when(F.col("on_order_units") > 0, "receipt")
        .otherwise("unexplained_gain")
    )
    return count_pairs.select(
        "sku_id",
        F.col("date").alias("from_date"),
        F.col("next.date").alias("to_date"),
        F.col("on_hand_units").alias("opening_units"),
        F.col("next.on_hand_units").alias("closing_units"),
        sold_units.alias("sold_units"),
        discrepancy.alias("gap_units"),
        finding.alias("finding"),
    )


def compute_weekly_stock_value(raw_stock: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stock units and value at cost per category and week, forward-filling SKU counts.

    Counts with the same validity interval are aggregated before being exploded into weeks.
    """
    next_count_week = week_ending(F.lead("date").over(sku_date_window()))
    final_week = week_ending(_get_latest_count_date(raw_stock).scalar())
    validity_intervals = (
        clean_stock(raw_stock)
        .withColumn("last_week", shift_weeks(next_count_week, -1))
        .withColumns(
            {
                "first_week": week_ending("date"),
                "last_week": F.coalesce("last_week", final_week),
            }
        )
        .filter(F.col("first_week") <= F.col("last_week"))
    )
    stock_value = F.col("on_hand_units") * F.col("unit_cost")
    metrics = {
        "n_skus": F.count("*"),
        "on_hand_units": total("on_hand_units"),
        "stock_value": total(stock_value),
        "n_unvalued": F.count_if(stock_value.isNull()),
    }
    return (
        join_products(validity_intervals, products, ["category", "unit_cost"])
        .groupBy("category", "first_week", "last_week")
        .agg(*alias_columns(metrics))
        .withColumn("date", F.explode(week_range("first_week", "last_week")))
        .groupBy("category", "date")
        .agg(*sum_columns(metrics))
    )


def _get_latest_count_date(raw_stock: DataFrame) -> DataFrame:
    return drop_null_keys(raw_stock, STOCK).agg(F.max("date"))
