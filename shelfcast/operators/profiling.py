"""Data profiling for large tables, using fixed-size mergeable sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import make_struct
from shelfcast.functions.dates import month_start
from shelfcast.operators.cleaning import all_not_null, drop_null_keys
from shelfcast.operators.enrichment import join_products
from shelfcast.sources.schemas import LOADER_COLUMNS, SALES

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# HyperLogLog distinct counts use 2**15 registers, for a standard error of about 0.6%.
DISTINCT_COUNT_BITS = 15


def estimate_price_medians(raw_sales: DataFrame) -> DataFrame:
    """Return the count and approximate median of non-null prices per SKU."""
    return (
        raw_sales.filter(all_not_null(["sku_id", "unit_price"]))
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("n_prices"),
            F.percentile_approx("unit_price", 0.5, PERCENTILE_ACCURACY).alias(
                "median_price"
            ),
        )
    )


def estimate_demand_quantiles(
    weekly: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of weekly SKU demand per category."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("weekly_units", fractions, PERCENTILE_ACCURACY)
    units_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), F.col("levels"))
    return (
        join_products(weekly, products, ["category"])
        .groupBy("category")
        .agg(F.count("*").alias("n_weeks"), quantiles.alias("levels"))
        .select(
            "category", "n_weeks", F.explode(units_by_percentile).alias("pct", "units")
        )
        .select("category", "pct", "n_weeks", "units")
    )


def active_skus(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct SKUs sold per category, by month and overall (null `month_start`).

    Sales must be aggregated to one row per SKU to avoid skew in the product join. After that, an
    exact count is cheaper than a sketch.
    """
    months = F.array_append(
        F.collect_set(month_start("date")), F.lit(None).cast("date")
    )
    months_by_sku = (
        drop_null_keys(raw_sales, SALES)
        .filter(F.col("units_sold") > 0)
        .groupBy("sku_id")
        .agg(months.alias("months"))
    )
    return (
        join_products(months_by_sku, products, ["category"])
        .withColumn("month_start", F.explode("months"))
        .groupBy("category", "month_start")
        .agg(F.count("*").alias("active_skus"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one pass over each table."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        make_struct(
            table_name=table_name,
            column_name=name,
            n_rows=F.count("*"),
            n_nulls=F.count_if(F.isnull(name)),
            n_distinct=_estimate_distinct(name),
        )
        for name in df.drop(*LOADER_COLUMNS).columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _estimate_distinct(column: str) -> Column:
    # Hash the values first: the HLL sketch rejects dates and doubles, and ignores empty strings.
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_COUNT_BITS))


def find_heavy_hitter_skus(
    raw_sales: DataFrame, share_threshold: float = 0.01
) -> DataFrame:
    """Find SKUs that account for more than `share_threshold` of the sales rows with a SKU.

    A frequent-items sketch yields at most `2 / share_threshold` candidates with no false negatives.
    These are then counted, with all other SKUs in a single group, so shuffle size is independent
    of SKU cardinality.
    """
    sku = F.col("sku_id")
    sku_ids = raw_sales.filter(sku.isNotNull()).select(sku)
    (candidates,) = sku_ids.freqItems(["sku_id"], share_threshold / 2).first()
    counts = sku_ids.groupBy(F.when(sku.isin(candidates), sku).alias("sku_id")).count()
    return counts.select(
        sku,
        F.col("count").alias("approx_rows"),
        F.sum("count").over(Window.partitionBy()).alias("total_rows"),
    ).filter(
        sku.isNotNull() & (F.col("approx_rows") > share_threshold * F.col("total_rows"))
    )
