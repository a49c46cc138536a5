"""Data quality checks that report issues cleaning can't resolve, for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import explode_non_null
from shelfcast.functions.numbers import is_true
from shelfcast.operators.cleaning import drop_null_keys
from shelfcast.operators.enrichment import join_by_date
from shelfcast.operators.salting import salted_join
from shelfcast.operators.weekly import sku_window
from shelfcast.sources.schemas import INGEST_SEQ, SALES, STOCK, TableSchema
from shelfcast.sources.scratch import materialize

SUSPECT_PRICE_FACTOR = 10


def find_conflicting_keys(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return (date, SKU) keys with conflicting rows and the ingest sequence that cleaning keeps."""
    return _find_table_conflicts(sales, SALES, F.min(INGEST_SEQ)).unionByName(
        _find_table_conflicts(stock, STOCK, F.max(INGEST_SEQ))
    )


def _find_table_conflicts(
    raw: DataFrame, schema: TableSchema, kept_seq_agg: Column
) -> DataFrame:
    return (
        drop_null_keys(raw, schema)
        .groupBy(*schema.columns)
        .agg(F.count("*").alias("copies"), kept_seq_agg.alias(INGEST_SEQ))
        .groupBy(F.lit(schema.name).alias("table_name"), "date", "sku_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            kept_seq_agg.alias("kept_seq"),
        )
        .filter(F.col("n_versions") > 1)
    )


def sales_integrity_checks(
    sales: DataFrame, products: DataFrame, calendar: DataFrame, raw_stock: DataFrame
) -> DataFrame:
    """Summarize, per SKU, cleaned sales with no launched product, calendar day or stock count."""
    sale_date = F.col("date")
    first_stock_dates = raw_stock.groupBy("sku_id").agg(
        F.min("date").alias("first_count")
    )
    known_skus = products.select("sku_id", "launch_date", F.lit(True).alias("is_known"))
    calendar_dates = calendar.select("date", F.lit(True).alias("is_listed"))
    first_day, last_day = (
        calendar.agg(agg_func("date")).scalar() for agg_func in (F.min, F.max)
    )
    is_outside_calendar = is_true(~sale_date.between(first_day, last_day))
    checks = {
        "unknown_sku": F.isnull("is_known"),
        "before_launch": sale_date < F.col("launch_date"),
        "outside_calendar": is_outside_calendar,
        "calendar_gap": ~is_outside_calendar & F.isnull("is_listed"),
        "no_stock_yet": ~is_true(F.col("first_count") <= sale_date),
    }
    violations = [F.when(condition, name) for name, condition in checks.items()]
    enriched_sales = sales.join(known_skus, "sku_id", "left").join(
        first_stock_dates, "sku_id", "left"
    )
    return (
        explode_non_null(
            join_by_date(enriched_sales, calendar_dates), violations, "problem"
        )
        .groupBy("sku_id", "problem")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_suspect_prices(
    sales: DataFrame, factor: float = SUSPECT_PRICE_FACTOR
) -> DataFrame:
    """Return cleaned sales priced at least `factor` or at most 1/`factor` times the SKU median."""
    ratio = F.col("price_ratio")
    return (
        sales.withColumn("median_price", F.median("unit_price").over(sku_window()))
        .withColumn("price_ratio", F.try_divide("unit_price", "median_price"))
        .filter((ratio >= factor) | (ratio * factor <= 1))
        .select(
            "date", "sku_id", "revenue", "unit_price", "median_price", "price_ratio"
        )
    )


def find_misspelled_sku_ids(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Find unknown SKU ids in sales that match a known id except for case, padding or scan noise.

    Ids are matched exactly everywhere else, so these sales are missing from the real SKU's demand.
    """
    normalized_id = F.upper(F.regexp_extract("sku_id", "[A-Za-z0-9-]+", 0)).alias(
        "code"
    )
    known_skus = products.groupBy(normalized_id).agg(
        F.min("sku_id").alias("likely_sku_id")
    )
    unknown_skus = (
        raw_sales.groupBy("sku_id")
        .agg(F.count("*").alias("n_rows"), F.sum("units_sold").alias("units_sold"))
        .join(products, "sku_id", "left_anti")
        .select("*", normalized_id)
    )
    # Salt the join to handle skew: a stuck scanner can add any number of suffixes to one code.
    candidates = unknown_skus.filter(F.col("code") != "").withColumn(
        "id_hash", F.xxhash64("sku_id")
    )
    matched = salted_join(materialize(candidates), known_skus, "code", "id_hash")
    return matched.select("sku_id", "likely_sku_id", "n_rows", "units_sold")
