import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning
from shelfcast.operators.dedup import dedup_exact
from shelfcast.operators.enrichment import build_analysis_table
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import (
    INGEST_SEQ,
    CALENDAR,
    PRODUCTS,
    SALES,
    STOCK,
    Extracts,
)
from tests.compare import assert_same_rows
from tests.rows import day, make_raw_extract, make_df, collect_sorted

# Day, units, revenue and price for one SKU, in ingestion order.
EXAMPLE_SALES = [
    (1, 2, 20, 10),
    (1, 2, 20, 10),
    (1, 9, 90, 10),
    (2, 3, None, 20),
    (3, 4, 120, None),
    (4, 0, 0, None),
    (5, 5, None, None),
    (6, -2, None, 40),
    (7, None, 50, 50),
    (8, 2, -10, None),
]


@pytest.fixture
def sales(spark):
    return make_raw_extract(
        spark, SALES, [(day(n), "A", *amounts, 0) for n, *amounts in EXAMPLE_SALES]
    )


def test_clean_sales_applies_rules_in_order(sales):
    assert collect_sorted(
        cleaning.clean_sales(sales), "date", *cleaning.SALES_AMOUNTS
    ) == [
        (day(1), 2, 20, 10),
        (day(2), 3, 60, 20),
        (day(3), 4, 120, 30),
        (day(4), 0, 0, 25),
        (day(6), 0, 0, 40),
        (day(8), 2, 0, -5),
    ]


def test_dedup_exact_counts_duplicates_and_keeps_first_ingest_seq(sales):
    first_day = dedup_exact(sales).filter(F.col("date") == day(1))
    assert collect_sorted(first_day, INGEST_SEQ, "copies") == [(1, 2), (3, 1)]


def test_clean_products_keeps_first_row_even_with_null_cost(spark):
    rows = [
        ("A", " home-OFFICE ", "x", day(1), None, 100),
        ("A", "Other", "y", day(2), 50, 100),
    ]
    cleaned = cleaning.clean_products(make_raw_extract(spark, PRODUCTS, rows))
    assert collect_sorted(cleaned) == [("A", "Home-Office", "x", day(1), 62, 100)]


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("sales", cleaning.clean_sales),
        ("products", cleaning.clean_products),
        ("stock", cleaning.clean_stock),
    ],
)
def test_cleaning_is_order_independent_and_idempotent(spark, awkward_dir, table, clean):
    raw = getattr(Inputs(spark, awkward_dir), table)
    cleaned = clean(raw)
    assert_same_rows(clean(raw.repartition(5)), cleaned)
    assert_same_rows(clean(cleaned.withColumn(INGEST_SEQ, F.lit(1))), cleaned)


def test_extra_columns_are_preserved_and_name_collisions_are_suffixed(spark):
    raw = Extracts(
        make_raw_extract(spark, SALES, [(day(1), "A", 1, 5, 5, 0)]),
        make_raw_extract(spark, PRODUCTS, [("A", "Camping", "Tents", day(1), 3, 5)]),
        make_df(spark, CALENDAR.ddl, [(day(1), 1, 1, "Winter", None, None)]),
        make_raw_extract(spark, STOCK, [(day(1), "A", 4, 0, 7, 2)]),
    )
    extracts = Extracts(*(df.withColumn("note", F.lit(n)) for n, df in enumerate(raw)))
    note_cols = ["note", "note_sku", "note_cal", "note_stock"]
    assert collect_sorted(build_analysis_table(extracts), *note_cols, "is_holiday") == [
        (0, 1, 2, 3, 0)
    ]
