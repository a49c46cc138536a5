"""Helpers for building small test DataFrames and collecting their rows."""

import datetime
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import TableSchema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
}


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=day_number - 1)


def sunday(week: int) -> datetime.date:
    """Return the Sunday that ends the given week, where week 1 ends on 7 January 2024."""
    return day(7 * week)


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def add_loader_columns(rows: Iterable[Sequence], start_id: int = 1) -> list[tuple]:
    """Prepend the loader's metadata columns: a sequential ID and a fixed load date."""
    return [(row_id, day(400), *row) for row_id, row in enumerate(rows, start=start_id)]


def make_raw_extract(
    spark: SparkSession, schema: TableSchema, rows: Iterable[Sequence], start_id=1
) -> DataFrame:
    """Build a raw extract DataFrame, using the order of the rows as the ingestion order."""
    return make_df(spark, schema.ddl, add_loader_columns(rows, start_id))


def make_weekly_series(
    spark: SparkSession, units_by_sku: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Build a weekly demand DataFrame with every SKU's series starting in week 1."""
    rows = [
        (sku, sunday(week), units)
        for sku, series in units_by_sku.items()
        for week, units in enumerate(series, start=1)
    ]
    return make_df(spark, "sku_id string, date date, weekly_units bigint", rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
