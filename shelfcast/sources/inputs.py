"""Readers for input tables stored as Parquet or as CSV with a header."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import schemas
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import (
    INGEST_SEQ,
    EXTRACT_TABLES,
    LOADED_ON,
    Extracts,
    TableSchema,
)
from shelfcast.sources.sinks import read_parquet
from shelfcast.sources.text_files import (
    file_split,
    number_in_file_order,
    read_landing_lines,
    scan_csv,
    cast_csv_columns,
)


class Inputs:
    """Input tables in a data folder, each a `<name>.parquet` or `<name>.csv` file or folder.

    Tables are cast to their declared schemas, and extra columns pass through. If an extract lacks
    the ingestion metadata columns, they are derived from file order and file modification date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._scans: dict[str, tuple[Folder, DataFrame]] = {}

    @cached_property
    def sales(self) -> DataFrame:
        return self._read(schemas.SALES)

    @cached_property
    def products(self) -> DataFrame:
        return self._read(schemas.PRODUCTS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read(schemas.CALENDAR)

    @cached_property
    def stock(self) -> DataFrame:
        return self._read(schemas.STOCK)

    @cached_property
    def plan(self) -> DataFrame:
        return self._read(schemas.DEMAND_PLAN)

    @cached_property
    def plan_archive(self) -> DataFrame:
        return self._read(schemas.PLAN_ARCHIVE)

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """Raw lines to ingest, from the feed folders if any exist, else from the lines table."""
        if any((self.folder / feed).exists() for feed in schemas.FEEDS):
            return read_landing_lines(self.folder)
        return self._read(schemas.DELIVERED_LINES)

    @cached_property
    def extracts(self) -> Extracts:
        """The four extracts, all validated before any is read."""
        self.check(*EXTRACT_TABLES)
        return Extracts(self.sales, self.products, self.calendar, self.stock)

    def check(self, *tables: TableSchema) -> None:
        """Raise if any table is missing or lacks required columns. No rows are read."""
        for table in tables:
            if table.name not in self._scans:
                source = self._locate(table)
                df = scan(source)
                table.require_columns(df)
                self._scans[table.name] = source, df

    def _read(self, table: TableSchema) -> DataFrame:
        self.check(table)
        return _apply_declared_schema(table, *self._scans[table.name])

    def _locate(self, table: TableSchema) -> Folder:
        for name in (table.name, *table.other_names):
            for suffix in (".parquet", ".csv"):
                if (source := self.folder / f"{name}{suffix}").exists():
                    return source
        raise FileNotFoundError(
            f"{self.folder.path} has neither {table.name}.parquet nor {table.name}.csv"
        )


def scan(source: Folder) -> DataFrame:
    """Read a raw table as CSV if its name ends in `.csv`, otherwise as Parquet."""
    return scan_csv(source) if _is_csv(source) else read_parquet(source)


def _apply_declared_schema(
    table: TableSchema, source: Folder, df: DataFrame
) -> DataFrame:
    if table.is_extract and LOADED_ON not in df.columns:
        df = df.withColumn(LOADED_ON, F.to_date("_metadata.file_modification_time"))
    df = cast_csv_columns(df, table) if _is_csv(source) else table.conform(df)
    if not table.is_extract:
        return df
    if INGEST_SEQ not in df.columns:
        df = number_in_file_order(df.select("*", file_split()), INGEST_SEQ)
    return TableSchema(table.name, schemas.LOADER_COLUMNS).conform(df)


def _is_csv(source: Folder) -> bool:
    return source.name.endswith(".csv")
