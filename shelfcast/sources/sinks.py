"""Writers for tables and reports, and their corresponding readers.

Every writer requires an output folder that doesn't exist yet. Jobs get one from `VersionedFolder`.
"""

from pyspark.sql import DataFrame

from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import TableSchema

# Standard CSV, in which a quote is escaped by doubling it. IDs are compared exactly, so leading
# and trailing whitespace must be preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both missing fields and quoted empty strings as null unless `nullValue` is overridden.
_NULL_SENTINEL = chr(0xFFFF)


def write_parquet(df: DataFrame, folder: Folder) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame backed by the written files."""
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def read_parquet(folder: Folder) -> DataFrame:
    """Read a Parquet table, such as one written by `write_parquet`."""
    return folder.spark.read.parquet(folder.path)


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write `df` as CSV files, each with a header."""
    df.write.options(**CSV_DIALECT).csv(folder.path, lineSep="\n")


def read_written_csv(folder: Folder, table: TableSchema) -> DataFrame:
    """Read `write_csv` output, preserving whitespace, line breaks and empty strings."""
    return folder.spark.read.options(**CSV_DIALECT).csv(
        folder.path,
        schema=table.ddl,
        enforceSchema=False,
        lineSep="\n",
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )


def write_json_report(report: DataFrame, folder: Folder) -> None:
    """Write a single-row report as one JSON object, including null fields."""
    report.repartition(1).write.json(folder.path, ignoreNullFields=False)


def read_json_report(folder: Folder, table: TableSchema) -> DataFrame:
    """Read a single-object JSON report, either single-line or pretty-printed."""
    return folder.spark.read.json(
        folder.path, schema=table.ddl, multiLine=True, mode="FAILFAST"
    )


def write_text_log(lines: DataFrame, folder: Folder) -> None:
    """Write the `line` column as text, ordered by `position`."""
    lines.orderBy("position", "line").select("line").write.text(folder.path)
