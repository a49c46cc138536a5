"""Readers for CSV extracts and landing files that track each row's position in its source file."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.csv_fields import null_if_missing, parse_field
from shelfcast.operators.running import with_preceding_sum
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import DELIVERED_LINES, FEEDS, TableSchema
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import CSV_DIALECT

# By default, a file stream skips files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_SPLIT = "_split"


def file_split() -> Column:
    """Return a struct identifying each row's file split. Splits sort by path and offset."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start").alias(_SPLIT)


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Assign 1-based row numbers by file path and position in the file, without sorting rows.

    `df` must include `file_split()` and must not have been shuffled since the scan. Tasks read
    each split in file order, so only the per-split row counts need sorting. The data is
    materialized first because a second scan might split the files differently.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    splits = indexed.groupBy(_SPLIT).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_n")
    )
    offsets = with_preceding_sum(splits, [_SPLIT], F.col("_n"), "_earlier")
    row_number = F.col("_earlier") + F.col("_place") - F.col("_first") + 1
    # Broadcast explicitly: there is one offset per split, but Spark estimates their size from
    # the full input.
    numbered = indexed.join(F.broadcast(offsets), _SPLIT).withColumn(
        output_col, row_number
    )
    return numbered.drop("_place", *offsets.columns)


def scan_csv(source: Folder) -> DataFrame:
    """Read a CSV file, or a folder of files with the same schema, with all columns as strings."""
    reader = source.spark.read.options(**CSV_DIALECT)
    return reader.csv(source.path, enforceSchema=False, mode="FAILFAST")


def cast_csv_columns(df: DataFrame, table: TableSchema) -> DataFrame:
    """Cast string columns to the types declared in `table`. Unparseable values fail the job."""
    return df.withColumns(
        {
            name: _cast_or_raise(table, name, data_type)
            for name, data_type in table.columns.items()
        }
    )


def _cast_or_raise(table: TableSchema, name: str, data_type: str) -> Column:
    text = null_if_missing(F.col(name))
    parsed = F.coalesce(text.try_cast(data_type), parse_field(text, data_type))
    if data_type == "double":
        parsed = F.when(F.abs(parsed) < float("inf"), parsed)
    error_msg = F.concat(
        F.lit(f"{table.name}.{name} should be a {data_type} but holds: "), text
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, F.raise_error(error_msg)))


def read_landing_lines(landing: Folder) -> DataFrame:
    """Read all lines from the feed folders under `landing`, using the lines table schema."""
    return assign_line_ids(_scan_lines(landing.spark.read, landing))


def stream_landing_lines(landing: Folder) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch through `assign_line_ids`."""
    return _scan_lines(
        landing.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS), landing
    )


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign `line_id` in file order, unless the column already exists."""
    if "line_id" in lines.columns:
        return lines
    return number_in_file_order(lines, "line_id").select(*DELIVERED_LINES.columns)


def _scan_lines(
    reader: DataFrameReader | DataStreamReader, landing: Folder
) -> DataFrame:
    feed_glob = landing / ("{" + ",".join(FEEDS) + "}")
    raw_lines = reader.text(feed_glob.path, lineSep="\n", recursiveFileLookup=True)
    path = F.parse_url("_metadata.file_path", F.lit("PATH"))
    relative_path = F.regexp_replace(path, f"^(/[^/]+){{{landing.depth}}}/", "")
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return raw_lines.select(
        file_name.alias("file_name"), F.col("value").alias("line_text"), file_split()
    )
