"""Compare Spark results with reference SQL that DuckDB runs on the same files."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.plans.catalog import build_sql

# Make Spark plan as if tables were too large to broadcast or to fit in one partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_explain_lock = Lock()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def expected_table(name: str, data_dir: str) -> pa.Table:
    """Return the result of `<name>.sql` as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_sql(name)).to_arrow_table()


def expected_frame(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `<name>.sql` as a pandas DataFrame."""
    return expected_table(name, data_dir).to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with Spark's expression IDs removed."""
    with _explain_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return re.sub(r"#\d+L?", "", buffer.getvalue())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    left = _to_sorted_table(actual)
    right = _to_sorted_table(expected)
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    for field in left.schema:
        actual_col = left[field.name]
        expected_col = right[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs:\n got {mismatch[0]}\nwant {mismatch[1]}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
