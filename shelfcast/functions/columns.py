"""Helpers for working with multiple column expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expr.alias(name) for name, expr in exprs.items()]


def sum_columns(col_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in col_names]


def make_struct(**fields: Column | str | float) -> Column:
    """Build a struct from columns and literals. Strings are literals, not column names."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_non_null(
    df: DataFrame, exprs: Sequence[Column], output_col: str
) -> DataFrame:
    """Explode `exprs` into `output_col`, producing one row per non-null value."""
    non_null_df = df.filter(F.coalesce(*exprs).isNotNull())
    return non_null_df.withColumn(output_col, F.explode(F.array(*exprs))).filter(
        F.isnotnull(output_col)
    )
