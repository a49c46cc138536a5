"""Arithmetic and comparison expressions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_lower(value: Column, lower_bound: float = 0) -> Column:
    """Clip `value` to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def to_demand_units(units: Column) -> Column:
    """Convert a quantity to demand units by clipping at 0 and truncating to an integer."""
    return clip_lower(units).cast("bigint")


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return is_true(condition).cast("int")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
