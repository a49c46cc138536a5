"""Ranks and running totals over groups of any size.

An ordered window processes each group in a single task. To avoid that, rows are range-partitioned
by the sort order. Each partition is scanned independently, using the aggregate of the preceding
partitions as its offset.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def with_rank(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each `by` group, sorted by `order_by`."""
    preceding_counts = with_preceding_sum(df, order_by, F.lit(1), output_col, by)
    return preceding_counts.withColumn(output_col, F.col(output_col) + 1)


def with_preceding_sum(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in each group (0 for the first row)."""
    return _scan(df, order_by, value, output_col, by, F.sum, _null_safe_add)


def with_preceding_max(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows in each group (null for the first row)."""
    return _scan(df, order_by, value, output_col, by, F.max, F.greatest)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _scan(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both sides of the join the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_aggs = partitioned.groupBy(*by, "_range").agg(
        aggregate(value).alias("_summary")
    )
    offset = aggregate(F.col("_summary")).over(
        preceding_window.partitionBy(*by).orderBy("_range")
    )
    offsets = partition_aggs.select(*by, "_range", offset.alias("_start"))
    local_agg = aggregate(value).over(
        preceding_window.partitionBy(*by, "_range").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, [*by, "_range"])
        .withColumn(output_col, combine(F.col("_start"), local_agg))
        .select(*df.columns, output_col)
    )
