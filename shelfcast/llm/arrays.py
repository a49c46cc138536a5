"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def struct_of(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters don't recompute it."""
    return F.inline(F.array(struct))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers, doubling the stride each pass."""

    def scan_step(partial: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            partial,
            lambda x, i: combine(x, F.coalesce(F.get(partial, i - stride), F.lit(0))),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)
