"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(*col_names: str) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(name) for name in col_names)


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return ~any_null(*col_names)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def truncating_div(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide an integer, rounding towards negative infinity like Python's ``//``."""
    value = column(value)
    return truncating_div(value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def deterministic_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum doubles as decimals with scale 9, so the result is independent of row order."""
    total = F.sum(column(value).cast("decimal(38,9)"))
    return (total.over(window) if window else total).cast("double")


def array_index_of(array: Column | str, value: Column | str) -> Column:
    """Return the first zero-based index of a column value or string literal, or -1 if not found."""
    return (F.array_position(array, value) - 1).cast("int")


def count_distinct_small(value: Column) -> Column:
    """Count distinct integers from 0 to 31 using a bitmask to avoid a distinct aggregate."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), value)
    return F.bit_count(F.bit_or(bit)).cast("bigint")


def row_multiplicity(df: DataFrame) -> Column:
    """Return the number of identical rows each row represents: ``copies`` if present, else 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1)
