"""Exact integer arithmetic, so results do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward positive infinity."""
    return -floor_div(-as_column(dividend), divisor)


def round_div(dividend: Column, divisor: Column) -> Column:
    """Divide to the nearest integer, with ties toward positive infinity; null if divisor <= 0."""
    return F.when(divisor > 0, floor_div(dividend * 2 + divisor, divisor * 2))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def row_count(weight_col: str | None = None) -> Column:
    """Return a group's row count as `count`, weighted by `weight_col` if given."""
    return (F.count("*") if weight_col is None else total(weight_col)).alias("count")


def median_of_sorted(sorted_values: Column | str) -> Column:
    """Return the median of a sorted array: its middle element, or the mean of the middle two."""
    size = F.size(sorted_values)
    lower, upper = (
        F.get(sorted_values, (index / 2).cast("int")) for index in (size - 1, size)
    )
    return (lower + upper) / 2
