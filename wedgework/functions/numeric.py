"""Arithmetic shared by the counting jobs: products beyond 64 bits, medians and error ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    size,
    sort_array,
    try_divide,
)

WIDE_INTEGER = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def wide_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two 64-bit integers exactly, using decimals to avoid overflow."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def sum_of_squares(value: Column | str) -> Column:
    """Return the exact sum of squares as ``decimal(38,0)``, or 0 for empty input."""
    return total(wide_product(value, value))


def pair_count(n: Column | str) -> Column:
    """Return ``n * (n - 1) / 2`` as a 64-bit integer."""
    n = as_column(n).cast("long")
    return floor_divide(n * (n - 1), 2)


def floor_divide(value: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative numbers, without the precision loss of ``/``."""
    return call_function("div", as_column(value), lit(divisor))


def power_of_two(exponent: Column | str) -> Column:
    """Return ``1 << exponent`` as a 64-bit integer."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(exponent).cast("int")
    )


def median_of(values: Column, length: int) -> Column:
    """Return the median of an array of ``length`` numbers, averaging the middle two for an even length.

    Unlike the ``median`` aggregate, this does not cast to ``double``.
    """
    sorted_values = sort_array(values)
    upper_median = get(sorted_values, length // 2)
    if length % 2:
        return upper_median
    return (get(sorted_values, length // 2 - 1) + upper_median) * Decimal("0.5")


def median_with_zeros(value: Column | str, length: int) -> Column:
    """Aggregate a group to its median after zero-padding it to ``length`` values."""
    values = collect_list(value)
    return median_of(
        concat(values, array_repeat(lit(0), length - size(values))), length
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a ``double``, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def normalized_moment(moment: Column | str, stream_length: Column | str) -> Column:
    """Divide the second moment by the squared stream length to get the collision probability."""
    return ratio(moment, F.pow(stream_length, 2))


def relative_error(estimate: Column | str, exact: Column | str) -> Column:
    """Return ``|estimate - exact| / exact``, or null if the exact value is 0."""
    return ratio(F.abs(as_column(estimate) - as_column(exact)), exact)
