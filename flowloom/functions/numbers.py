"""Numeric expressions that treat both null and NaN as missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    count,
    lit,
    nanvl,
    rint,
    stddev_samp,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Returns null for null, and false for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def round_half_even(value: Column) -> Column:
    """Round half to even, returning a double with -0.0 normalized to 0.0."""
    return rint(value) + 0.0


def is_fractional(value: Column) -> Column:
    """Check whether a value is a finite non-integer. NaN and infinities round to themselves, so they return false."""
    return value != rint(value)


def protocol_code(value: Column) -> Column:
    """Round half to even and cast to int. Returns null if the value is missing or overflows 32 bits."""
    return rint(value).try_cast("int")


def clip_below(value: Column, lower_bound: float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this returns null for missing values."""
    return when(value < lower_bound, lower_bound).otherwise(nan_to_null(value))


def clip_above(value: Column, upper_bound: float | None) -> Column:
    """Clip values to an upper bound, unless it is ``None``. Returns null for missing values."""
    normalized = nan_to_null(value)
    return (
        normalized
        if upper_bound is None
        else when(normalized > upper_bound, upper_bound).otherwise(normalized)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even to two decimal places.

    Uses decimal division because doubles cannot reliably detect ties such as 0.125% or 1.015%.
    """
    basis_points = (numerator * 10_000).cast("decimal(19,0)") / denominator.cast(
        "decimal(15,0)"
    )
    return bround(basis_points).cast("double") / 100


def mean_value(value: Column) -> Column:
    """Compute the mean of a group. Returns null if it has no values or has infinities of both signs."""
    return nan_to_null(avg(value))


def sample_std(value: Column) -> Column:
    """Compute the sample standard deviation of a group.

    Returns null for fewer than two values or any infinity, and exactly 0 when all values are equal.
    """
    min_value, max_value = F.min(value), F.max(value)
    is_defined = (count(value) > 1) & is_finite(min_value) & is_finite(max_value)
    return when(
        is_defined,
        when(min_value == max_value, 0.0).otherwise(nan_to_null(stddev_samp(value))),
    )
