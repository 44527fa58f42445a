"""Numeric expressions that handle null and non-finite values safely."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    when,
)

from rideflow.functions import ColumnOrName


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 otherwise, for use in conditional counts."""
    return when(condition, 1).otherwise(0).cast("bigint")


def total(value: ColumnOrName) -> Column:
    """Sum the values, treating nulls as 0."""
    return zero_if_null(F.sum(value))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities in a double column with null.

    Modulo infinity leaves finite values unchanged and turns the rest into NaN. Unlike ``when``,
    this evaluates the value only once, which matters for expensive expressions.
    """
    return nanvl(value % math.inf, lit(None))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the conversion to double that ``floor(a / b)`` makes."""
    return call_function("div", dividend, lit(divisor))
