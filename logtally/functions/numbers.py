"""Numeric helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when


def floor_to(value: Column, step: int) -> Column:
    """Round `value` toward negative infinity to a multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without using floating point."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def positive_amount_or_null(amount_col: str) -> Column:
    """Return the amount if finite and positive, else null. Spark sorts NaN above infinity."""
    amount = col(amount_col)
    return when((amount > 0) & (amount < float("inf")), amount)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
