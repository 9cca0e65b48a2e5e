"""Arithmetic column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient as double; NULL when the divisor is 0 or either side is NULL.

    Both sides are cast to double first, so exact decimal sums are rounded
    once and the ratio never inherits a narrowed decimal scale.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
