"""Numeric expressions: clamping, half-away rounding and order-independent money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money has at most a few decimals; summing through this decimal makes totals exact and
# independent of partitioning and summation order.
MONEY_DECIMAL = "decimal(28,6)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def non_negative(col: str | Column) -> Column:
    """The value, with null or negative made 0.0."""
    c = _c(col).cast("double")
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def round_half_away(col: str | Column, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero, in doubles (never -0.0)."""
    c = _c(col).cast("double")
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def exact_sum(col: str | Column) -> Column:
    """Sum of a money column computed in decimals and returned as double."""
    return F.sum(_c(col).cast(MONEY_DECIMAL)).cast("double")
