"""Exact money arithmetic on integer hundredths.

Means and rates are computed from BIGINT sums and counts and rounded
half-up (away from zero) with integer division, so a result never depends
on floating-point error or on Spark's intermediate decimal scale. Only the
final value is turned into a DOUBLE.

``half_up_div(a, b)`` rounds ``a / b`` to the nearest integer, halves away
from zero: ``sign(a) * ((2|a| + b) div 2b)`` for ``b > 0``; NULL when ``b``
is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_sign(c: Column) -> Column:
    """Integer sign (-1, 0, 1); ``signum`` would return a DOUBLE."""
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1)).otherwise(F.lit(0))


def nonneg_div(x: str | Column, y: str | Column) -> Column:
    """Integer quotient ``x div y`` for ``x >= 0`` and ``y > 0``, as BIGINT.

    ``x - x % y`` is an exact multiple of ``y``, so the decimal division
    below is exact whatever Spark's result scale.
    """
    x = _col(x).cast("decimal(38,0)")
    y = _col(y).cast("decimal(38,0)")
    return ((x - x % y) / y).cast("bigint")


def half_up_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` rounded half-up to a whole number, as BIGINT; NULL if b is 0."""
    a, b = _col(a).cast("bigint"), _col(b).cast("bigint")
    q = nonneg_div(F.abs(a).cast("decimal(38,0)") * 2 + b, b * 2)
    return F.when(b != 0, int_sign(a) * q)


def trunc_div(a: str | Column, b: int) -> Column:
    """``a / b`` truncated toward zero, as BIGINT (``b`` a positive constant)."""
    a = _col(a).cast("bigint")
    return int_sign(a) * nonneg_div(F.abs(a), F.lit(b))


def cents_to_double(c: str | Column) -> Column:
    """Hundredths as a DOUBLE amount (the nearest double to the exact value)."""
    return _col(c).cast("double") / F.lit(100.0)


def sum2(cents_col: str | Column) -> Column:
    """Exact sum of non-NULL amounts (given in hundredths) as DOUBLE; NULL if none."""
    return cents_to_double(F.sum(_col(cents_col)))


def avg2(cents_col: str | Column) -> Column:
    """Exact mean of non-NULL amounts, rounded half-up to 2 places, as DOUBLE."""
    c = _col(cents_col)
    return cents_to_double(half_up_div(F.sum(c), F.count(c)))


def avg2_cents(cents_col: str | Column) -> Column:
    """Exact mean of non-NULL amounts rounded half-up, in hundredths (BIGINT)."""
    c = _col(cents_col)
    return half_up_div(F.sum(c), F.count(c))


def rate(numerator: str | Column, denominator: str | Column, places: int = 3) -> Column:
    """``100 * numerator / denominator`` rounded half-up to ``places``, as DOUBLE."""
    scale = 10**places
    return half_up_div(_col(numerator) * (100 * scale), denominator).cast("double") / F.lit(
        float(scale)
    )


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
