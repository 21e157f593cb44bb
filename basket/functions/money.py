"""Exact money arithmetic and the class rules of the ABC/XYZ analysis.

Decimal division in Spark keeps a bounded number of places and the standard
deviation is a double, so a share of exactly 0.8 or a coefficient of exactly
0.1 can land on the wrong side of a bound.  The class rules here compare
cross-multiplied integers instead, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basket.schema import MONEY_SUM


def round_money(value: Column, scale: int = 2) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero."""
    return F.round(value, scale)


def cents(value: Column) -> Column:
    """An amount with two decimals as an integral decimal number of cents."""
    return (value * F.lit(100)).cast("decimal(38,0)")


def ratio_money(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to cents, halves away from zero, as decimal(20,2).

    The quotient of a decimal by an integer count is computed with 20 decimal
    places before rounding, so the result is exact for any realistic count.
    """
    return F.round(numerator / denominator, 2).cast(MONEY_SUM)


def divide_exactly(numerator: Column, denominator: Column) -> Column:
    """The quotient of two whole numbers (the second positive), rounded to a whole one, halves away from zero."""
    size = F.call_function("div", F.lit(2) * F.abs(numerator) + denominator, F.lit(2) * denominator)
    return F.signum(numerator).cast("int") * size


def abc_class(cumulative: Column, total: Column) -> Column:
    """A if ``cumulative <= 0.8 * total``, B if ``<= 0.95 * total``, else C.

    ``0.8 = 4/5`` and ``0.95 = 19/20``, so the comparison is done on integer
    multiples and is exact.  A zero (or absent) total classifies everything C.
    """
    return (
        F.when(~(total > 0) | total.isNull(), F.lit("C"))
        .when(cumulative * F.lit(5) <= total * F.lit(4), F.lit("A"))
        .when(cumulative * F.lit(20) <= total * F.lit(19), F.lit("B"))
        .otherwise(F.lit("C"))
    )


def xyz_class_exact(n: Column, s: Column, q: Column) -> Column:
    """XYZ class from exact moments of the period revenues.

    ``n`` periods, ``s`` the sum and ``q`` the sum of squares of the revenues
    in cents.  The coefficient of variation is the sample standard deviation
    over the mean, so with mean ``s/n`` and variance ``(n q - s^2) / (n (n-1))``:

    * ``cv <= 0.1``  iff ``100 n (n q - s^2) <= (n-1) s^2``  -> X
    * ``cv <= 0.25`` iff ``16 n (n q - s^2) <= (n-1) s^2``   -> Y
    * otherwise Z; a zero mean counts as a coefficient of 1, so Z.
    """
    spread = n * (n * q - s * s)
    tail = (n - F.lit(1)) * s * s
    return (
        F.when(~(s > 0), F.lit("Z"))
        .when(F.lit(100) * spread <= tail, F.lit("X"))
        .when(F.lit(16) * spread <= tail, F.lit("Y"))
        .otherwise(F.lit("Z"))
    )
