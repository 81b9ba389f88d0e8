"""Exact rounding of integer ratios.

Rates and averages in the reports are ratios of integer counts or sums of
whole won. Dividing in floating point and rounding afterwards can land on the
wrong side of an exact half, so the quotient and remainder are taken with
integer arithmetic and the rounding decision is made on the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def ratio_round_half_up(num: Column, den: Column, places: int = 2,
                        scale: int = 1, zero=None) -> Column:
    """``round(num * scale / den, places)`` with halves away from zero.

    ``num`` and ``den`` are non-negative integer columns. A zero or NULL
    denominator gives ``zero`` (NULL by default).
    """
    unit = 10 ** places
    n = num.cast("long") * (scale * unit * 2)
    d = den.cast("long")
    q = _int_div(n + d, d * 2)
    value = (q.cast("double") / unit)
    out = F.when(d > 0, value)
    if zero is not None:
        out = out.otherwise(F.lit(float(zero)))
    return out


def ratio_round_half_even(num: Column, den: Column, places: int = 2,
                          scale: int = 1, zero=None) -> Column:
    """``round(num * scale / den, places)`` with exact halves to even."""
    unit = 10 ** places
    n = num.cast("long") * (scale * unit)
    d = den.cast("long")
    q = _int_div(n, d)
    r = n - q * d
    bumped = (F.when(r * 2 > d, q + 1)
              .when((r * 2 == d) & (q % 2 == 1), q + 1)
              .otherwise(q))
    out = F.when(d > 0, bumped.cast("double") / unit)
    if zero is not None:
        out = out.otherwise(F.lit(float(zero)))
    return out


def pct_half_up(num: Column, den: Column, zero=None) -> Column:
    """Percentage ``num * 100 / den`` to 2 places, halves away from zero."""
    return ratio_round_half_up(num, den, places=2, scale=100, zero=zero)


def pct_half_even(num: Column, den: Column, zero=None) -> Column:
    """Percentage ``num * 100 / den`` to 2 places, exact halves to even."""
    return ratio_round_half_even(num, den, places=2, scale=100, zero=zero)


def mean_half_up(total: Column, count: Column, zero=None) -> Column:
    """Average ``total / count`` to 2 places, halves away from zero."""
    return ratio_round_half_up(total, count, places=2, scale=1, zero=zero)


def mean_half_even(total: Column, count: Column, zero=None) -> Column:
    """Average ``total / count`` to 2 places, exact halves to even."""
    return ratio_round_half_even(total, count, places=2, scale=1, zero=zero)
