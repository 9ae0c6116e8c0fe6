"""Exact rounding and calendar arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places)``, halves away from zero, computed exactly.

    ``num`` and ``den`` must be exact (integers, or decimals with at most six decimal
    places). The rounded quotient is formed in integer arithmetic as
    ``(2·|n|·k + d) div (2·d)`` with ``k = scale · 10^places``, so a value such as
    28.45 rounds to 28.5 instead of falling to its binary neighbour below. The result
    is a DOUBLE; it is NULL when ``den`` is 0 or NULL.
    """
    k = F.lit(scale * 10**places).cast("decimal(38,0)")
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    top = (F.abs(n) * k * 2 + d).cast("decimal(38,6)")
    bottom = (d * 2).cast("decimal(38,6)")
    # `div` on decimals divides exactly and truncates, returning BIGINT.
    mag = F.when(d > 0, F.call_function("div", top, bottom))
    signed = F.when(n < 0, -mag).otherwise(mag)
    return signed.cast("double") / F.lit(float(10**places))


def pct_half_up(num: Column, den: Column, places: int) -> Column:
    """``100 * num / den`` rounded half up to ``places``; NULL for a zero denominator."""
    return ratio_half_up(num, den, places, scale=100)


def whole_months(start: Column, end: Column) -> Column:
    """Completed months from ``start`` to ``end``, truncated toward zero.

    31 January to 29 February is 0 months; an ``end`` before ``start`` gives a negative count.
    """
    return F.timestamp_diff("MONTH", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def exact_mean(c: str | Column) -> Column:
    """Mean of an exact column (integer or decimal) over its non-NULL values, as DOUBLE.

    The sum stays exact and is rounded to DOUBLE once before the single division, so a
    mean of exactly 3 compares equal to 3 (a decimal quotient would keep too few places
    for wide sums). NULL when every value is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n)
