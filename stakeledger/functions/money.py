"""Exact money arithmetic on base units.

Products of balances and shares overflow a long (a balance of 10^15 units times
10,000 basis points already does), so they are formed as DECIMAL(38,0) and
divided with SQL ``div``, which truncates toward zero and returns a long, just
like big-integer division.  ``floor(a / b)`` on decimals is avoided because the
quotient is rounded to the result scale before flooring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(19,0)"


def _col(c: Column | str | int) -> Column:
    if isinstance(c, int):
        return F.lit(c)
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column, den: Column | str | int) -> Column:
    """Truncating integer division ``num div den``; NULL when ``den`` is 0."""
    d = _col(den)
    return F.when(d != 0, F.call_function("div", num, d.cast(_WIDE)))


def bps(percent: Column | str) -> Column:
    """A two-decimal percent as integer basis points: round(p * 100)."""
    return F.round(_col(percent) * F.lit(100)).cast("bigint")


def mul_div(a: Column | str, b: Column | str, c: Column | str | int) -> Column:
    """``a * b div c`` on exact integers, truncating; NULL when ``c`` is 0."""
    return int_div(_col(a).cast(_WIDE) * _col(b).cast(_WIDE), c)


def portion(amount: Column | str, percent: Column | str) -> Column:
    """``amount * bps(percent) div 10000``: a percent share of an amount, truncated."""
    return mul_div(amount, bps(percent), 10_000)


def coins(units: Column | str) -> Column:
    """Base units as an exact DECIMAL(19,8) number of coins."""
    return (_col(units).cast("decimal(27,8)") / F.lit(100_000_000)).cast("decimal(19,8)")


def round_half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` on exact integers, rounded half away from zero; NULL when ``den`` is 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", n, d)
    r = n - q.cast("decimal(38,0)") * d
    away = F.when(F.abs(r) * 2 >= F.abs(d), F.signum(n) * F.signum(d)).otherwise(F.lit(0))
    return F.when(d != 0, (q + away.cast("bigint")).cast("bigint"))
