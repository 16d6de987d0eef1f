"""Ratios that tolerate a zero denominator, and exact half-up rounding of a count ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def rounded_ratio(num, den, scale: int = 3) -> Column:
    """``num / den`` of non-negative integers rounded half-up to ``scale`` decimals, exactly.

    Rounding the double quotient can go the wrong way on exact ties such as 201/400, so
    the rounding is done in integer arithmetic: ``(2*10^s*n + d) div (2*d) / 10^s``.
    NULL when ``den`` is 0 or NULL.
    """
    m = 10 ** scale
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    q = F.call_function("div", n * F.lit(2 * m) + d, d * F.lit(2))
    return F.when(d > 0, q.cast("double") / F.lit(float(m)))
