"""Exact rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.functions.columns import ColumnOrName, as_column


def round_half_up_ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places`` decimals.

    Both inputs are integral. The quotient is rounded with exact decimal integer
    arithmetic, so a true tie such as 3618 / 3600 = 1.005 always becomes 1.01 and a
    value just below a tie never rounds up. NULL in, or a zero denominator, gives NULL.
    """
    scale = 10 ** places
    n = as_column(numerator).cast("decimal(38,0)")
    d = as_column(denominator).cast("decimal(38,0)")
    top = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * quotient) / F.lit(float(scale)))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is NULL or 0."""
    return F.try_divide(as_column(part).cast("double") * F.lit(100.0), as_column(whole).cast("double"))
