"""Small helpers shared by the column functions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(col: ColumnOrName) -> Column:
    """Accepts a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def date_literal(value) -> Column:
    """A date given as ISO text, ``datetime.date`` or an existing ``Column``."""
    if isinstance(value, Column):
        return F.to_date(value)
    return F.lit(str(value)).cast("date")
