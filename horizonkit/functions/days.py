"""Day numbers: the integral day axis the feature operators compare on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_number(c: Column | str, origin: str = "1970-01-01") -> Column:
    """Whole days from ``origin`` to the calendar date of ``c`` (a date or timestamp).

    Subtracting dates in Spark gives an interval, so the distance is taken
    with ``datediff``; null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.datediff(F.to_date(col), F.lit(origin).cast("date"))


def date_of_day(c: Column | str) -> Column:
    """The calendar date of a day number counted from 1970-01-01."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(col)
