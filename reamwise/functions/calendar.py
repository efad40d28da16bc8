"""Calendar arithmetic on dates and ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col.cast("date"), "month")


def period_start(col: Column, grain: str) -> Column:
    """First day of the month, quarter or year containing ``col``."""
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[grain]
    return F.trunc(col.cast("date"), unit)


def month_index(col: Column) -> Column:
    """Months since year 0 of a date; differences count calendar months."""
    d = col.cast("date")
    return F.year(d) * 12 + F.month(d) - 1


def calendar_months(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to the month of ``end``."""
    return (month_index(end) - month_index(start)).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, exact to the microsecond."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return micros / F.lit(3_600_000_000.0)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from the date ``start`` to the date ``end``."""
    return F.datediff(end, start).cast("int")
