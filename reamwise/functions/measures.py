"""Measure conventions: money sums, safe ratios and zero-filled counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money value as decimal(18,2)."""
    return col(c).cast(MONEY)


def money_sum(c: Column | str = "amount_usd") -> Column:
    """Sum of a money column, exact in decimal arithmetic."""
    return F.sum(col(c)).cast(MONEY)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is NULL or 0."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def zero(c: Column | str, dtype: str = "bigint") -> Column:
    """A count or sum with NULL (no rows) shown as 0."""
    return F.coalesce(col(c), F.lit(0)).cast(dtype)
