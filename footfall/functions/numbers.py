"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Perform floor division without converting to floating point."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: Column | str, divisor: int) -> Column:
    """Perform ceiling division without converting to floating point."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to 0.1 (23 of 80 is 28.8)."""
    part, total = as_column(part), as_column(total)
    return when(total > 0, floor_div(part * 2000 + total, total * 2) / 10.0)


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; return null if invalid or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(amount))), lit(0))
