"""Calendar buckets for match dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date: Column | str) -> Column:
    """Monday that starts the week of ``date``, as a date."""
    return F.date_trunc("week", F.col(date) if isinstance(date, str) else date).cast("date")


def month_start(date: Column | str) -> Column:
    """First day of the month of ``date``, as a date."""
    return F.date_trunc("month", F.col(date) if isinstance(date, str) else date).cast("date")


def period_start(date: Column | str, unit: str) -> Column:
    """Start of the ``unit`` ('week' or 'month') that holds ``date``."""
    if unit == "week":
        return week_start(date)
    if unit == "month":
        return month_start(date)
    raise ValueError(f"unit must be 'week' or 'month', not {unit!r}")
