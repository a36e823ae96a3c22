"""Calendar helpers.

Month and year differences count calendar boundaries crossed, not elapsed time:
2012-01-31 to 2013-01-01 is 12 months.  ``months_between`` and ``timestampdiff``
measure elapsed time and would give 11.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string, or ``None`` for today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_boundaries(start: Column, end: Column) -> Column:
    """Number of month boundaries from ``start`` to ``end``: 12 x year difference plus
    month difference, as an int."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def year_boundaries(start: Column, end: Column) -> Column:
    """Number of year boundaries from ``start`` to ``end``, as an int."""
    return (F.year(end) - F.year(start)).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(d, "month")


def year_start(d: Column) -> Column:
    """January 1 of the year, as a date."""
    return F.trunc(d, "year")


# Period label patterns: the month label ('2021-Mar') and the label the source's
# pattern actually produces, whose lower-case 'mm' reads minutes ('2021-00').
MONTH_LABEL_PATTERN = "yyyy-MMM"
AS_WRITTEN_LABEL_PATTERN = "yyyy-mm"


def period_label(d: Column, as_written: bool = False) -> Column:
    """Text label of a date's period: ``2021-Mar``, or ``2021-00`` when ``as_written``."""
    return F.date_format(d, AS_WRITTEN_LABEL_PATTERN if as_written else MONTH_LABEL_PATTERN)
