"""Calendar helpers over zone-less timestamps.

All timestamps in the marketplace data are ``timestamp_ntz``: wall-clock
times with no zone, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def calendar_days(start, end) -> Column:
    """Calendar days from ``start`` to ``end``: 23:59 to 00:01 the next day is 1."""
    return F.date_diff(F.to_date(end), F.to_date(start))


def year_month(ts) -> Column:
    """Month key ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def month_label(ts) -> Column:
    """Full English month name and four-digit year, such as ``November/2017``."""
    return F.concat(F.date_format(ts, "MMMM"), F.lit("/"), F.year(ts).cast("string"))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def year_range(ts, first_year: int, last_year: int) -> Column:
    """``first_year <= year(ts) <= last_year`` written as a half-open range on the
    column itself, so the Parquet reader can skip row groups outside it."""
    lo = F.make_timestamp_ntz(F.lit(first_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(last_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    col = _col(ts)
    return (col >= lo) & (col < hi)


def months_between_keys(start_month, end_month) -> Column:
    """Whole months from the month of ``start_month`` to that of ``end_month``."""
    return ((F.year(end_month) - F.year(start_month)) * 12
            + F.month(end_month) - F.month(start_month)).cast("int")
