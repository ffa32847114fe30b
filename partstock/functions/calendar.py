"""The projection horizon and the report's day classes.

The horizon starts on the first day of the ``as_of`` month and runs for 181
days, both ends included.  It is a fixed number of days, not six calendar
months, so it holds five or six month ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HORIZON_DAYS = 181
DEFAULT_AS_OF = dt.date(2025, 6, 16)

# Order statuses that are not firm demand; compared exactly and case-sensitively.
NON_FIRM_STATUSES = ("quotation", "cancel", "confirming", "double cancel")

# Report flag values, most severe first.
FLAG_NEGATIVE_MONTH_END = "negative_month_end"
FLAG_NEGATIVE = "negative"
FLAG_MONTH_END = "month_end"
FLAG_PLAIN = "plain"


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def horizon(as_of: dt.date | str | None = None) -> tuple[dt.date, dt.date]:
    """First and last day of the horizon for ``as_of``."""
    start = as_date(as_of).replace(day=1)
    return start, start + dt.timedelta(days=HORIZON_DAYS - 1)


def horizon_days(as_of: dt.date | str | None = None) -> Column:
    """Array column of every horizon day, for ``explode``."""
    start, end = horizon(as_of)
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))


def in_horizon(day: Column, as_of: dt.date | str | None = None) -> Column:
    start, end = horizon(as_of)
    return day.between(F.lit(start), F.lit(end))


def month_ends(as_of: dt.date | str | None = None) -> list[dt.date]:
    """Month-end days inside the horizon."""
    start, end = horizon(as_of)
    out, d = [], start
    while d <= end:
        nxt = d + dt.timedelta(days=1)
        if nxt.month != d.month:
            out.append(d)
        d = nxt
    return out


def is_month_end(day: Column) -> Column:
    return day == F.last_day(day)


def is_firm(status: Column) -> Column:
    """Firm demand: NULL status, or any status not exactly in the non-firm list."""
    return status.isNull() | ~status.isin(*NON_FIRM_STATUSES)


def ship_day(actual: Column, estimated: Column) -> Column:
    """The actual ship date when known, else the estimate."""
    return F.coalesce(actual, estimated)


def shortage_flag(balance: Column, month_end: Column) -> Column:
    neg = balance < 0
    return (
        F.when(neg & month_end, F.lit(FLAG_NEGATIVE_MONTH_END))
        .when(neg, F.lit(FLAG_NEGATIVE))
        .when(month_end, F.lit(FLAG_MONTH_END))
        .otherwise(F.lit(FLAG_PLAIN))
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(later, earlier)
