"""Business-day calendar expressions around month end.

Workdays are Monday to Friday; holidays are not modelled. Everything is date arithmetic
on columns (``last_day``, ``weekday``, ``datediff``), so the functions run inside
generated code over any number of rows.

``F.weekday`` counts Monday as 0 and Sunday as 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday, used as the origin of the running workday number.
_MONDAY = "1900-01-01"


def last_workday_of_month(d: Column) -> Column:
    """The latest Monday-to-Friday date in the calendar month of ``d``."""
    end = F.last_day(d)
    return F.date_sub(end, F.greatest(F.weekday(end) - F.lit(4), F.lit(0)))


def last_workday_of(year: Column, month: Column) -> Column:
    """The last workday of a month given as year and month numbers."""
    return last_workday_of_month(F.make_date(year, month, F.lit(1)))


def next_weekend_day(d: Column) -> Column:
    """``d`` itself when it is a Saturday or Sunday, otherwise the following Saturday."""
    return F.date_add(d, F.greatest(F.lit(5) - F.weekday(d), F.lit(0)))


def is_workday(d: Column) -> Column:
    return F.weekday(d) < F.lit(5)


def workday_number(d: Column) -> Column:
    """A running count of workdays: consecutive workdays differ by exactly one.

    Weekend days get the numbers 5 and 6 of their week, which are never compared
    because only workdays can be inside a window.
    """
    weeks = F.floor(F.datediff(d, F.lit(_MONDAY).cast("date")) / F.lit(7))
    return weeks * F.lit(5) + F.weekday(d)


def in_month_end_window(d: Column, before: int = 5, after: int = 2) -> Column:
    """Whether ``d`` is a workday near a month end.

    True when ``d`` is a workday and either at most ``before`` workdays follow it up to
    and including its month's last workday, or at most ``after`` workdays follow the
    previous month's last workday up to and including ``d``.
    """
    w = workday_number(d)
    to_month_end = workday_number(last_workday_of_month(d)) - w
    since_prev_end = w - workday_number(last_workday_of_month(F.add_months(d, -1)))
    return is_workday(d) & ((to_month_end <= F.lit(before)) | (since_prev_end <= F.lit(after)))


def in_window_of(year: Column, month: Column, day: Column, before: int = 5,
                 after: int = 2) -> Column:
    """``in_month_end_window`` for a date given as year, month and day numbers."""
    return in_month_end_window(F.make_date(year, month, day), before, after)
