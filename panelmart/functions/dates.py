"""Date expressions for delivered date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def concat_date_parts(year, month, day) -> Column:
    """Text 'y-m-d' without zero padding; NULL parts are skipped."""
    return F.concat_ws("-", year, month, day)


def parse_date_text(text) -> Column:
    """Date from 'y-m-d' text with one- or two-digit month and day; NULL if invalid.

    Independent of the session's parser policy and ANSI mode.
    """
    return F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date")


def date_from_parts(year, month, day) -> Column:
    """The Gregorian date of three integers, or NULL when any is NULL or the date is impossible.

    Builds a zone-less timestamp, so the session time zone and parser policy do
    not matter, and never raises under ANSI mode.
    """
    return F.try_make_timestamp_ntz(
        F.col(year) if isinstance(year, str) else year,
        F.col(month) if isinstance(month, str) else month,
        F.col(day) if isinstance(day, str) else day,
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")


def calendar_quarter(date) -> Column:
    """Calendar quarter 1-4 without the year; NULL stays NULL."""
    return F.quarter(date)


def month_index(date) -> Column:
    """Months since year 0: a dense integer bucket for month-granular joins."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 12 + F.month(d) - 1
