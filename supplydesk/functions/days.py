"""The five day counts of a request line.

They look alike and differ on fulfilled or future-dated lines:

* ``age_days``: whole days of the absolute time between the filing date at
  00:00 and the clock; 0 without a date; ignores fulfilment.
* ``turnaround_days``: signed calendar days from filing to the fulfilment
  date, or to today while unfulfilled; NULL without a date.
* ``elapsed_days``: whole days of the absolute time from filing to
  fulfilment when fulfilled, else ``age_days``; 0 without a date.
* ``open_days``: signed calendar days from filing to today.
* ``days_left``: signed calendar days from today to the due date.

All are integer arithmetic on ``datediff`` and seconds of the day, so they
stay inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _whole_days(day_diff: Column, seconds_of_day: Column) -> Column:
    """floor(|day_diff * 86400 + seconds_of_day| / 86400) for 0 <= seconds_of_day < 86400."""
    total = day_diff.cast("long") * DAY_SECONDS + seconds_of_day
    return (F.abs(total) / DAY_SECONDS).cast("long").cast("int")


def today_lit(as_of: dt.datetime) -> Column:
    return F.lit(as_of.date())


def age_days(date_submitted: Column, as_of: dt.datetime) -> Column:
    seconds = as_of.hour * 3600 + as_of.minute * 60 + as_of.second
    d = F.datediff(today_lit(as_of), date_submitted)
    return F.coalesce(_whole_days(d, F.lit(seconds)), F.lit(0))


def turnaround_days(date_submitted: Column, actual_time: Column, as_of: dt.datetime) -> Column:
    end = F.coalesce(F.to_date(actual_time), today_lit(as_of))
    return F.datediff(end, date_submitted)


def elapsed_days(date_submitted: Column, actual_time: Column, as_of: dt.datetime) -> Column:
    stamp_seconds = (F.hour(actual_time) * 3600 + F.minute(actual_time) * 60
                     + F.second(actual_time))
    stamped = _whole_days(F.datediff(F.to_date(actual_time), date_submitted), stamp_seconds)
    return F.when(date_submitted.isNull(), F.lit(0)).when(
        actual_time.isNotNull(), stamped).otherwise(age_days(date_submitted, as_of))


def open_days(date_submitted: Column, as_of: dt.datetime) -> Column:
    return F.datediff(today_lit(as_of), date_submitted)


def days_left(required_date: Column, as_of: dt.datetime) -> Column:
    return F.datediff(required_date, today_lit(as_of))


def filed_before(date_submitted: Column, as_of: dt.datetime, days: int) -> Column:
    """``open_days > days`` written as a plain date bound, so it reaches the Parquet scan."""
    return date_submitted < F.lit(as_of.date() - dt.timedelta(days=days))


def due_by(required_date: Column, as_of: dt.datetime, days: int) -> Column:
    """``days_left <= days`` written as a plain date bound."""
    return required_date <= F.lit(as_of.date() + dt.timedelta(days=days))
