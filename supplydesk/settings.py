"""Defaults shared by the jobs.

Operators never read the wall clock: every time-dependent operator takes an
explicit ``as_of`` timestamp.  Jobs that take only ``(spark, tables_dir)``
use the clock configured in the session under ``supplydesk.asOf`` and, when
that is unset, ``SNAPSHOT_CLOCK``: the moment at which the bundled snapshot
tables were taken, so reruns of a job over the same snapshot give the same
answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Moment the snapshot tables describe (local wall-clock time, no zone).
SNAPSHOT_CLOCK = dt.datetime(2025, 6, 30, 12, 0, 0)

# Business limits used across the desk.
OVERDUE_DAYS = 10        # a line older than this is overdue / late
AGED_FLAG_DAYS = 3       # the "+3" age flag of the list
URGENT_DAYS = 3          # due within this many days counts as urgent
PERIOD_DAYS = 7          # default analytics period: today - 7 .. today
PAGE_SIZE = 500          # rows per page of the request list
TOP_EXECUTORS = 10       # executors shown by name in the ranking


def as_of(spark: SparkSession | None = None) -> dt.datetime:
    """The clock a job runs at: ``supplydesk.asOf`` if set, else the snapshot clock."""
    if spark is not None:
        value = spark.conf.get("supplydesk.asOf", None)
        if value:
            return dt.datetime.fromisoformat(value)
    return SNAPSHOT_CLOCK


def default_period(clock: dt.datetime) -> tuple[dt.date, dt.date]:
    """The analytics page's default period: ``today - 7`` to ``today``, inclusive."""
    today = clock.date()
    return today - dt.timedelta(days=PERIOD_DAYS), today
