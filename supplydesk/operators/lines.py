"""Per-line derived columns: day counts, age flags and outcome classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import CANCELLED, is_in
from supplydesk.settings import AGED_FLAG_DAYS, OVERDUE_DAYS


def with_day_counts(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add ``age_days``, ``turnaround_days``, ``elapsed_days``, ``open_days`` and ``days_left``."""
    ds, at = F.col("date_submitted"), F.col("actual_time")
    return r.withColumns({
        "age_days": days.age_days(ds, as_of),
        "turnaround_days": days.turnaround_days(ds, at, as_of),
        "elapsed_days": days.elapsed_days(ds, at, as_of),
        "open_days": days.open_days(ds, as_of),
        "days_left": days.days_left(F.col("required_date"), as_of),
    })


def age_flags(age: Column, style: str = "cumulative") -> dict[str, Column]:
    """The list's age flags.

    ``cumulative`` (the request list): ``over10`` when aged 10 days or more and
    ``over3`` when aged 3 days or more; both can hold.  ``banded`` (the
    dispatcher table): ``over10`` above 10 days, ``over3`` from 4 to 10 days.
    """
    if style == "cumulative":
        return {"over10": age >= OVERDUE_DAYS, "over3": age >= AGED_FLAG_DAYS}
    if style == "banded":
        return {"over10": age > OVERDUE_DAYS,
                "over3": (age > AGED_FLAG_DAYS) & (age <= OVERDUE_DAYS)}
    raise ValueError(f"unknown flag style {style!r}")


def with_age_flags(r: DataFrame, as_of: dt.datetime, style: str = "cumulative") -> DataFrame:
    age = days.age_days(F.col("date_submitted"), as_of)
    return r.withColumn("age_days", age).withColumns(age_flags(F.col("age_days"), style))


def analytics_outcome(status: Column, turnaround: Column) -> Column:
    """Analytics rule, first match wins: cancelled, late (> 10 days), on time (completed), else NULL."""
    return (F.when(is_in(status, CANCELLED), F.lit("cancel"))
            .when(turnaround > OVERDUE_DAYS, F.lit("late"))
            .when(status == "completed", F.lit("ontime")))


def dashboard_outcome(status: Column, elapsed: Column) -> Column:
    """Dashboard rule, first match wins: overdue (> 10 elapsed days), on time (completed), else other."""
    return (F.when(elapsed > OVERDUE_DAYS, F.lit("overdue"))
            .when(F.coalesce(status == "completed", F.lit(False)), F.lit("ontime"))
            .otherwise(F.lit("other")))


def with_outcome(r: DataFrame, as_of: dt.datetime, scheme: str = "analytics") -> DataFrame:
    """Add ``outcome`` by the ``analytics`` rule (on turnaround days) or the ``dashboard`` rule."""
    ds, at, st = F.col("date_submitted"), F.col("actual_time"), F.col("status")
    if scheme == "analytics":
        r = r.withColumn("turnaround_days", days.turnaround_days(ds, at, as_of))
        return r.withColumn("outcome", analytics_outcome(st, F.col("turnaround_days")))
    if scheme == "dashboard":
        r = r.withColumn("elapsed_days", days.elapsed_days(ds, at, as_of))
        return r.withColumn("outcome", dashboard_outcome(st, F.col("elapsed_days")))
    raise ValueError(f"unknown outcome scheme {scheme!r}")
