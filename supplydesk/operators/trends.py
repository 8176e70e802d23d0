"""Figures over time: daily backlog, executors' late rates and the expected demand of the shops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import CANCELLED, is_in
from supplydesk.functions.text import NO_EXECUTOR, executor_label, spelling_key
from supplydesk.operators.numbering import number_within_groups
from supplydesk.settings import OVERDUE_DAYS

# Statuses of lines whose work is done.
DONE = ("completed", "complete")

# Weeks of history that a forecast continues.
HISTORY_WEEKS = 12
# Weeks of the test at the end of the history, and weeks forecast after it.
TEST_WEEKS, COMING_WEEKS = 4, 4


def executor_late_rates(r: DataFrame) -> DataFrame:
    """Per executor label: finished lines, those with both dates, late ones and their share.

    A line without a fulfilment time may or may not have been late, so only
    ``dated`` lines enter ``late_rate``; it is NULL if there are none.
    """
    turnaround = F.datediff(F.to_date("actual_time"), F.col("date_submitted"))
    return (r.where(is_in(F.col("status"), DONE))
            .select(executor_label(F.col("executor")).alias("label"), turnaround.alias("days"))
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("finished"), F.count("days").alias("dated"),
                 F.count_if(F.col("days") > OVERDUE_DAYS).alias("late"))
            .withColumn("late_rate", F.try_divide(F.col("late").cast("double"), F.col("dated"))))


def backlog_by_day(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per calendar day: lines filed, fulfilled, waiting, and waiting more than 10 days.

    Cancelled lines and finished lines without a fulfilment time (their end is
    unknown) are left out.  Every line gives at most four events on single
    days, so the running totals are taken over one row per day.
    """
    end = F.greatest(F.to_date("actual_time"), F.col("date_submitted"))
    ended = F.col("actual_time").isNotNull()
    lines = r.where(F.col("date_submitted").isNotNull() & ~is_in(F.col("status"), CANCELLED)
                    & (ended | ~is_in(F.col("status"), DONE))).select(
        F.col("date_submitted").alias("start"), F.when(ended, end).alias("end"))
    aged = F.date_add("start", OVERDUE_DAYS + 1)
    was_aged = F.col("end") > aged

    def event(day, filed=0, fulfilled=0, over=0):
        return F.struct(day.alias("day"), F.lit(filed).alias("filed"),
                        F.lit(fulfilled).alias("fulfilled"), F.lit(over).alias("over"))

    events = F.array(event(F.col("start"), filed=1), event(F.col("end"), fulfilled=1),
                     event(F.when(F.col("end").isNull() | was_aged, aged), over=1),
                     event(F.when(was_aged, F.col("end")), over=-1))
    today = days.today_lit(as_of)
    per_day = (lines.select(F.explode(events).alias("e")).select("e.*").where(F.col("day") <= today)
               .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("filed", "fulfilled", "over")]))
    calendar = (lines.agg(F.min("start").alias("first")).where(F.col("first") <= today)
                .select(F.explode(F.sequence("first", today)).alias("day")))
    # One row per calendar day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("filed", "fulfilled", "over")}
    return calendar.join(per_day, "day", "left").select(
        "day", n["filed"].alias("filed"), n["fulfilled"].alias("fulfilled"),
        F.sum(n["filed"] - n["fulfilled"]).over(so_far).alias("waiting"),
        F.sum(n["over"]).over(so_far).alias("waiting_over10"))


def shop_of(ceh_krs: Column) -> Column:
    """The workover shop, whatever its spelling; a dash for lines without one."""
    key = spelling_key(ceh_krs)
    return F.when(key.isNull() | (key == ""), F.lit(NO_EXECUTOR)).otherwise(key)


def demand_forecast(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lines that each workover shop will file per week, with a test on the last four weeks.

    The straight line through all shops' weekly totals of the last 12 weeks is
    continued, and each shop gets its share of those weeks' lines; a shop's own
    counts are too few to show a trend.  Weeks start on Monday.  The four whole
    weeks before the clock's week are forecast from the lines before them and
    carry the ``actual`` count; the four weeks from the clock's week on are
    forecast from all lines before it.
    """
    now = as_of.date() - dt.timedelta(days=as_of.weekday())
    test = now - dt.timedelta(weeks=TEST_WEEKS)
    weekly = (r.where(F.col("date_submitted") < F.lit(now))
              .select(shop_of(F.col("ceh_krs")).alias("shop"), F.to_date(F.date_trunc("week", "date_submitted")).alias("week_start"))
              .groupBy("shop", "week_start").agg(F.count(F.lit(1)).alias("n")))

    middle = (HISTORY_WEEKS - 1) / 2
    squares = sum((x - middle) ** 2 for x in range(HISTORY_WEEKS))

    def lines_before(until: dt.date, weight=lambda week: F.lit(1.0)):
        """Sum over the history before ``until``, whose weeks are numbered from 0."""
        week = F.datediff(F.col("week_start"), F.lit(until)) / 7 + HISTORY_WEEKS
        used = (week >= 0) & (week < HISTORY_WEEKS)
        return F.coalesce(F.sum(F.when(used, F.col("n") * weight(week))), F.lit(0.0))

    def share_of_trend(until: dt.date, ahead: int):
        """The continued line's total, ``ahead`` weeks after the history, for each line in the history."""
        far = HISTORY_WEEKS + ahead - middle
        total = lines_before(until, lambda week: 1 / HISTORY_WEEKS + far * (week - middle) / squares)
        return F.coalesce(F.try_divide(F.greatest(total, F.lit(0.0)), lines_before(until)), F.lit(0.0))

    starts = [(test, k) for k in range(TEST_WEEKS)] + [(now, k) for k in range(COMING_WEEKS)]
    trend = weekly.agg(F.array(*[share_of_trend(*s) for s in starts])).scalar()
    shops = (weekly.groupBy("shop").agg(F.min("week_start").alias("first"), lines_before(test).alias("before_test"),
                                        lines_before(now).alias("latest"))
             .where(F.col("first") < F.lit(test)).withColumn("trend", trend))
    weeks = F.explode(F.array(*[
        F.struct(F.lit(until + dt.timedelta(weeks=k)).alias("week_start"),
                 (F.col("before_test" if until == test else "latest") * F.col("trend")[i]).alias("forecast"))
        for i, (until, k) in enumerate(starts)]))
    return (shops.select("shop", weeks.alias("w")).select("shop", "w.*")
            .join(weekly, ["shop", "week_start"], "left")
            .select("shop", "week_start", "forecast",
                    F.when(F.col("week_start") < F.lit(now), F.coalesce("n", F.lit(0))).alias("actual")))


def _seconds(at: Column) -> Column:
    """Wall-clock seconds since 1970, without any time zone."""
    return (F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60
            + F.second(at))


def status_waits(r: DataFrame, history: DataFrame) -> DataFrame:
    """How long lines stayed in each status before they moved on, per workover shop.

    ``history`` is that of ``status_history``.  A line that was new at its first
    change has been so since the start of its filing day.  Stays that have not
    ended, or end before they begin, don't count.  ``p50_hours`` and ``p90_hours``
    are the stays at half and nine tenths of their number, shortest first.
    """
    lines = r.select("id", shop_of(F.col("ceh_krs")).alias("shop"), F.col("date_submitted").cast("timestamp_ntz").alias("filed"))
    rows = history.select("id", "seq", "change_no", "old_status", "new_status", "at", "until_at").join(lines, "id")
    stay = lambda status, start, end: F.struct(status.alias("status"), (_seconds(end) - _seconds(start)).alias("seconds"))
    first = (F.col("change_no") == 1) & (F.col("old_status") == "new")
    stays = (rows.select("shop", "id", "seq", F.explode(F.array(
        stay(F.col("new_status"), F.col("at"), F.col("until_at")), F.when(first, stay(F.lit("new"), F.col("filed"), F.col("at"))))).alias("s"))
        .select("shop", "id", "seq", "s.*").where("seconds >= 0"))
    ranked = number_within_groups(stays, ["shop", "status"], [F.asc("seconds"), F.asc("id"), F.asc("seq")], "place")
    counts = ranked.groupBy("shop", "status").agg(F.count(F.lit(1)).alias("stays")).select(
        F.col("shop").alias("_shop"), F.col("status").alias("_status"), "stays")
    at = lambda tenths: F.max(F.when(F.col("place") == F.floor((F.col("stays") * tenths + 9) / 10), F.col("seconds") / 3600))
    return (ranked.join(counts, (F.col("shop") == F.col("_shop")) & F.col("status").eqNullSafe(F.col("_status")))
            .groupBy("shop", "status").agg(F.first("stays").alias("stays"), at(5).alias("p50_hours"), at(9).alias("p90_hours")))
