"""The dispatchers' period report: summary counts and labelled detail sections."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import CANCELLED, REPORT_LABELS, is_in, relabel
from supplydesk.functions.text import name_key
from supplydesk.operators.analytics import in_period
from supplydesk.settings import OVERDUE_DAYS, PERIOD_DAYS


def report_period(start: dt.date | None, end: dt.date | None,
                  as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """Normalise the requested period as the report form does.

    ``start`` is kept if given and not after the given ``end``, otherwise it is
    today - 7; then ``end`` is kept if given and not before ``start``,
    otherwise it is today.
    """
    today = as_of.date()
    if start is None or (end is not None and start > end):
        start = today - dt.timedelta(days=PERIOD_DAYS)
    if end is None or end < start:
        end = today
    return start, end


def _clean(values: Sequence[str] | None) -> list[str]:
    return [v for v in (values or []) if v is not None and str(v).strip() != ""]


def of_executors(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows whose executor is one of the user names in ``names.username``.

    Names compare ignoring case and trailing spaces.  Blank ones don't count, and
    if none is left, all rows pass.
    """
    listed = names.where(F.trim("username") != "").select(name_key(F.col("username")).alias("_name")).distinct()
    none = listed.agg(F.count(F.lit(1))).scalar() == 0
    return (rows.join(listed, name_key(F.col("executor")) == F.col("_name"), "left")
            .where(F.col("_name").isNotNull() | none).drop("_name"))


def report_lines(r: DataFrame, start: dt.date, end: dt.date, as_of: dt.datetime,
                 executors: DataFrame | None = None,
                 statuses: Sequence[str] | None = None) -> DataFrame:
    """Lines of the report with ``section``, ``elapsed_days`` and ``overdue``.

    ``executors`` holds the chosen user names in ``username``.  Blank entries are
    dropped from both lists, and an empty list means no filter.  ``main`` holds
    lines whose status is not cancelled, ``cancelled`` the rest; a NULL status
    falls in neither.
    """
    rows = in_period(r, start, end)
    if executors is not None:
        rows = of_executors(rows, executors)
    chosen = [s for s in statuses or [] if s is not None and s.strip()]
    if chosen:
        rows = rows.where(F.col("status").isin(*chosen))
    status = F.col("status")
    section = (F.when(is_in(status, CANCELLED), F.lit("cancelled"))
               .when(status.isNotNull(), F.lit("main")))
    elapsed = days.elapsed_days(F.col("date_submitted"), F.col("actual_time"), as_of)
    return (rows.withColumn("section", section).where(F.col("section").isNotNull())
            .withColumn("elapsed_days", elapsed)
            .withColumn("overdue", F.when(F.col("section") == "main",
                                          F.col("elapsed_days") > OVERDUE_DAYS)))


def report_summary(lines: DataFrame) -> DataFrame:
    """The four numbers: main, cancelled, and within main the overdue and on-time lines."""
    main = F.col("section") == "main"
    return lines.agg(
        F.count_if(main).alias("main"),
        F.count_if(F.col("section") == "cancelled").alias("cancelled"),
        F.count_if(main & F.col("overdue")).alias("overdue"),
        F.count_if(main & F.col("status").isin("completed", "complete")
                   & (F.col("elapsed_days") <= OVERDUE_DAYS)).alias("on_time"),
    )


# Columns of the report's detail sections, in display order.
REPORT_COLUMNS = (
    "id", "date_submitted", "shift", "cdng", "ceh_krs", "brigade", "master", "kust", "skvazhina",
    "type", "description", "responsible_executive", "required_date", "required_time",
    "executor", "status_label", "actual_time", "note", "created_by", "elapsed_days", "overdue",
)


def report_rows(lines: DataFrame) -> DataFrame:
    """Detail rows with report status labels, newest first within each section."""
    return (lines.withColumn("status_label", relabel(F.col("status"), REPORT_LABELS))
            .sortWithinPartitions("section", F.desc("date_submitted"), F.desc("id")))
