"""Work queues of dispatchers, executors and shift chiefs, and request lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import CLOSED, FINISHED, not_in
from supplydesk.functions.text import name_key
from supplydesk.operators.numbering import number_page_by_id, number_rows, number_within_groups
from supplydesk.settings import OVERDUE_DAYS, URGENT_DAYS

def queue_order() -> list:
    """Queue order: due date (undated first), then line id."""
    return [F.col("required_date").asc_nulls_first(), F.col("id").asc()]


def head_lines(r: DataFrame) -> DataFrame:
    """Lines that head their request in the queues: ``id = group_id``."""
    return r.where(F.col("id") == F.col("group_id"))


def users_in_role(u: DataFrame, role: str) -> DataFrame:
    """Users with exactly that role."""
    return u.where(F.col("role") == role)


def _technologist_keys(u: DataFrame) -> DataFrame:
    keys = users_in_role(u, "technologist").select(
        name_key(F.col("username")).alias("author_key"), F.col("id").alias("author_id"))
    return keys


def intake_queue(r: DataFrame, u: DataFrame) -> DataFrame:
    """New, unassigned, unarchived head lines filed by a technologist, numbered by due date.

    Authors match technologists' user names ignoring case and trailing
    spaces; a semi join keeps one row per line even if the name occurs twice.
    """
    lines = head_lines(r).where(
        (F.col("status") == "new") & (F.col("archived") == F.lit(False))
        & F.col("executor_id").isNull() & F.col("created_by").isNotNull())
    keyed = lines.withColumn("author_key", name_key(F.col("created_by")))
    queued = keyed.join(_technologist_keys(u).select("author_key"), "author_key", "left_semi")
    return number_rows(queued, queue_order(), "queue_pos")


def technologist_pending(r: DataFrame, u: DataFrame) -> DataFrame:
    """Pending head lines filed by technologists, archived or not, one row per (line, author row)."""
    lines = head_lines(r).where(F.col("status") == "pending").withColumn(
        "author_key", name_key(F.col("created_by")))
    pairs = lines.join(_technologist_keys(u), "author_key", "inner")
    return number_rows(pairs, queue_order() + [F.col("author_id").asc()], "queue_pos")


def dispatcher_queue(r: DataFrame, executor_id: int | None = None) -> DataFrame:
    """Each assignee's open, unarchived head lines, numbered per ``executor_id`` by due date.

    ``executor_id`` selects one assignee's queue.
    """
    lines = head_lines(r).where(
        (F.col("archived") == F.lit(False)) & not_in(F.col("status"), CLOSED)
        & F.col("executor_id").isNotNull())
    if executor_id is not None:
        lines = lines.where(F.col("executor_id") == executor_id)
    return number_within_groups(lines, ["executor_id"], queue_order(), "queue_pos")


def pending_queue(r: DataFrame) -> DataFrame:
    """Unarchived pending head lines awaiting a dispatcher, numbered by due date."""
    lines = head_lines(r).where(
        (F.col("archived") == F.lit(False)) & (F.col("status") == "pending"))
    return number_rows(lines, queue_order(), "queue_pos")


def shift_queue(r: DataFrame, shift: str | None = None) -> DataFrame:
    """Every shift's lines except status ``cancelled``, keyed by the shift as the desk matches it.

    ``shift_key`` is the shift lower-cased with trailing spaces removed;
    ``shift`` selects one shift by that key.
    """
    lines = r.where(F.col("shift").isNotNull() & not_in(F.col("status"), ("cancelled",)))
    if shift is not None:
        lines = lines.where(name_key(F.col("shift")) == shift.lower().rstrip(" "))
    return (lines.withColumn("shift_key", name_key(F.col("shift")))
            .sortWithinPartitions("shift_key", F.desc("date_submitted")))


def urgent_requests(r: DataFrame, as_of: dt.datetime, executor: str | None = None) -> DataFrame:
    """Assigned, unfinished lines due within 3 days or past due, soonest first.

    ``executor=None`` gives every assignee's lines; a name selects one
    assignee, matching ignoring case and trailing spaces.
    """
    lines = r.where(
        F.col("executor").isNotNull() & (F.col("executor") != "")
        & F.col("required_date").isNotNull()
        & days.due_by(F.col("required_date"), as_of, URGENT_DAYS)
        & not_in(F.col("status"), FINISHED))
    if executor is not None:
        lines = lines.where(name_key(F.col("executor")) == executor.lower().rstrip(" "))
    return lines.withColumn("days_left", days.days_left(F.col("required_date"), as_of))


def aged_lines(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lines of any status filed more than 10 days before today (undated lines excluded)."""
    return r.where(days.filed_before(F.col("date_submitted"), as_of, OVERDUE_DAYS))


def aged_requests(r: DataFrame, as_of: dt.datetime, offset: int, limit: int) -> DataFrame:
    """One page of aged lines, newest first, with their position in the whole order."""
    return number_page_by_id(aged_lines(r, as_of), offset, limit, "pos", day="date_submitted")


def aged_requests_count(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    return aged_lines(r, as_of).agg(F.count(F.lit(1)).alias("n"))


def executor_workload(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per executor (exact name): open lines, urgent ones (due within 3 days) and aged ones (10+ days)."""
    lines = r.where(F.col("executor").isNotNull() & (F.col("executor") != "")
                    & not_in(F.col("status"), FINISHED))
    left = days.days_left(F.col("required_date"), as_of)
    age = days.age_days(F.col("date_submitted"), as_of)
    return lines.groupBy("executor").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count_if(left <= URGENT_DAYS).alias("urgent"),
        F.count_if(age >= OVERDUE_DAYS).alias("over10"),
    )

