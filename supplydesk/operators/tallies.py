"""Counts of request lines per filing day, and the analytics pages read off them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.text import executor_label, null_label
from supplydesk.operators.analytics import DASHBOARD_DIMENSIONS, in_period
from supplydesk.operators.lines import analytics_outcome, dashboard_outcome

KEYS = ["day", "dimension", "label"]


def daily_counts(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lines per filing day, dimension and label.

    Dimensions are those of the dashboard with their stored values, ``outcome``
    by the analytics rule and ``overdue`` by the dashboard rule.  Null days and
    labels are counted like others.  A line counts once in each dimension.
    """
    filed, done, status = F.col("date_submitted"), F.col("actual_time"), F.col("status")
    labels = {name: F.col(name) for name in DASHBOARD_DIMENSIONS}
    labels["outcome"] = analytics_outcome(status, days.turnaround_days(filed, done, as_of))
    labels["overdue"] = dashboard_outcome(status, days.elapsed_days(filed, done, as_of))
    pairs = [F.struct(F.lit(name).alias("dimension"), label.alias("label")) for name, label in labels.items()]
    return (r.select(filed.alias("day"), F.explode(F.array(*pairs)).alias("p"))
            .groupBy("day", "p.dimension", "p.label").agg(F.count(F.lit(1)).alias("n")))


def recount(counts: DataFrame, before: DataFrame, after: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``counts`` once the lines of ``before`` have become those of ``after``."""
    gone = daily_counts(before, as_of).withColumn("n", -F.col("n"))
    return (counts.select(*KEYS, "n").unionByName(gone).unionByName(daily_counts(after, as_of))
            .groupBy(*KEYS).agg(F.sum("n").alias("n")).where("n <> 0"))


def _period(counts: DataFrame, dimension: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    rows = counts.where(F.col("dimension") == dimension)
    return in_period(rows.withColumnRenamed("day", "date_submitted"), start, end) if start or end else rows


def executor_counts(counts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines per executor label in the period, as counted over all lines."""
    rows = _period(counts, "executor", start, end)
    return rows.groupBy(executor_label(F.col("label")).alias("label")).agg(F.sum("n").alias("n"))


def outcome_summary(counts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: lines in the period and those on time, late and cancelled."""
    of = lambda name: F.coalesce(F.sum(F.when(F.col("label") == name, F.col("n"))), F.lit(0))
    return _period(counts, "outcome", start, end).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), *[of(x).alias(x) for x in ("ontime", "late", "cancel")])


def dashboard_counts(counts: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Lines per dashboard dimension and label; the overdue classes are called ``outcome`` there."""
    rows = None
    for name in (*DASHBOARD_DIMENSIONS, "overdue"):
        shown = _period(counts, name, start, end).groupBy(null_label(F.col("label")).alias("label")).agg(F.sum("n").alias("n"))
        shown = shown.select(F.lit("outcome" if name == "overdue" else name).alias("dimension"), "label", "n")
        rows = shown if rows is None else rows.unionByName(shown)
    return rows
