"""The online analytics page and the dashboard: period rows, tallies and rankings.

Every tally is a single aggregation with partial (map-side) aggregation, so
a hot executor label costs one row per task in the shuffle, and no detail
row reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.functions import days, literal_rows
from supplydesk.functions.statuses import CANCELLED, CLOSED, is_in
from supplydesk.functions.text import OTHERS, executor_label, null_label
from supplydesk.operators.lines import analytics_outcome, dashboard_outcome
from supplydesk.session import ensure_checkpoint_dir
from supplydesk.settings import OVERDUE_DAYS, TOP_EXECUTORS


def in_period(r: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Lines filed in ``[start, end]`` (both inclusive); a NULL date is in no period.

    A missing bound is open.  The bounds are plain comparisons on the date
    column, so they are pushed into the Parquet scan.
    """
    cond = F.col("date_submitted").isNotNull()
    if start is not None:
        cond = cond & (F.col("date_submitted") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date_submitted") <= F.lit(end))
    return r.where(cond)


def period_rows(r: DataFrame, start: dt.date, end: dt.date, as_of: dt.datetime,
                ordered: bool = True) -> DataFrame:
    """Lines of any status filed in the period with ``turnaround_days``, newest first.

    ``ordered=False`` skips the global sort for callers that only aggregate.
    """
    rows = in_period(r, start, end).select(
        "id", "date_submitted", "executor", "status",
        days.turnaround_days(F.col("date_submitted"), F.col("actual_time"), as_of)
        .alias("turnaround_days"))
    return rows.orderBy(F.desc("date_submitted"), F.desc("id")) if ordered else rows


def executor_counts(r: DataFrame, start: dt.date, end: dt.date,
                    open_only: bool = False) -> DataFrame:
    """Lines per executor label in the period; ``open_only`` first drops closed lines."""
    rows = in_period(r, start, end)
    if open_only:
        rows = rows.where(~is_in(F.col("status"), CLOSED))
    return (rows.select(executor_label(F.col("executor")).alias("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("n")))


def outcome_summary(r: DataFrame, start: dt.date, end: dt.date, as_of: dt.datetime) -> DataFrame:
    """One row: lines in the period and those on time, late and cancelled (analytics rule)."""
    turnaround = days.turnaround_days(F.col("date_submitted"), F.col("actual_time"), as_of)
    outcome = analytics_outcome(F.col("status"), turnaround)
    return in_period(r, start, end).select(outcome.alias("o")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("o") == "ontime").alias("ontime"),
        F.count_if(F.col("o") == "late").alias("late"),
        F.count_if(F.col("o") == "cancel").alias("cancel"),
    )


def open_outcome_summary(r: DataFrame, start: dt.date, end: dt.date, as_of: dt.datetime,
                         executor: str | None = None) -> DataFrame:
    """The same four tallies over open lines only, judged on ``age_days``.

    ``cancel`` counts deleted or cancelled lines, ``late`` other lines aged
    more than 10 days; ``ontime`` counts completed lines, which the open
    filter has removed, so it is always 0.
    """
    rows = in_period(r, start, end).where(~is_in(F.col("status"), CLOSED))
    if executor is not None:
        rows = rows.where(executor_label(F.col("executor")) == executor)
    age = days.age_days(F.col("date_submitted"), as_of)
    cancel = is_in(F.col("status"), ("deleted", "cancelled"))
    return rows.select(cancel.alias("c"), age.alias("age"), F.col("status")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "completed").alias("ontime"),
        F.count_if(~F.col("c") & (F.col("age") > OVERDUE_DAYS)).alias("late"),
        F.count_if(F.col("c")).alias("cancel"),
    )


def executor_tallies(rows: DataFrame) -> DataFrame:
    """Per executor label over ``period_rows``: lines, latest filing and the analytics outcomes.

    One aggregation, materialised to the shared work folder: the ranking and
    the headline tallies are both read off this small table.
    """
    o = analytics_outcome(F.col("status"), F.col("turnaround_days"))
    tallies = (rows.select(executor_label(F.col("executor")).alias("label"), "date_submitted",
                           o.alias("o"))
               .groupBy("label")
               .agg(F.count(F.lit(1)).alias("n"), F.max("date_submitted").alias("latest"),
                    F.count_if(F.col("o") == "ontime").alias("ontime"),
                    F.count_if(F.col("o") == "late").alias("late"),
                    F.count_if(F.col("o") == "cancel").alias("cancel")))
    ensure_checkpoint_dir(rows.sparkSession)
    return tallies.checkpoint(eager=True)


def rank_executors(tallies: DataFrame, k: int = TOP_EXECUTORS) -> DataFrame:
    """The ``k`` busiest labels of ``tallies`` and one remainder row.

    Ties go to the label whose latest filing is later, then to the smaller
    label.  The top ``k`` come from a distributed top-k
    (``TakeOrderedAndProject``); the remainder sums the other labels, found by
    an anti join against those ``k`` rows.
    """
    order = [F.desc("n"), F.desc("latest"), F.asc("label")]
    top = tallies.orderBy(*order).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "label", "n")
    rest = (tallies.join(F.broadcast(top.select("label")), "label", "left_anti")
            .agg(F.count(F.lit(1)).alias("labels"), F.sum("n").alias("n"))
            .where(F.col("labels") > 0)
            .select(F.lit(k + 1).cast("int").alias("rank"), F.lit(OTHERS).alias("label"), "n"))
    return ranked.unionByName(rest)


def top_executors(r: DataFrame, start: dt.date, end: dt.date, k: int = TOP_EXECUTORS,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """The ``k`` busiest executor labels of the period and one remainder row."""
    clock = as_of or dt.datetime.combine(end, dt.time())
    return rank_executors(executor_tallies(period_rows(r, start, end, clock, ordered=False)), k)


def summary_from_tallies(tallies: DataFrame) -> DataFrame:
    """The headline tallies (total, ontime, late, cancel) summed over executor labels."""
    return tallies.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(a)
                         for c, a in (("n", "total"), ("ontime", "ontime"), ("late", "late"),
                                      ("cancel", "cancel"))])


# Dimensions of the dashboard breakdown, in display order.
DASHBOARD_DIMENSIONS = ("status", "shift", "type", "executor", "brigade")
DASHBOARD_OUTCOMES = ("overdue", "ontime", "other")


def _dimension_rows(r: DataFrame, as_of: dt.datetime, keep: list[str],
                    with_total: bool = False) -> DataFrame:
    """Each line once per dashboard dimension: ``(dimension, label)`` plus ``keep`` columns.

    ``with_total`` adds one ``('total', 'total')`` pair per line.
    """
    elapsed = days.elapsed_days(F.col("date_submitted"), F.col("actual_time"), as_of)
    outcome = dashboard_outcome(F.col("status"), elapsed)
    pairs = [F.struct(F.lit(d).alias("dimension"), null_label(F.col(d)).alias("label"))
             for d in DASHBOARD_DIMENSIONS]
    pairs.append(F.struct(F.lit("outcome").alias("dimension"), outcome.alias("label")))
    if with_total:
        pairs.append(F.struct(F.lit("total").alias("dimension"), F.lit("total").alias("label")))
    return (r.select(*keep, F.explode(F.array(*pairs)).alias("p"))
            .select("p.dimension", "p.label", *keep))


def dashboard_breakdown(r: DataFrame, as_of: dt.datetime, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Counts by status, shift, type, executor, brigade and dashboard outcome, in one scan.

    Labels are the stored values with only NULL shown as a dash.  All three
    outcome classes are present even at 0, and ``('total', 'total', n)``
    counts the lines; zero rows for those are added before the one
    aggregation, so they exist even for an empty period.  The alert row
    ``('alert', 'overdue', 1 or 0)`` is raised when more than 10 lines are
    overdue and is read off the aggregated overdue row.
    """
    rows = in_period(r, start, end) if (start or end) else r
    pairs = _dimension_rows(rows, as_of, [], with_total=True)
    zeros = literal_rows(rows.sparkSession,
                         [("outcome", o, 0) for o in DASHBOARD_OUTCOMES] + [("total", "total", 0)],
                         "dimension string, label string, n long")
    counts = (pairs.withColumn("n", F.lit(1).cast("long"))
              .unionByName(zeros).groupBy("dimension", "label").agg(F.sum("n").alias("n")))
    is_overdue = (F.col("dimension") == "outcome") & (F.col("label") == "overdue")
    row = F.struct("dimension", "label", "n")
    alert = F.struct(F.lit("alert").alias("dimension"), F.lit("overdue").alias("label"),
                     (F.col("n") > OVERDUE_DAYS).cast("long").alias("n"))
    return (counts.select(F.explode(F.when(is_overdue, F.array(row, alert))
                                    .otherwise(F.array(row))).alias("c"))
            .select("c.dimension", "c.label", "c.n"))


def drill_dimension(r: DataFrame, as_of: dt.datetime, dimension: str | None = None,
                    label: str | None = None) -> DataFrame:
    """Every line once per dashboard dimension, labelled as the breakdown counts it.

    Filtering by ``(dimension, label)`` gives exactly the lines behind that
    bucket of ``dashboard_breakdown``; the two arguments apply that filter.
    """
    out = _dimension_rows(r, as_of, ["id", "date_submitted"])
    if dimension is not None:
        out = out.where(F.col("dimension") == dimension)
    if label is not None:
        out = out.where(F.col("label") == label)
    return out


def drill_outcome(rows: DataFrame, executor: str | None = None,
                  drill: str | None = None) -> DataFrame:
    """Drill classes of the analytics chart over ``period_rows``.

    ``completed``: status completed within 10 days; ``late``: more than 10
    days whatever the status; ``cancel``: deleted, cancelled or отмененная.
    A line can fall in both ``late`` and ``cancel``; lines in no class are absent.
    """
    st, td = F.col("status"), F.col("turnaround_days")
    classes = F.array(
        F.when((st == "completed") & (td <= OVERDUE_DAYS), F.lit("completed")),
        F.when(td > OVERDUE_DAYS, F.lit("late")),
        F.when(is_in(st, CANCELLED), F.lit("cancel")),
    )
    out = (rows.select("id", executor_label(F.col("executor")).alias("executor_label"),
                       "date_submitted", "status", "turnaround_days",
                       F.explode(F.filter(classes, lambda c: c.isNotNull())).alias("drill"))
           .select("id", "drill", "executor_label", "date_submitted", "status", "turnaround_days"))
    if executor is not None:
        out = out.where(F.col("executor_label") == executor)
    if drill is not None:
        out = out.where(F.col("drill") == drill)
    return out


def turnaround_percentiles(r: DataFrame, as_of: dt.datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of turnaround days per executor label.

    Completed lines (``completed`` or ``complete``) with a turnaround.  Uses
    ``percentile_approx``, a mergeable quantile sketch aggregated map-side,
    so a label holding a large share of the lines still aggregates in
    parallel; the answers are data values whose rank error is at most
    ``n / accuracy``.
    """
    td = days.turnaround_days(F.col("date_submitted"), F.col("actual_time"), as_of)
    rows = (r.where(F.col("status").isin("completed", "complete"))
            .select(executor_label(F.col("executor")).alias("label"), td.alias("td"))
            .where(F.col("td").isNotNull()))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("td", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("td", 0.9, accuracy).cast("int").alias("p90"),
    )
