"""Analytics jobs: the online analytics page, the dashboard and the day-count views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk import settings
from supplydesk.operators import analytics as A
from supplydesk.operators import lines as L
from supplydesk.plans.sql_common import EXECUTOR_LABEL, PERIOD_FILTER, REQUESTS_WITH_DAYS_CTE
from supplydesk.sources.tables import load_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "requests")


def _clock(spark: SparkSession):
    clock = settings.as_of(spark)
    start, end = settings.default_period(clock)
    return clock, start, end


def day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its five day counts."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select("id", "date_submitted", "actual_time", "required_date")
    return L.with_day_counts(r, clock).select(
        "id", "age_days", "turnaround_days", "elapsed_days", "open_days", "days_left")


DAY_COUNTS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT id, age_days, turnaround_days, elapsed_days, open_days, days_left FROM requests_days"""


def age_flags_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age flags as the request list shows them (aged 3+ and 10+ days)."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select("id", "date_submitted")
    return L.with_age_flags(r, clock, "cumulative").select("id", "age_days", "over10", "over3")


AGE_FLAGS_CUMULATIVE_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT id, age_days, age_days >= 10 AS over10, age_days >= 3 AS over3 FROM requests_days"""


def age_flags_banded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banded age flags of the dispatcher table (over 10 days, or 4 to 10 days)."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select("id", "date_submitted")
    return L.with_age_flags(r, clock, "banded").select("id", "age_days", "over10", "over3")


AGE_FLAGS_BANDED_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT id, age_days, age_days > 10 AS over10, age_days BETWEEN 4 AND 10 AS over3
FROM requests_days"""


def outcome_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line classified cancel / late / ontime / NULL on turnaround days."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select("id", "date_submitted", "actual_time", "status")
    return L.with_outcome(r, clock, "analytics").select("id", "turnaround_days", "outcome")


OUTCOME_ANALYTICS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT id, turnaround_days,
  CASE WHEN status IN ('deleted', 'cancelled', 'отмененная') THEN 'cancel'
       WHEN turnaround_days > 10 THEN 'late'
       WHEN status = 'completed' THEN 'ontime' END AS outcome
FROM requests_days"""


def outcome_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line classified overdue / ontime / other on elapsed days."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select("id", "date_submitted", "actual_time", "status")
    return L.with_outcome(r, clock, "dashboard").select("id", "elapsed_days", "outcome")


OUTCOME_DASHBOARD_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT id, elapsed_days,
  CASE WHEN elapsed_days > 10 THEN 'overdue'
       WHEN status = 'completed' THEN 'ontime' ELSE 'other' END AS outcome
FROM requests_days"""


def period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics page's detail rows for the default period, newest first."""
    clock, start, end = _clock(spark)
    return A.period_rows(_requests(spark, tables_dir), start, end, clock)


PERIOD_ROWS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT id, date_submitted, executor, status, turnaround_days FROM requests_days
WHERE {PERIOD_FILTER} ORDER BY date_submitted DESC, id DESC"""


def executor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per executor label in the default period."""
    _, start, end = _clock(spark)
    return A.executor_counts(_requests(spark, tables_dir), start, end)


EXECUTOR_COUNTS_SQL = f"""SELECT {EXECUTOR_LABEL} AS label, count(*) AS n FROM requests
WHERE {PERIOD_FILTER} GROUP BY 1"""


def executor_counts_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open lines per executor label in the default period."""
    _, start, end = _clock(spark)
    return A.executor_counts(_requests(spark, tables_dir), start, end, open_only=True)


EXECUTOR_COUNTS_OPEN_SQL = f"""SELECT {EXECUTOR_LABEL} AS label, count(*) AS n FROM requests
WHERE {PERIOD_FILTER} AND (status IS NULL OR status NOT IN ('completed', 'отмененная'))
GROUP BY 1"""


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline tallies of the analytics page for the default period."""
    clock, start, end = _clock(spark)
    return A.outcome_summary(_requests(spark, tables_dir), start, end, clock)


OUTCOME_SUMMARY_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
o AS (SELECT CASE WHEN status IN ('deleted', 'cancelled', 'отмененная') THEN 'cancel'
                  WHEN turnaround_days > 10 THEN 'late'
                  WHEN status = 'completed' THEN 'ontime' END AS outcome
      FROM requests_days WHERE {PERIOD_FILTER})
SELECT count(*) AS total, count(*) FILTER (WHERE outcome = 'ontime') AS ontime,
       count(*) FILTER (WHERE outcome = 'late') AS late,
       count(*) FILTER (WHERE outcome = 'cancel') AS cancel FROM o"""


def open_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four tallies over the period's open lines, on age days, for all executors."""
    clock, start, end = _clock(spark)
    return A.open_outcome_summary(_requests(spark, tables_dir), start, end, clock)


OPEN_OUTCOME_SUMMARY_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
o AS (SELECT * FROM requests_days WHERE {PERIOD_FILTER}
      AND (status IS NULL OR status NOT IN ('completed', 'отмененная')))
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS ontime,
  count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('deleted', 'cancelled'))
                   AND age_days > 10) AS late,
  count(*) FILTER (WHERE status IN ('deleted', 'cancelled')) AS cancel FROM o"""


def top_executors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest executor labels of the default period and the remainder."""
    clock, start, end = _clock(spark)
    return A.top_executors(_requests(spark, tables_dir), start, end, settings.TOP_EXECUTORS,
                           clock)


TOP_EXECUTORS_SQL = f"""WITH c AS (
  SELECT {EXECUTOR_LABEL} AS label, count(*) AS n, max(date_submitted) AS latest
  FROM requests WHERE {PERIOD_FILTER} GROUP BY 1),
r AS (SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, latest DESC, label) AS INTEGER)
             AS rnk FROM c)
SELECT rnk AS rank, label, n FROM r WHERE rnk <= 10
UNION ALL
SELECT 11 AS rank, 'Другие' AS label, sum(n) AS n FROM r WHERE rnk > 10 HAVING count(*) > 0"""


@dataclass
class AnalyticsPage:
    """The online analytics page of one period.

    ``rows`` are the period's lines with turnaround days; drill-downs read them
    anew, and the tallies and the ranking come from one count per executor.
    """

    rows: DataFrame
    summary: DataFrame
    ranking: DataFrame

    def drill(self, executor_label: str | None = None, drill: str | None = None) -> DataFrame:
        """Lines behind one chart bar: an executor label and a class (completed, late, cancel)."""
        return A.drill_outcome(self.rows, executor_label, drill)


def analytics_page(spark: SparkSession, tables_dir: str) -> AnalyticsPage:
    """Period rows, headline tallies and executor ranking for the default period."""
    clock, start, end = _clock(spark)
    rows = A.period_rows(_requests(spark, tables_dir), start, end, clock, ordered=False)
    per_label = A.executor_tallies(rows)
    return AnalyticsPage(rows, A.summary_from_tallies(per_label),
                         A.rank_executors(per_label, settings.TOP_EXECUTORS))


def online_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics page for the default period: outcome tallies and the executor ranking.

    The period's detail rows (with turnaround days) stay available on
    ``analytics_page(...).rows`` for the chart's drill-downs.
    """
    page = analytics_page(spark, tables_dir)
    tallies = page.summary.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).alias("n"))
        for c in ("total", "ontime", "late", "cancel")])).alias("t"))
    summary_rows = tallies.select(F.lit("summary").alias("section"), "t.label", "t.n",
                                  F.lit(None).cast("int").alias("rank"))
    ranking = page.ranking.select(F.lit("executors").alias("section"), "label", "n", "rank")
    return summary_rows.unionByName(ranking)


ONLINE_ANALYTICS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
o AS (SELECT CASE WHEN status IN ('deleted', 'cancelled', 'отмененная') THEN 'cancel'
                  WHEN turnaround_days > 10 THEN 'late'
                  WHEN status = 'completed' THEN 'ontime' END AS outcome
      FROM requests_days WHERE {PERIOD_FILTER}),
c AS (SELECT {EXECUTOR_LABEL} AS label, count(*) AS n, max(date_submitted) AS latest
      FROM requests WHERE {PERIOD_FILTER} GROUP BY 1),
r AS (SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, latest DESC, label) AS INTEGER)
             AS rnk FROM c)
SELECT 'summary' AS section, 'total' AS label, count(*) AS n, CAST(NULL AS INTEGER) AS rank FROM o
UNION ALL SELECT 'summary', 'ontime', count(*) FILTER (WHERE outcome = 'ontime'), NULL FROM o
UNION ALL SELECT 'summary', 'late', count(*) FILTER (WHERE outcome = 'late'), NULL FROM o
UNION ALL SELECT 'summary', 'cancel', count(*) FILTER (WHERE outcome = 'cancel'), NULL FROM o
UNION ALL SELECT 'executors', label, n, rnk FROM r WHERE rnk <= 10
UNION ALL SELECT 'executors', 'Другие', sum(n), 11 FROM r WHERE rnk > 10 HAVING count(*) > 0"""


def dashboard_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard counts over every line (no period bound)."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select(
        "date_submitted", "actual_time", *A.DASHBOARD_DIMENSIONS)
    return A.dashboard_breakdown(r, clock)


DASHBOARD_BREAKDOWN_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
d AS (SELECT *, CASE WHEN elapsed_days > 10 THEN 'overdue'
                     WHEN status = 'completed' THEN 'ontime' ELSE 'other' END AS outcome
      FROM requests_days),
o AS (SELECT l.label, count(d.outcome) AS n
      FROM (VALUES ('overdue'), ('ontime'), ('other')) l(label)
      LEFT JOIN d ON d.outcome = l.label GROUP BY l.label)
SELECT 'status' AS dimension, coalesce(status, '—') AS label, count(*) AS n FROM d GROUP BY 2
UNION ALL SELECT 'shift', coalesce(shift, '—'), count(*) FROM d GROUP BY 2
UNION ALL SELECT 'type', coalesce(type, '—'), count(*) FROM d GROUP BY 2
UNION ALL SELECT 'executor', coalesce(executor, '—'), count(*) FROM d GROUP BY 2
UNION ALL SELECT 'brigade', coalesce(brigade, '—'), count(*) FROM d GROUP BY 2
UNION ALL SELECT 'outcome', label, n FROM o
UNION ALL SELECT 'total', 'total', count(*) FROM d
UNION ALL SELECT 'alert', 'overdue', CASE WHEN n > 10 THEN 1 ELSE 0 END FROM o
  WHERE label = 'overdue'"""


def drill_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines behind every dashboard bucket."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select(
        "id", "date_submitted", "actual_time", *A.DASHBOARD_DIMENSIONS)
    return A.drill_dimension(r, clock)


DRILL_DIMENSION_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
d AS (SELECT *, CASE WHEN elapsed_days > 10 THEN 'overdue'
                     WHEN status = 'completed' THEN 'ontime' ELSE 'other' END AS outcome
      FROM requests_days)
SELECT 'status' AS dimension, coalesce(status, '—') AS label, id, date_submitted FROM d
UNION ALL SELECT 'shift', coalesce(shift, '—'), id, date_submitted FROM d
UNION ALL SELECT 'type', coalesce(type, '—'), id, date_submitted FROM d
UNION ALL SELECT 'executor', coalesce(executor, '—'), id, date_submitted FROM d
UNION ALL SELECT 'brigade', coalesce(brigade, '—'), id, date_submitted FROM d
UNION ALL SELECT 'outcome', outcome, id, date_submitted FROM d"""


def drill_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill classes of the analytics chart over the default period's rows."""
    clock, start, end = _clock(spark)
    return A.drill_outcome(A.period_rows(_requests(spark, tables_dir), start, end, clock, ordered=False))


DRILL_OUTCOME_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
p AS (SELECT id, {EXECUTOR_LABEL} AS executor_label, date_submitted, status, turnaround_days
      FROM requests_days WHERE {PERIOD_FILTER})
SELECT id, 'completed' AS drill, executor_label, date_submitted, status, turnaround_days FROM p
  WHERE status = 'completed' AND turnaround_days <= 10
UNION ALL SELECT id, 'late', executor_label, date_submitted, status, turnaround_days FROM p
  WHERE turnaround_days > 10
UNION ALL SELECT id, 'cancel', executor_label, date_submitted, status, turnaround_days FROM p
  WHERE status IN ('deleted', 'cancelled', 'отмененная')"""


def turnaround_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 and p90 of turnaround days per executor label."""
    clock, _, _ = _clock(spark)
    r = _requests(spark, tables_dir).select("date_submitted", "actual_time", "status", "executor")
    return A.turnaround_percentiles(r, clock)


def late_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-risk score of every open line, learned from finished lines."""
    from supplydesk.operators.risk import late_risk_scores as score
    clock, _, _ = _clock(spark)
    return score(_requests(spark, tables_dir), clock)
