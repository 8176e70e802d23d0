"""Period report and JSON export jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk import settings
from supplydesk.operators import analytics as A
from supplydesk.operators import report as R
from supplydesk.plans.lists import REPORT_LABEL_SQL
from supplydesk.plans.sql_common import PERIOD_FILTER, REQUESTS_WITH_DAYS_CTE
from supplydesk.sources import sinks
from supplydesk.sources.tables import load_table


def _lines(spark: SparkSession, tables_dir: str, executors: DataFrame | None = None,
           statuses: Sequence[str] | None = None, start: dt.date | None = None,
           end: dt.date | None = None) -> DataFrame:
    clock = settings.as_of(spark)
    start, end = R.report_period(start, end, clock)
    r = load_table(spark, tables_dir, "requests")
    return R.report_lines(r, start, end, clock, executors, statuses)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's four numbers for the default period, no executor or status filter."""
    return R.report_summary(_lines(spark, tables_dir))


_REPORT_LINES_CTE = f"""{REQUESTS_WITH_DAYS_CTE},
l AS (SELECT *, CASE WHEN status IN ('deleted', 'cancelled', 'отмененная') THEN 'cancelled'
                     WHEN status IS NOT NULL THEN 'main' END AS section
      FROM requests_days WHERE {PERIOD_FILTER})"""

REPORT_SUMMARY_SQL = f"""WITH {_REPORT_LINES_CTE}
SELECT count(*) FILTER (WHERE section = 'main') AS main,
       count(*) FILTER (WHERE section = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE section = 'main' AND elapsed_days > 10) AS overdue,
       count(*) FILTER (WHERE section = 'main' AND status IN ('completed', 'complete')
                        AND elapsed_days <= 10) AS on_time FROM l"""


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's detail rows: section, report label, elapsed days, overdue mark."""
    return R.report_rows(_lines(spark, tables_dir)).select(
        "section", "id", "status_label", "elapsed_days", "overdue")


REPORT_ROWS_SQL = f"""WITH {_REPORT_LINES_CTE}
SELECT section, id, {REPORT_LABEL_SQL} AS status_label, elapsed_days,
       CASE WHEN section = 'main' THEN elapsed_days > 10 END AS overdue
FROM l WHERE section IS NOT NULL"""


# Columns of the written detail rows that the report jobs return.
REPORT_ROW_SCHEMA = "id long, date_submitted date, executor string, status_label string, elapsed_days int, overdue boolean"


def write_period_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        executors: DataFrame | None = None, statuses: Sequence[str] | None = None,
                        start: dt.date | None = None, end: dt.date | None = None) -> str:
    """Write the period report to a new folder and return it.

    ``summary/``: the four numbers (CSV and JSON).  ``sections/section=main``
    and ``sections/section=cancelled``: the labelled detail rows as
    spreadsheet CSV, and the same rows as Parquet under ``rows/``.
    """
    lines = _lines(spark, tables_dir, executors, statuses, start, end)
    target = sinks.output_dir(spark, "period_report", out_dir)
    detail = R.report_rows(lines).select("section", *R.REPORT_COLUMNS)
    sinks.write_parquet(detail, f"{target}/rows", ["section"])
    sinks.write_spreadsheet_csv(spark.read.schema(detail.schema).parquet(f"{target}/rows"),
                                f"{target}/sections", ["section"])
    summary = R.report_summary(lines)
    sinks.write_spreadsheet_csv(summary, f"{target}/summary/csv")
    summary.write.mode("errorifexists").json(f"{target}/summary/json")
    return target


def period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default period report and return its detail rows as written."""
    target = write_period_report(spark, tables_dir)
    return spark.read.schema(f"{REPORT_ROW_SCHEMA}, section string").parquet(f"{target}/rows").select(
        "section", "id", "status_label", "elapsed_days", "overdue")


PERIOD_REPORT_SQL = REPORT_ROWS_SQL

# The division, period and statuses of the filtered report.
REPORT_DIVISION = "УТТ-1"
REPORT_SPRING = (dt.date(2025, 3, 1), dt.date(2025, 5, 31))
REPORT_STATUSES = ("completed", "shipped", "in_progress", "deleted", "")


def filtered_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report of one division's executors for a past period and chosen statuses;
    returns its detail rows as written."""
    executors = load_table(spark, tables_dir, "users").where(
        (F.col("role") == "executor") & (F.col("structural_division") == REPORT_DIVISION))
    target = write_period_report(spark, tables_dir, None, executors, REPORT_STATUSES, *REPORT_SPRING)
    return spark.read.schema(f"{REPORT_ROW_SCHEMA}, section string").parquet(f"{target}/rows").select(
        "section", "id", "date_submitted", "executor", "status_label", "elapsed_days", "overdue")


FILTERED_PERIOD_REPORT_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT CASE WHEN status = 'deleted' THEN 'cancelled' ELSE 'main' END AS section, id, date_submitted, executor,
  {REPORT_LABEL_SQL} AS status_label, elapsed_days,
  CASE WHEN status <> 'deleted' THEN elapsed_days > 10 END AS overdue
FROM requests_days WHERE date_submitted BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  AND status IN ('completed', 'shipped', 'in_progress', 'deleted')
  AND lower(rtrim(executor)) IN (SELECT lower(rtrim(username)) FROM users
    WHERE role = 'executor' AND structural_division = 'УТТ-1' AND trim(username) <> '')"""

# Keys of the exported JSON objects, in order.
EXPORT_KEYS = ("id", "date_submitted", "executor", "status", "turnaround_days")


def export_rows(rows: DataFrame) -> DataFrame:
    """``(id, json)``: each row as a JSON object with every key, NULLs written as null."""
    doc = F.to_json(F.struct(*EXPORT_KEYS), {"ignoreNullFields": "false",
                                             "dateFormat": "yyyy-MM-dd"})
    return rows.select("id", doc.alias("json"))


def export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serialise the default period's analytics rows to JSON, one document per line,
    written to a new folder; returns the ``(id, json)`` rows as written."""
    clock = settings.as_of(spark)
    start, end = settings.default_period(clock)
    rows = A.period_rows(load_table(spark, tables_dir, "requests"), start, end, clock, ordered=False)
    docs = export_rows(rows)
    target = sinks.output_dir(spark, "export_json", out_dir)
    sinks.write_json_lines(docs, "json", target)
    written = spark.read.text(target).withColumnRenamed("value", "json")
    return written.select(F.get_json_object("json", "$.id").cast("long").alias("id"), "json")

