"""Request-list jobs: views, counts, pages, filters, search and display forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk import settings
from supplydesk.operators import lines as L
from supplydesk.operators import numbering as N
from supplydesk.operators import views as V
from supplydesk.plans.sql_common import REQUESTS_WITH_DAYS_CTE
from supplydesk.sources.tables import load_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "requests")


def list_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each named list view, unpaged."""
    clock = settings.as_of(spark)
    r = _requests(spark, tables_dir).select(
        "id", "status", "executor", "date_submitted", "actual_time")
    return V.list_views(r, clock).select("view", "id", "status", "executor", "date_submitted")


# Rows of each named list view under the list's rules.
LIST_VIEW_ROWS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
v AS (
  SELECT 'default' AS view, * FROM requests_days WHERE status NOT IN ('completed', 'отмененная')
  UNION ALL SELECT 'chief', * FROM requests_days
    WHERE status NOT IN ('completed', 'отмененная') AND status = 'new'
  UNION ALL SELECT 'archive', * FROM requests_days WHERE status IN ('completed', 'отмененная')
  UNION ALL SELECT 'waiting_technologist', * FROM requests_days
    WHERE executor IS NOT NULL AND status NOT IN ('completed', 'отмененная')
  UNION ALL SELECT 'waiting_other', * FROM requests_days WHERE status IN ('new', 'pending')
  UNION ALL SELECT 'overdue', * FROM requests_days
    WHERE turnaround_days > 10 AND status <> 'отмененная')
SELECT view, id, status, executor, date_submitted FROM v"""


def count_list_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per view under the list's rules, with 500-row pages."""
    clock = settings.as_of(spark)
    r = _requests(spark, tables_dir).select(
        "status", "executor", "date_submitted", "actual_time")
    return V.count_list_views(r, clock, settings.PAGE_SIZE)


COUNT_LIST_ROWS_SQL = f"""WITH v AS ({LIST_VIEW_ROWS_SQL}),
names AS (SELECT * FROM (VALUES ('default'), ('chief'), ('archive'), ('waiting_technologist'),
                                ('waiting_other'), ('overdue')) t(view))
SELECT names.view, count(v.id) AS n, CAST(ceil(count(v.id) / 500) AS BIGINT) AS pages
FROM names LEFT JOIN v ON v.view = names.view GROUP BY names.view"""


def count_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per view under the count query's own rules, with 500-row pages."""
    clock = settings.as_of(spark)
    r = _requests(spark, tables_dir).select("status", "executor", "date_submitted")
    return V.count_views(r, clock, settings.PAGE_SIZE)


COUNT_REQUESTS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
b AS (SELECT * FROM requests_days WHERE status IS NOT NULL AND status <> 'deleted'),
c AS (
  SELECT 'default' AS view, count(*) AS n FROM b
  UNION ALL SELECT 'chief', count(*) FROM b
  UNION ALL SELECT 'archive', count(*) FROM b WHERE status IN ('completed', 'отмененная')
  UNION ALL SELECT 'waiting_technologist', count(*) FROM b
    WHERE executor IS NOT NULL AND status NOT IN ('completed', 'deleted', 'отмененная')
  UNION ALL SELECT 'waiting_other', count(*) FROM b WHERE status IN ('new', 'pending')
  UNION ALL SELECT 'overdue', count(*) FROM b WHERE open_days > 10)
SELECT view, n, CAST(ceil(n / 500) AS BIGINT) AS pages FROM c"""


def request_list_page(spark: SparkSession, tables_dir: str, page: int = 2) -> DataFrame:
    """Page ``page`` of the default list (id descending) with row numbers, age flags,
    the count query's total and the number of pages."""
    clock = settings.as_of(spark)
    size = settings.PAGE_SIZE
    r = _requests(spark, tables_dir).select(
        "id", "status", "executor", "date_submitted", "actual_time")
    rows = V.filter_view(r, "default", clock)
    page_rows = N.number_page_by_id(rows, (max(page, 1) - 1) * size, size)
    total = V.count_requests(r, clock).select("n").scalar()
    flagged = L.with_age_flags(page_rows, clock, "cumulative")
    return flagged.select(
        F.col("row_no").cast("int").alias("row_no"), "id", "age_days", "over10", "over3",
        total.alias("total_count")).withColumn(
        "pages", F.ceil(F.col("total_count") / size).cast("long"))


REQUEST_LIST_PAGE_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
l AS (SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS row_no, id, age_days
      FROM requests_days WHERE status NOT IN ('completed', 'отмененная')),
t AS (SELECT count(*) AS n FROM requests WHERE status IS NOT NULL AND status <> 'deleted')
SELECT row_no, id, age_days, age_days >= 10 AS over10, age_days >= 3 AS over3,
       t.n AS total_count, CAST(ceil(t.n / 500) AS BIGINT) AS pages
FROM l, t WHERE row_no BETWEEN 501 AND 1000"""


def request_list_page_for_viewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each executor's own list, the technologists' waiting list and the chiefs' list, all pages."""
    return V.viewer_lists(_requests(spark, tables_dir), load_table(spark, tables_dir, "users"),
                          settings.as_of(spark), settings.PAGE_SIZE)


REQUEST_LIST_PAGE_FOR_VIEWER_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
v AS (SELECT DISTINCT 'executor' AS role, username FROM users WHERE role = 'executor' AND trim(username) <> ''),
l AS (SELECT v.role, v.username, r.id, r.age_days FROM requests_days r
        JOIN v ON lower(rtrim(r.executor)) = lower(rtrim(v.username)) WHERE status NOT IN ('completed', 'отмененная')
      UNION ALL SELECT 'technologist', '', id, age_days FROM requests_days
        WHERE executor IS NOT NULL AND status NOT IN ('completed', 'отмененная')
      UNION ALL SELECT 'chief', '', id, age_days FROM requests_days WHERE status = 'new'),
c AS (SELECT v.role, v.username, count(*) AS n FROM requests r
        JOIN v ON lower(rtrim(r.executor)) = lower(rtrim(v.username)) WHERE status <> 'deleted' GROUP BY ALL
      UNION ALL SELECT 'technologist', '', count(*) FROM requests
        WHERE executor IS NOT NULL AND status NOT IN ('completed', 'deleted', 'отмененная')
      UNION ALL SELECT 'chief', '', count(*) FROM requests WHERE status <> 'deleted'),
n AS (SELECT *, row_number() OVER (PARTITION BY role, username ORDER BY id DESC) AS row_no FROM l)
SELECT role, username, CAST(ceil(row_no / 500) AS BIGINT) AS page, row_no, id, age_days,
  age_days >= 10 AS over10, age_days >= 3 AS over3, coalesce(c.n, 0) AS total_count,
  CAST(ceil(coalesce(c.n, 0) / 500) AS BIGINT) AS pages
FROM n LEFT JOIN c USING (role, username)"""


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive numbers over the whole default list in id-descending order."""
    clock = settings.as_of(spark)
    r = _requests(spark, tables_dir).select("id", "status")
    rows = V.filter_view(r, "default", clock)
    order = [F.desc("id"), F.asc("status")]
    return N.number_rows(rows, order).select("row_no", "id")


NUMBER_ROWS_SQL = """SELECT row_number() OVER (ORDER BY id DESC, status) AS row_no, id
FROM requests WHERE status NOT IN ('completed', 'отмененная')"""


# Filters of the field-filter job.
SAMPLE_FIELD_FILTERS = {
    "date_from": dt.date(2025, 5, 1), "date_to": dt.date(2025, 5, 31),
    "brigade": "бр. 1", "type": "ЗАВОЗ", "status": "completed",
}


def field_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list's field filters: May 2025, brigade like 'бр. 1', type like 'завоз', completed."""
    r = _requests(spark, tables_dir).select("id", "date_submitted", "brigade", "type", "status")
    return V.filter_fields(r, SAMPLE_FIELD_FILTERS)


FIELD_FILTERS_SQL = """SELECT id, date_submitted, brigade, type, status FROM requests
WHERE date_submitted BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
  AND lower(brigade) LIKE lower('%бр. 1%') AND lower(type) LIKE lower('%ЗАВОЗ%')
  AND status = 'completed'"""


def search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text search for ' Бр. 12 ' over six displayed fields."""
    r = _requests(spark, tables_dir).select("id", "status", "shift", "executor", "brigade", "type")
    return V.search_rows(r, " Бр. 12 ")


SEARCH_ROWS_SQL = """SELECT id, status, shift, executor, brigade, type FROM requests
WHERE contains(lower(CAST(id AS VARCHAR)), 'бр. 12') OR contains(lower(status), 'бр. 12')
   OR contains(lower(shift), 'бр. 12') OR contains(lower(executor), 'бр. 12')
   OR contains(lower(brigade), 'бр. 12') OR contains(lower(type), 'бр. 12')"""


def column_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid filters on displayed values: filing date contains '.06.2025', executor 'KIR'."""
    r = _requests(spark, tables_dir).select("id", "date_submitted", "executor")
    shown = r.select("id", V.display_date(F.col("date_submitted")).alias("date_submitted_text"),
                     "executor")
    return V.filter_columns(shown, {"date_submitted_text": ".06.2025", "executor": "KIR"})


COLUMN_FILTERS_SQL = """SELECT id, strftime(date_submitted, '%d.%m.%Y') AS date_submitted_text, executor
FROM requests
WHERE contains(lower(coalesce(strftime(date_submitted, '%d.%m.%Y'), '')), '.06.2025')
  AND contains(lower(coalesce(executor, '')), 'kir')"""


def localize_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in the list's display form."""
    r = _requests(spark, tables_dir).select("id", "date_submitted", "required_date", "status")
    return V.localize(r, "list").select(
        "id", "date_submitted_text", "required_date_text", "status_label")


LOCALIZE_LIST_SQL = """SELECT id, strftime(date_submitted, '%d.%m.%Y') AS date_submitted_text,
  strftime(required_date, '%d.%m.%Y') AS required_date_text,
  CASE status WHEN 'new' THEN 'Новая' WHEN 'pending' THEN 'В ожидании'
    WHEN 'in_progress' THEN 'В работе' WHEN 'ready_for_dispatch' THEN 'Готово к отправке'
    WHEN 'shipped' THEN 'Отправлено' WHEN 'completed' THEN 'Завершена'
    WHEN 'deleted' THEN 'Удалена' WHEN 'отмененная' THEN 'Отменена' ELSE status END AS status_label
FROM requests"""


def localize_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status codes in the report's display form."""
    r = _requests(spark, tables_dir).select("id", "status")
    return V.localize(r, "report").select("id", "status", "status_label")


# Report labels of the status codes.
REPORT_LABEL_SQL = """CASE status WHEN 'new' THEN 'Новая' WHEN 'pending' THEN 'В ожидании'
    WHEN 'in_progress' THEN 'В работе' WHEN 'ready_for_dispatch' THEN 'Готово к отгрузке'
    WHEN 'shipped' THEN 'Отгружено' WHEN 'completed' THEN 'Завершена'
    WHEN 'complete' THEN 'Завершена' WHEN 'deleted' THEN 'Отменена'
    WHEN 'cancelled' THEN 'Отменена' WHEN 'отмененная' THEN 'Отменена' ELSE status END"""

LOCALIZE_REPORT_SQL = f"SELECT id, status, {REPORT_LABEL_SQL} AS status_label FROM requests"


def deletion_requested_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose deletion was requested and which are not yet deleted."""
    r = _requests(spark, tables_dir).select("id", "status", "created_by", "deletion_request")
    return V.deletion_view(r, "requested").select("id", "status", "created_by")


DELETION_REQUESTED_LINES_SQL = """SELECT id, status, created_by FROM requests
WHERE deletion_request AND status <> 'deleted'"""


def deleted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in the deleted status."""
    r = _requests(spark, tables_dir).select("id", "status", "deletion_request", "archived")
    return V.deletion_view(r, "deleted").select("id", "deletion_request", "archived")


DELETED_LINES_SQL = """SELECT id, deletion_request, archived FROM requests WHERE status = 'deleted'"""
