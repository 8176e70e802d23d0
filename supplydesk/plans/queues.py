"""Queue and lookup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk import settings
from supplydesk.operators import lookups as K
from supplydesk.operators import queues as Q
from supplydesk.plans.sql_common import REQUESTS_WITH_DAYS_CTE
from supplydesk.sources.tables import load_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def intake_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatchers' intake queue of new, unassigned head lines filed by technologists."""
    r = _t(spark, tables_dir, "requests").select(
        "id", "group_id", "status", "archived", "executor_id", "created_by", "required_date")
    return Q.intake_queue(r, _t(spark, tables_dir, "users")).select(
        "queue_pos", "id", "required_date", "created_by")


INTAKE_QUEUE_SQL = """WITH q AS (
  SELECT r.* FROM requests r WHERE r.id = r.group_id AND r.status = 'new' AND NOT r.archived
    AND r.executor_id IS NULL AND r.created_by IS NOT NULL
    AND lower(rtrim(r.created_by)) IN (SELECT lower(rtrim(username)) FROM users
                                       WHERE role = 'technologist'))
SELECT row_number() OVER (ORDER BY required_date ASC NULLS FIRST, id) AS queue_pos, id,
       required_date, created_by FROM q"""


def technologist_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending head lines filed by technologists, with the author's user id."""
    r = _t(spark, tables_dir, "requests").select(
        "id", "group_id", "status", "created_by", "required_date")
    return Q.technologist_pending(r, _t(spark, tables_dir, "users")).select(
        "queue_pos", "id", "required_date", "author_id")


TECHNOLOGIST_PENDING_SQL = """WITH q AS (
  SELECT r.id, r.required_date, u.id AS author_id FROM requests r
  JOIN users u ON lower(rtrim(r.created_by)) = lower(rtrim(u.username)) AND u.role = 'technologist'
  WHERE r.id = r.group_id AND r.status = 'pending')
SELECT row_number() OVER (ORDER BY required_date ASC NULLS FIRST, id, author_id) AS queue_pos,
       id, required_date, author_id FROM q"""


def dispatcher_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assignee's queue of open, unarchived head lines."""
    r = _t(spark, tables_dir, "requests").select(
        "id", "group_id", "status", "archived", "executor_id", "required_date")
    return Q.dispatcher_queue(r).select("executor_id", "queue_pos", "id", "required_date")


DISPATCHER_QUEUE_SQL = """SELECT executor_id,
  row_number() OVER (PARTITION BY executor_id ORDER BY required_date ASC NULLS FIRST, id)
    AS queue_pos, id, required_date
FROM requests WHERE id = group_id AND NOT archived AND status NOT IN ('completed', 'отмененная')
  AND executor_id IS NOT NULL"""


def pending_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unarchived pending head lines awaiting a dispatcher."""
    r = _t(spark, tables_dir, "requests").select(
        "id", "group_id", "status", "archived", "required_date")
    return Q.pending_queue(r).select("queue_pos", "id", "required_date")


PENDING_QUEUE_SQL = """SELECT row_number() OVER (ORDER BY required_date ASC NULLS FIRST, id)
  AS queue_pos, id, required_date
FROM requests WHERE id = group_id AND NOT archived AND status = 'pending'"""


def shift_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shift's lines except status cancelled."""
    r = _t(spark, tables_dir, "requests").select("id", "shift", "date_submitted", "status")
    return Q.shift_queue(r).select("shift_key", "id", "date_submitted", "status")


SHIFT_QUEUE_SQL = """SELECT lower(rtrim(shift)) AS shift_key, id, date_submitted, status
FROM requests WHERE shift IS NOT NULL AND status <> 'cancelled'"""


def urgent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assignee's urgent lines."""
    r = _t(spark, tables_dir, "requests").select(
        "id", "executor", "required_date", "status")
    return Q.urgent_requests(r, settings.as_of(spark)).select(
        "executor", "id", "required_date", "days_left", "status")


URGENT_REQUESTS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT executor, id, required_date, days_left, status FROM requests_days
WHERE executor IS NOT NULL AND executor <> '' AND required_date IS NOT NULL AND days_left <= 3
  AND status NOT IN ('completed', 'deleted', 'отмененная')"""


def aged_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 1001-1500 of the lines filed more than ten days ago, newest first."""
    r = _t(spark, tables_dir, "requests").select("id", "date_submitted", "status")
    return Q.aged_requests(r, settings.as_of(spark), 1000, 500).select(
        F.col("pos").cast("long").alias("pos"), "id", "date_submitted", "status")


AGED_REQUESTS_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
a AS (SELECT row_number() OVER (ORDER BY date_submitted DESC, id DESC) AS pos, id,
             date_submitted, status FROM requests_days WHERE open_days > 10)
SELECT * FROM a WHERE pos BETWEEN 1001 AND 1500"""


def aged_requests_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines filed more than ten days ago."""
    r = _t(spark, tables_dir, "requests").select("date_submitted")
    return Q.aged_requests_count(r, settings.as_of(spark))


AGED_REQUESTS_COUNT_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT count(*) AS n FROM requests_days WHERE open_days > 10"""


def executor_workload_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per executor: open lines, urgent ones and ones aged ten days or more."""
    r = _t(spark, tables_dir, "requests").select(
        "executor", "status", "required_date", "date_submitted")
    return Q.executor_workload(r, settings.as_of(spark)).select(
        "executor", "open_lines", "urgent", "over10")


EXECUTOR_WORKLOAD_BOARD_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE}
SELECT executor, count(*) AS open_lines, count(*) FILTER (WHERE days_left <= 3) AS urgent,
       count(*) FILTER (WHERE age_days >= 10) AS over10
FROM requests_days WHERE executor IS NOT NULL AND executor <> ''
  AND status NOT IN ('completed', 'deleted', 'отмененная') GROUP BY executor"""


def executor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's executor_id resolved to the assignee's user name."""
    r = _t(spark, tables_dir, "requests").select("id", "executor_id")
    return K.with_executor_name(r, _t(spark, tables_dir, "users")).select(
        "id", "executor_id", "executor_name")


EXECUTOR_NAMES_SQL = """SELECT r.id, r.executor_id, coalesce(u.username, '') AS executor_name
FROM requests r LEFT JOIN (SELECT id, min(username) AS username FROM users GROUP BY id) u
  ON u.id = r.executor_id"""


def lines_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that carry comments."""
    r = _t(spark, tables_dir, "requests").select("id", "group_id", "status", "description")
    keys = _t(spark, tables_dir, "comments").select("position_id")
    return K.lines_by_id(r, keys)


LINES_BY_ID_SQL = """SELECT id, group_id, status, description FROM requests
WHERE id IN (SELECT position_id FROM comments)"""


def lines_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the groups named in header edits, in id order."""
    r = _t(spark, tables_dir, "requests").select("id", "group_id")
    keys = _t(spark, tables_dir, "header_edits").select("group_id")
    return K.lines_by_group(r, keys).select(
        "group_id", "id", F.col("line_pos").cast("long").alias("line_pos"))


LINES_BY_GROUP_SQL = """SELECT group_id, id, row_number() OVER (PARTITION BY group_id ORDER BY id)
  AS line_pos FROM requests WHERE group_id IN (SELECT group_id FROM header_edits)"""


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the users named in profile edits."""
    keys = _t(spark, tables_dir, "profile_edits").select("id")
    return K.profiles(_t(spark, tables_dir, "users"), keys)


USER_PROFILES_SQL = """SELECT id, fullname, position, email, phone FROM users
WHERE id IN (SELECT id FROM profile_edits)"""


def group_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head line and size of every request group."""
    return K.group_heads(_t(spark, tables_dir, "requests").select("id", "group_id"))


GROUP_HEADS_SQL = """SELECT group_id, min(id) AS head_id, count(*) AS n_lines FROM requests
WHERE group_id IS NOT NULL GROUP BY group_id"""


def users_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster of the executors."""
    return K.roster(_t(spark, tables_dir, "users"), "executor")


USERS_BY_ROLE_SQL = """SELECT id, username, structural_division FROM users WHERE role = 'executor'"""


def request_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request group's lines by state, due and fulfilment span, and closed flag."""
    r = _t(spark, tables_dir, "requests").select(
        "group_id", "status", "required_date", "actual_time")
    return K.request_rollup(r).select("group_id", "lines", "completed", "cancelled", "open",
                                      "first_due", "last_fulfilled", "closed")


REQUEST_ROLLUP_SQL = """SELECT group_id, count(*) AS lines,
  count(*) FILTER (WHERE status IN ('completed', 'complete')) AS completed,
  count(*) FILTER (WHERE status IN ('deleted', 'cancelled', 'отмененная')) AS cancelled,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'complete', 'deleted',
                                                          'cancelled', 'отмененная')) AS open,
  min(required_date) AS first_due, max(actual_time) AS last_fulfilled,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'complete', 'deleted',
                                                          'cancelled', 'отмененная')) = 0 AS closed
FROM requests WHERE group_id IS NOT NULL GROUP BY group_id"""
