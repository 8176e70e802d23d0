"""Jobs that plan the desk's work: the supply plan, the chase list and suggested assignees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk import settings
from supplydesk.operators import changes as C
from supplydesk.operators import planning as P
from supplydesk.plans.sql_common import TRIM_RE
from supplydesk.sources.tables import load_table


def supply_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to deliver in which week, summed over all open deliveries."""
    return P.supply_plan(load_table(spark, tables_dir, "requests"))


SUPPLY_PLAN_SQL = f"""WITH w AS (
  SELECT required_date, description, regexp_extract(description, '(?s)^(.*?) — ([0-9]{{1,9}}) ([^ \\t\\r\\n]+)', ['i', 'n', 'u']) AS a
  FROM requests WHERE lower(regexp_replace(type, {TRIM_RE}, '', 'g')) = 'завоз' AND actual_time IS NULL
    AND coalesce(status, '') NOT IN ('completed', 'complete', 'deleted', 'cancelled', 'отмененная')),
p AS (SELECT CAST(date_trunc('week', required_date) AS DATE) AS week_start,
        coalesce(lower(regexp_replace(CASE WHEN a.u <> '' THEN a.i ELSE description END, {TRIM_RE}, '', 'g')), '') AS item,
        CASE WHEN a.u <> '' THEN rtrim(lower(a.u), '.') END AS unit, TRY_CAST(a.n AS BIGINT) AS amount FROM w)
SELECT week_start, item, unit, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS quantity FROM p GROUP BY ALL"""


def stalled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open lines to chase: no action, comment or filing for more than ten days."""
    u = load_table(spark, tables_dir, "users")
    changes = C.normalize_changes(load_table(spark, tables_dir, "request_changes"))
    posts = (load_table(spark, tables_dir, "comments").select(F.col("position_id").alias("id"), F.col("created_at").alias("at"))
             .unionByName(load_table(spark, tables_dir, "new_comments").select(F.col("position_id").alias("id"), "at")))
    return P.stalled_requests(load_table(spark, tables_dir, "requests"), C.screen_changes(changes, u).where("accepted"),
                              u, posts, settings.as_of(spark))


def suggest_executors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three likely assignees for every new line without one, and for last month's lines as a test."""
    return P.suggest_executors(load_table(spark, tables_dir, "requests"), load_table(spark, tables_dir, "users"),
                               settings.as_of(spark))
