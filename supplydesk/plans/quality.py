"""Jobs that find and mend misleading records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.operators import quality as Q
from supplydesk.plans.descent import Snapshot
from supplydesk.plans.sql_common import TRIM_RE
from supplydesk.sources import sinks
from supplydesk.sources.tables import load_table


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, comments and users that drop out of queues or mislead reports, with the problem."""
    return Q.audit_records(*[load_table(spark, tables_dir, name) for name in ("requests", "users", "comments")])


AUDIT_RECORDS_SQL = """WITH k AS (SELECT *, lower(rtrim(username)) AS k FROM users)
SELECT 'no_head' AS problem, 'requests' AS table_name, id FROM requests
  WHERE group_id IS NULL OR group_id NOT IN (SELECT id FROM requests WHERE id = group_id)
UNION ALL SELECT 'unknown_executor', 'requests', id FROM requests
  WHERE executor NOT IN ('', '0') AND lower(rtrim(executor)) NOT IN (SELECT k FROM k WHERE k IS NOT NULL)
UNION ALL SELECT 'executor_conflict', 'requests', r.id FROM requests r JOIN k ON k.id = r.executor_id
  WHERE coalesce(k, '') <> lower(rtrim(coalesce(executor, '')))
UNION ALL SELECT 'hidden_new', 'requests', id FROM requests WHERE archived AND status IN ('new', 'pending')
UNION ALL SELECT 'fulfilled_early', 'requests', id FROM requests WHERE CAST(actual_time AS DATE) < date_submitted
UNION ALL SELECT 'orphan_comment', 'comments', id FROM comments
  WHERE position_id IS NULL OR position_id NOT IN (SELECT id FROM requests)
UNION ALL SELECT 'shared_username', 'users', id FROM k WHERE k IN (SELECT k FROM k GROUP BY k HAVING count(*) > 1)"""


def unify_spellings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a requests snapshot in which values that differ only in case or outer blanks are one;
    returns every stored spelling with its canonical one."""
    r = load_table(spark, tables_dir, "requests")
    target = sinks.output_dir(spark, "unify_spellings", out_dir)
    sinks.write_parquet(Q.spellings(r), f"{target}/spellings")
    chosen = spark.read.parquet(f"{target}/spellings")
    Snapshot(spark, r).write_next(Q.with_spellings(r, chosen), target, "unify_spellings")
    return chosen


UNIFY_SPELLINGS_SQL = f"""WITH v AS (
  UNPIVOT (SELECT shift, cdng, ceh_krs, brigade, master, kust, skvazhina, type FROM requests)
  ON shift, cdng, ceh_krs, brigade, master, kust, skvazhina, type INTO NAME field VALUE spelling),
c AS (SELECT field, spelling, count(*) AS n, regexp_replace(spelling, {TRIM_RE}, '', 'g') AS t FROM v GROUP BY ALL),
b AS (SELECT field, lower(t) AS k, t FROM c GROUP BY field, t
      QUALIFY row_number() OVER (PARTITION BY field, lower(t) ORDER BY sum(n) DESC, t) = 1)
SELECT c.field, spelling, n, b.t AS canonical FROM c JOIN b ON b.field = c.field AND b.k = lower(c.t)"""


def repeat_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that order an item again for the same well within a week, with the line they repeat."""
    return Q.repeat_orders(load_table(spark, tables_dir, "requests"))


def repair_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a requests snapshot in which every request has a head line and assignees' names and ids
    agree, so that no line drops out of the queues; returns every changed value."""
    r, u = load_table(spark, tables_dir, "requests"), load_table(spark, tables_dir, "users")
    target = sinks.output_dir(spark, "repair_requests", out_dir)
    repaired = Q.repair_requests(r, u)
    sinks.write_parquet(Q.repairs(repaired), f"{target}/repairs")
    mended = repaired.select(*[F.col(f"new_{c}").alias(c) if c in Q.REPAIRED_FIELDS else F.col(c) for c in r.columns])
    Snapshot(spark, r).write_next(mended, target, "repair_requests")
    return spark.read.parquet(f"{target}/repairs")
