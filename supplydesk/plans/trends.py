"""Jobs on figures over time: backlog, late rates and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplydesk import settings
from supplydesk.operators import trends as T
from supplydesk.plans.changes import status_history
from supplydesk.plans.sql_common import EXECUTOR_LABEL, REQUESTS_WITH_DAYS_CTE
from supplydesk.sources.tables import load_table


def executor_late_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished lines per executor and the share of them finished late."""
    return T.executor_late_rates(load_table(spark, tables_dir, "requests"))


EXECUTOR_LATE_RATES_SQL = f"""WITH {REQUESTS_WITH_DAYS_CTE},
f AS (SELECT {EXECUTOR_LABEL} AS label, turnaround_days, date_submitted IS NOT NULL AND actual_time IS NOT NULL AS dated
      FROM requests_days WHERE status IN ('completed', 'complete')),
c AS (SELECT label, count(*) AS finished, count(*) FILTER (WHERE dated) AS dated,
             count(*) FILTER (WHERE dated AND turnaround_days > 10) AS late FROM f GROUP BY label)
SELECT *, CASE WHEN dated > 0 THEN late / dated END AS late_rate FROM c"""


def backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed, fulfilled and still waiting on each day up to the clock's."""
    return T.backlog_by_day(load_table(spark, tables_dir, "requests"), settings.as_of(spark))


BACKLOG_BY_DAY_SQL = """WITH l AS (
  SELECT date_submitted AS s, greatest(CAST(actual_time AS DATE), date_submitted) AS e, actual_time IS NOT NULL AS ended
  FROM requests WHERE date_submitted IS NOT NULL AND coalesce(status, '') NOT IN ('deleted', 'cancelled', 'отмененная')
    AND (actual_time IS NOT NULL OR coalesce(status, '') NOT IN ('completed', 'complete'))),
g AS (SELECT s, CASE WHEN ended THEN e END AS e, count(*) AS n FROM l GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(min(s), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM g)
SELECT day, coalesce(sum(n) FILTER (WHERE s = day), 0) AS filed, coalesce(sum(n) FILTER (WHERE e = day), 0) AS fulfilled,
  coalesce(sum(n) FILTER (WHERE e IS NULL OR e > day), 0) AS waiting,
  coalesce(sum(n) FILTER (WHERE (e IS NULL OR e > day) AND day - s > 10), 0) AS waiting_over10
FROM d JOIN g ON s <= day GROUP BY day"""


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected lines per shop for the coming four weeks, and for the last four with their actual count."""
    return T.demand_forecast(load_table(spark, tables_dir, "requests"), settings.as_of(spark))


def status_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where requests get stuck: stays in each status per shop, with their median and 90th percentile."""
    return T.status_waits(load_table(spark, tables_dir, "requests"), status_history(spark, tables_dir))
