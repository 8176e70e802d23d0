"""SQL building blocks for the reference statements beside the jobs (DuckDB dialect).

They restate, at the snapshot clock 2025-06-30 12:00:00, the day counts of
``supplydesk.functions.days`` so that each reference statement reads as one
self-contained query over the tables.
"""

# requests with the five day counts, at 2025-06-30 12:00:00.
REQUESTS_WITH_DAYS_CTE = """
requests_days AS (
  SELECT r.*,
    coalesce(CAST(floor(abs(epoch(TIMESTAMP '2025-06-30 12:00:00')
                            - epoch(CAST(r.date_submitted AS TIMESTAMP))) / 86400) AS INTEGER), 0)
      AS age_days,
    CAST(date_diff('day', r.date_submitted,
                   coalesce(CAST(r.actual_time AS DATE), DATE '2025-06-30')) AS INTEGER)
      AS turnaround_days,
    CASE WHEN r.date_submitted IS NULL THEN 0
         WHEN r.actual_time IS NOT NULL THEN
           CAST(floor(abs(epoch(r.actual_time) - epoch(CAST(r.date_submitted AS TIMESTAMP))) / 86400)
                AS INTEGER)
         ELSE coalesce(CAST(floor(abs(epoch(TIMESTAMP '2025-06-30 12:00:00')
                                      - epoch(CAST(r.date_submitted AS TIMESTAMP))) / 86400)
                            AS INTEGER), 0)
    END AS elapsed_days,
    CAST(date_diff('day', r.date_submitted, DATE '2025-06-30') AS INTEGER) AS open_days,
    CAST(date_diff('day', DATE '2025-06-30', r.required_date) AS INTEGER) AS days_left
  FROM requests r
)"""

# Lines of the default analytics period, 2025-06-23 .. 2025-06-30.
PERIOD_FILTER = "date_submitted BETWEEN DATE '2025-06-23' AND DATE '2025-06-30'"

# Executor label of the analytics page.
EXECUTOR_LABEL = ("CASE WHEN executor IS NULL OR executor IN ('', '0') THEN '—' "
                  "ELSE executor END")

# Arguments of regexp_replace that match the outer white space the forms trim.
TRIM_RE = r"'^[ \t\n\r\x00\x0b]+|[ \t\n\r\x00\x0b]+$'"
