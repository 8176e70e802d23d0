"""Backlog, late rates, forecasts, repeated orders and spellings over small tables made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from supplydesk.operators import quality as Q
from supplydesk.operators import trends as T
from supplydesk.sources.tables import load_table
from tests.golden import AS_OF, d, requests_df, ts


def line(i, filed, status="new", done=None, executor=None):
    return (i, i, "tech1", filed, None, status, executor, None, done, False)


def test_backlog_follows_each_line_from_filing_to_end(spark):
    r = requests_df(spark, [
        line(1, d(6, 10), "completed", ts(6, 12)), line(2, d(6, 10), None), line(3, d(6, 12), "shipped", ts(6, 1)),
        line(4, d(6, 11), "completed"), line(5, d(6, 11), "deleted"), line(6, None), line(7, d(7, 3))])
    rows = {x["day"].day: tuple(x)[1:] for x in T.backlog_by_day(r, AS_OF).collect()}
    assert sorted(rows) == list(range(10, 31))
    assert rows[10] == (2, 0, 2, 0) and rows[11] == (0, 0, 2, 0)
    assert rows[12] == (1, 2, 1, 0)  # line 3 ends on the day it is filed
    assert rows[20] == (0, 0, 1, 0) and rows[21] == (0, 0, 1, 1)
    assert T.backlog_by_day(requests_df(spark, [line(7, d(7, 3))]), AS_OF).count() == 0


def test_late_rates_count_only_lines_with_both_dates(spark):
    r = requests_df(spark, [
        line(1, d(6, 1), "completed", ts(6, 11), "a"), line(2, d(6, 1), "complete", ts(6, 12), "a"),
        line(3, d(6, 1), "completed", None, "a"), line(4, None, "completed", ts(6, 2), "0"),
        line(5, d(6, 1), "shipped", ts(6, 20), "a")])
    got = {x["label"]: tuple(x)[1:] for x in T.executor_late_rates(r).collect()}
    assert got == {"a": (3, 2, 1, 0.5), "—": (1, 0, 0, None)}


def test_forecast_is_no_worse_than_the_recent_mean(spark, mid_dir):
    r = load_table(spark, mid_dir, "requests")
    got = T.demand_forecast(r, AS_OF).where("actual is not null").cache()
    key = F.lower(F.trim("ceh_krs"))
    mean = (r.where(F.col("date_submitted").between(d(4, 7), d(6, 1))).groupBy(F.coalesce(key, F.lit("—")).alias("shop"))
            .agg((F.count("*") / 8).alias("mean")))
    ours, plain = got.join(mean, "shop", "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))),
        F.sum(F.abs(F.coalesce("mean", F.lit(0)) - F.col("actual")))).first()
    assert ours <= 1.25 * plain


def test_forecast_uses_only_earlier_lines(spark):
    weekly = [line(i, dt.date(2025, 6, 1) - dt.timedelta(weeks=i)) for i in range(12)]
    later = [line(100 + i, d(6, 10)) for i in range(50)]
    a, b = ({x["week_start"]: x["forecast"] for x in T.demand_forecast(requests_df(spark, rows), AS_OF).collect()}
            for rows in (weekly, weekly + later))
    assert len(a) == 8 and abs(a[d(6, 2)] - 1) < 1e-9
    assert abs(a[d(6, 23)] - b[d(6, 23)]) < 1e-9 and b[d(6, 30)] > a[d(6, 30)]


def test_repeats_are_found_however_worded(spark):
    r = requests_df(spark, [line(i, day) for i, day in enumerate(
        [d(6, 1), d(6, 5), d(6, 5), d(6, 20), None], 1)])
    texts = F.create_map(*[F.lit(x) for pair in {
        1: "Насос штанговый — 2 шт", 2: "штанговый  НАСОС", 3: "насос (штанговый) — 5 шт", 4: "насос штанговый",
        5: "насос штанговый"}.items() for x in pair])
    got = Q.repeat_orders(r.withColumn("description", texts[F.col("id").cast("int")])).collect()
    assert {tuple(x) for x in got} == {(2, 1, 4), (3, 2, 0)}


def test_unified_spellings_stay_as_they_are(spark, odd_dir):
    r = load_table(spark, odd_dir, "requests")
    once = Q.with_spellings(r, Q.spellings(r)).cache()
    assert once.count() == r.count()
    again = Q.spellings(once)
    assert again.where("spelling <> canonical").count() == 0
    assert again.count() < Q.spellings(r).count()
