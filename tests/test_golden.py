"""Hand-worked expectations over the twelve golden lines."""

import pytest
from pyspark.sql import functions as F

from supplydesk.operators import analytics as A
from supplydesk.operators import changes as C
from supplydesk.operators import lines as L
from supplydesk.operators import queues as Q
from supplydesk.operators import report as R
from supplydesk.operators import views as V
from supplydesk.sources.schemas import REQUEST_CHANGES
from tests.golden import AS_OF, JUNE, requests_df, ts, users_df


@pytest.fixture(scope="module")
def r(spark):
    return requests_df(spark).cache()


@pytest.fixture(scope="module")
def u(spark):
    return users_df(spark).cache()


def ids(df, order=None):
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [x["id"] for x in rows]


def test_day_counts(r):
    got = {x["id"]: x for x in L.with_day_counts(r, AS_OF).collect()}
    expect = {
        "age_days": [1, 1, 3, 10, 11, 29, 29, 25, 28, 27, 20, 4],
        "turnaround_days": [1, 1, 3, 10, 11, 10, 11, 25, 28, 27, 4, -5],
        "elapsed_days": [1, 1, 3, 10, 11, 10, 11, 25, 28, 27, 4, 4],
        "open_days": [1, 1, 3, 10, 11, 29, 29, 25, 28, 27, 20, -5],
        "days_left": [5, 5, 3, 4, -5, -20, -20, -22, -21, -21, -15, None],
    }
    for col, values in expect.items():
        assert [got[i][col] for i in range(1, 13)] == values, col


def test_list_views_and_counts(r):
    views = V.list_views(r, AS_OF)
    def view(v):
        return sorted(ids(views.where(F.col("view") == v)), reverse=True)
    assert view("default") == [12, 11, 10, 5, 4, 3, 2, 1]
    assert view("chief") == [12, 2, 1]
    assert view("waiting_technologist") == [11, 10, 5, 4, 3]
    assert view("overdue") == [10, 8, 7, 5]
    assert view("archive") == [9, 8, 7, 6]
    counts = {x["view"]: x["n"] for x in V.count_views(r, AS_OF).collect()}
    assert counts["default"] == 11 and counts["chief"] == 11
    assert counts["waiting_technologist"] == 4
    assert counts["overdue"] == 6 and counts["archive"] == 4
    listed = {x["view"]: x["n"] for x in V.count_list_views(r, AS_OF).collect()}
    assert listed["default"] == 8 and listed["overdue"] == 4


def test_age_flags(r):
    cum = {x["id"]: (x["over10"], x["over3"]) for x in L.with_age_flags(r, AS_OF).collect()}
    band = {x["id"]: (x["over10"], x["over3"])
            for x in L.with_age_flags(r, AS_OF, "banded").collect()}
    assert cum[3] == (False, True) and cum[4] == (True, True)
    assert band[3] == (False, False) and band[4] == (False, True)


def test_queues(r, u):
    assert ids(Q.intake_queue(r, u)) == [1]
    dq = Q.dispatcher_queue(r).collect()
    assert [(x["executor_id"], x["id"]) for x in dq] == [(3, 5)]
    assert ids(Q.pending_queue(r), ["queue_pos"]) == [5, 3]
    assert ids(Q.urgent_requests(r, AS_OF, "exec1"), ["days_left"]) == [11, 3]


def test_analytics_june(r):
    s = A.outcome_summary(r, *JUNE, AS_OF).first()
    assert (s.total, s.ontime, s.late, s.cancel) == (11, 1, 3, 2)
    late = A.drill_outcome(A.period_rows(r, *JUNE, AS_OF)).where(F.col("drill") == "late")
    assert sorted(ids(late)) == [5, 7, 8, 9, 10]
    o = A.open_outcome_summary(r, *JUNE, AS_OF).first()
    assert (o.total, o.ontime, o.late, o.cancel) == (7, 0, 2, 1)
    top = {x["label"]: (x["rank"], x["n"]) for x in A.top_executors(r, *JUNE, k=2).collect()}
    assert top == {"—": (1, 4), "exec1": (2, 4), "Другие": (3, 3)}


def test_dashboard_june(r):
    rows = A.dashboard_breakdown(r, AS_OF, *JUNE).collect()
    got = {(x["dimension"], x["label"]): x["n"] for x in rows}
    assert got[("outcome", "overdue")] == 5 and got[("outcome", "ontime")] == 1
    assert got[("outcome", "other")] == 5
    execs = {k[1]: v for k, v in got.items() if k[0] == "executor"}
    assert execs == {"exec1": 4, "—": 3, "exec2": 2, "": 1, "chief1": 1}
    assert got[("total", "total")] == 11 and got[("alert", "overdue")] == 0
    for dim in ("status", "shift", "type", "executor", "brigade", "outcome"):
        assert sum(v for k, v in got.items() if k[0] == dim) == 11


def test_report_june(r):
    lines = R.report_lines(r, *JUNE, AS_OF)
    s = R.report_summary(lines).first()
    assert (s.main, s.on_time, s.overdue, s.cancelled) == (9, 1, 3, 2)


def changes_df(spark, rows):
    full = [(seq, ts(7, 1, 9, 0, seq), actor, kind, target, status, ex, eid)
            for seq, actor, kind, target, status, ex, eid in rows]
    return spark.createDataFrame(full, REQUEST_CHANGES)


def state(spark, r, u, rows):
    out = C.replay(r, C.normalize_changes(changes_df(spark, rows)), u)
    return {x["id"]: x for x in out.collect()}


def test_cancel_line(spark, r, u):
    got = state(spark, r, u, [(1, "tech1", "cancel_line", 1, None, None, None)])
    assert set(got) == {1}
    assert got[1]["status"] == "отмененная" and got[1]["archived"] is True


def test_confirm_group(spark, r, u):
    got = state(spark, r, u, [(1, "tech1", "confirm_group", 2, None, None, None)])
    assert set(got) == {1, 2}
    for i in (1, 2):
        assert got[i]["status"] == "completed" and got[i]["archived"] is True
        assert got[i]["actual_time"] is None


def test_claim_twice(spark, r, u):
    got = state(spark, r, u, [(1, "chief1", "claim", 1, None, None, None),
                              (2, "exec1", "claim", 1, None, None, None)])
    assert (got[1]["status"], got[1]["executor"], got[1]["executor_id"]) == ("pending", "chief1", 3)


def test_cancel_group_skips_completed(spark, r, u):
    got = state(spark, r, u, [(1, "tech1", "confirm_line", 2, None, None, None),
                              (2, "tech1", "cancel_group", 1, None, None, None)])
    assert got[1]["status"] == "deleted" and got[2]["status"] == "completed"


def test_analytics_page_drill_reads_the_period_rows(spark, small_dir):
    from supplydesk.plans.analytics import analytics_page
    page = analytics_page(spark, small_dir)
    late = page.drill(drill="late").count()
    assert late == page.rows.where(F.col("turnaround_days") > 10).count()
    total = page.summary.first()["total"]
    assert total == page.rows.count() == sum(x["n"] for x in page.ranking.collect())


def test_single_viewer_filters(spark, r):
    from supplydesk.operators import inbox as I
    assert [x["id"] for x in Q.dispatcher_queue(r, 3).collect()] == [5]
    assert Q.dispatcher_queue(r, 99).count() == 0
    assert Q.shift_queue(r, "1 ").count() == 12
    rows = A.period_rows(r, *JUNE, AS_OF)
    assert sorted(ids(A.drill_outcome(rows, "exec2", "late"))) == [7, 8]
    bucket = A.drill_dimension(r, AS_OF, "executor", "—")
    assert sorted(ids(bucket)) == [1, 2, 9, 12]
    c = spark.createDataFrame([(1, 5, "a", "x", None), (2, 5, "b", "y", None), (3, 6, "a", "z", None)],
                              "id long, position_id long, username string, comment string, "
                              "created_at timestamp_ntz")
    t = I.comment_threads(c, spark.createDataFrame([(5,)], "p long")).collect()
    assert sorted((x["id"], x["thread_pos"]) for x in t) == [(1, 2), (2, 1)]
