"""Risk scores of open lines, judged by what happened to them later."""

import datetime as dt
import random

from pyspark.sql import functions as F

from supplydesk.operators import risk, trends
from supplydesk.sources.schemas import REQUESTS
from supplydesk.sources.tables import load_table

NOW = dt.datetime(2025, 5, 1, 12)


def planted(n=6000, seed=5):
    """Made-up lines and their fulfilment: a slow executor and removals are late far more often."""
    rnd = random.Random(seed)
    rows, done = [], {}
    for i in range(1, n + 1):
        ex, kind = rnd.choice(["slow", "fast", "mid"]), rnd.choice(["вывоз", "завоз"])
        filed = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 120))
        late = rnd.random() < {"slow": 0.6, "fast": 0.1, "mid": 0.3}[ex] + (0.35 if kind == "вывоз" else -0.1)
        done[i] = filed + dt.timedelta(days=rnd.randint(11, 25) if late else rnd.randint(0, 10))
        finished = done[i] < NOW.date()
        rows.append((i, i, "t", filed, "1", "c", "k", "b", "m", "p", "w", kind, "x", None,
                     filed + dt.timedelta(days=5), "10:00:00", ex, "completed" if finished else "in_progress",
                     dt.datetime.combine(done[i], dt.time(9)) if finished else None, None, None, False, False))
    return rows, done


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


def test_scores_foretell_later_outcomes_better_than_the_executors_rate(spark):
    rows, done = planted()
    filed = {x[0]: x[3] for x in rows}
    r = spark.createDataFrame(rows, REQUESTS)
    rates = {x["label"]: x["late_rate"] for x in trends.executor_late_rates(r).collect()}
    out = risk.late_risk_scores(r, NOW).collect()
    assert {x["id"] for x in out} == {x[0] for x in rows if x[17] == "in_progress"}
    young = [x for x in out if (NOW.date() - filed[x["id"]]).days <= 10]
    late = lambda x: (done[x["id"]] - filed[x["id"]]).days > 10
    assert len(young) > 100
    assert auc([(x["risk"], late(x)) for x in young]) > auc([(rates[x["executor_label"]], late(x)) for x in young]) + 0.03


def test_lines_past_ten_days_come_first(spark, small_dir):
    r = load_table(spark, small_dir, "requests")
    now = dt.datetime(2025, 6, 30, 12)
    out = [x["id"] for x in risk.late_risk_scores(r, now).collect()]
    past = {x["id"] for x in r.where(F.col("date_submitted") < dt.date(2025, 6, 20)).select("id").collect()}
    marks = [i in past for i in out]
    assert any(marks) and not all(marks) and marks == sorted(marks, reverse=True)


def test_without_known_outcomes_only_late_lines_have_a_risk(spark):
    rows, _ = planted(50)
    r = spark.createDataFrame(rows, REQUESTS).where("status = 'in_progress'")
    got = {x["age_days"] > 10: x["risk"] for x in risk.late_risk_scores(r, NOW).collect()}
    assert got == {True: 1.0, False: None}
