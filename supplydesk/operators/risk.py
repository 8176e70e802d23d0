"""Risk of open lines to be late, learned from the outcomes of finished lines.

A line is late once more than 10 days pass from filing to fulfilment, so an open
line past that age is late already.  For younger ones a logistic regression
(Spark ML) estimates the risk from the line's age, its requested lead time, item
type, shops, shift and weekday, and from how often its executor's other lines were
late.  It learns from finished lines whose fulfilment time is known, each seen at
one random age at which it was still open, as open lines are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import FINISHED, is_in, not_in
from supplydesk.functions.text import executor_label, spelling_key
from supplydesk.operators.trends import DONE, executor_late_rates
from supplydesk.settings import OVERDUE_DAYS

CATEGORICAL = ("age", "type", "ceh_krs", "cdng", "shift", "weekday")
NUMERIC = ("lead_days", "lead_missing", "executor_rate")
# Size of the hashed feature vector.
FEATURES = 1 << 12
# Weight, in lines, of the overall late rate in each executor's rate.
PRIOR_LINES = 20.0
# Lead times beyond this many days, either way, count as this many.
MOST_LEAD_DAYS = 60


def open_lines(r: DataFrame) -> DataFrame:
    """Lines still in work: a status outside the finished and cancelled ones."""
    return r.where(not_in(F.col("status"), FINISHED + ("complete", "cancelled")))


def learned_lines(r: DataFrame) -> DataFrame:
    """Finished lines with both dates: ``late`` (0 or 1) and the ``seen_age`` at which they are learned from."""
    turnaround = F.datediff(F.to_date("actual_time"), F.col("date_submitted"))
    return (r.where(is_in(F.col("status"), DONE))
            .withColumns({"late": (turnaround > OVERDUE_DAYS).cast("double"),
                          "seen_age": F.pmod(F.xxhash64("id"), F.lit(OVERDUE_DAYS + 1)).cast("int")})
            .where(turnaround >= F.col("seen_age")))


def with_features(lines: DataFrame, rates: DataFrame, age: Column, own_late: Column | None = None) -> DataFrame:
    """Add the model's ``features``; ``own_late`` is the line's outcome, to be left out of its executor's rate."""
    lead = F.datediff("required_date", "date_submitted")
    overall = F.coalesce(rates.agg(F.try_divide(F.sum("late").cast("double"), F.sum("dated"))).scalar(), F.lit(0.0))
    own, one = (F.lit(0.0), 0) if own_late is None else (own_late, 1)
    late, dated = F.coalesce("_late", F.lit(0)) - own, F.coalesce("_dated", F.lit(0)) - one
    known = rates.select(F.col("label").alias("_label"), F.col("late").alias("_late"), F.col("dated").alias("_dated"))
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    columns = {
        "f_age": text(F.least(F.greatest(age, F.lit(0)), F.lit(OVERDUE_DAYS))),
        **{f"f_{c}": text(spelling_key(F.col(c))) for c in ("type", "ceh_krs", "cdng", "shift")},
        "f_weekday": text(F.dayofweek("date_submitted")),
        "f_lead_days": F.coalesce(F.greatest(F.least(lead, F.lit(MOST_LEAD_DAYS)), F.lit(-MOST_LEAD_DAYS)),
                                  F.lit(0)).cast("double"),
        "f_lead_missing": lead.isNull().cast("double"),
        "f_executor_rate": (late + overall * PRIOR_LINES) / (dated + PRIOR_LINES),
    }
    joined = lines.join(known, executor_label(F.col("executor")) == F.col("_label"), "left").withColumns(columns)
    hasher = FeatureHasher(inputCols=[f"f_{c}" for c in CATEGORICAL + NUMERIC], outputCol="features",
                           numFeatures=FEATURES)
    return hasher.transform(joined)


def train(r: DataFrame, rates: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on all finished lines with a known outcome; None if there are none."""
    rows = with_features(learned_lines(r), rates, F.col("seen_age"), F.col("late")).select("features", "late")
    if rows.isEmpty():
        return None
    return LogisticRegression(labelCol="late", maxIter=25, regParam=0.001, tol=1e-4).fit(rows)


def late_risk_scores(r: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``(id, executor_label, age_days, days_left, risk)`` of every open line, riskiest first.

    Lines filed more than 10 days ago have risk 1, the oldest first.  If no
    outcome is known to learn from, the risk of younger lines is NULL.
    """
    rates = executor_late_rates(r)
    model = train(r, rates)
    age = days.open_days(F.col("date_submitted"), as_of)
    lines = with_features(open_lines(r), rates, age)
    risk = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
    scored = (model.transform(lines) if model else lines).withColumn(
        "risk", F.when(age > OVERDUE_DAYS, F.lit(1.0)).otherwise(risk))
    return scored.orderBy(F.desc("risk"), F.desc(age), "id").select(
        "id", executor_label(F.col("executor")).alias("executor_label"),
        days.age_days(F.col("date_submitted"), as_of).alias("age_days"),
        days.days_left(F.col("required_date"), as_of).alias("days_left"), "risk")
