"""Intake jobs: dense new ids, idempotent filing, and the roll-forward composition."""

import os
import tempfile

from pyspark.sql import functions as F

from supplydesk.plans import intake
from supplydesk.sources.tables import load_table


def test_file_requests_files_each_form_once(spark, small_dir):
    state = tempfile.mkdtemp(prefix="filing-")
    first = sorted(map(tuple, intake.file_requests(spark, small_dir, state_dir=state).collect()))
    again = sorted(map(tuple, intake.file_requests(spark, small_dir, state_dir=state).collect()))
    assert first == again
    r = load_table(spark, small_dir, "requests")
    top = r.agg(F.max("id")).first()[0]
    ids = sorted(x[0] for x in first)
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert all(x[0] == x[1] for x in first)
    [snapshot] = os.listdir(state)
    written = os.listdir(os.path.join(state, snapshot, "snapshots"))
    assert len(written) == 1


def test_nightly_rollforward_composition(spark, small_dir):
    out = intake.nightly_rollforward(spark, small_dir, out_dir=tempfile.mkdtemp(prefix="night-"))
    r = load_table(spark, small_dir, "requests")
    filed = intake.normalize_submissions(spark, small_dir).count()
    n = out.count()
    assert out.select("id").distinct().count() == n
    added = out.where(F.col("id") > r.agg(F.max("id")).first()[0] + filed).count()
    assert n == r.count() + filed + added
    assert len(out.columns) == 23
    # The input snapshot is untouched.
    assert load_table(spark, small_dir, "requests").count() == r.count()
