"""Approximate percentiles fall within 1% of the exact ranks, including a hot label."""

import datetime as dt
import math
import random

from supplydesk.operators.analytics import turnaround_percentiles
from supplydesk.sources.schemas import REQUESTS

AS_OF = dt.datetime(2025, 6, 30, 12)


def test_percentiles_within_rank_tolerance(spark):
    rnd = random.Random(11)
    rows, by_label = [], {}
    for i in range(1, 6001):
        # Made-up lines; executor 'hot' holds half of them, one label has a single line.
        ex = "hot" if i % 2 else rnd.choice(["a", "b", "", None, "0"])
        if i == 7:
            ex = "single"
        filed = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 100))
        done = filed + dt.timedelta(days=rnd.randint(-2, 60))
        status = rnd.choice(["completed", "complete", "completed", "new"])
        rows.append((i, i, None, filed, None, None, None, None, None, None, None, None, None, None,
                     None, None, ex, status, dt.datetime.combine(done, dt.time(8)), None, None,
                     False, False))
        if status in ("completed", "complete"):
            label = ex if ex not in (None, "", "0") else "—"
            by_label.setdefault(label, []).append((done - filed).days)
    got = {r["label"]: r for r in turnaround_percentiles(
        spark.createDataFrame(rows, REQUESTS), AS_OF).collect()}
    assert set(got) == set(by_label)
    for label, values in by_label.items():
        values.sort()
        n = len(values)
        assert got[label]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(p * n)
            allowed = set(values[max(0, exact - 1 - slack): min(n, exact + slack)])
            assert got[label][col] in allowed, (label, col)
