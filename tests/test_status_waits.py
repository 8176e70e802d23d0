"""How long lines stay in each status, worked out by hand and by sorting in memory."""

import datetime as dt
import math
from collections import defaultdict

from supplydesk.operators import trends as T
from tests.test_desk_rules import lines

HISTORY = "id long, change_no long, seq long, at timestamp_ntz, until_at timestamp_ntz, old_status string, new_status string"


def test_stays_of_a_few_lines(spark):
    at = lambda day, hour: dt.datetime(2025, 6, day, hour)
    r = lines(spark, {"id": 1, "ceh_krs": " Цех 1", "date_submitted": dt.date(2025, 6, 1)}, {"id": 2, "ceh_krs": "цех 1 "}, {"id": 3, "ceh_krs": ""})
    history = spark.createDataFrame([
        (1, 1, 1, at(1, 6), at(1, 8), "new", "pending"), (1, 2, 2, at(1, 8), at(1, 7), "pending", None), (1, 3, 3, at(1, 7), None, None, "shipped"),
        (2, 1, 4, at(2, 0), at(3, 0), "new", "pending"), (3, 1, 5, at(1, 0), at(1, 1), None, None)], HISTORY)
    rows = {tuple(x) for x in T.status_waits(r, history).collect()}
    assert rows == {("цех 1", "new", 1, 6.0, 6.0), ("цех 1", "pending", 2, 2.0, 24.0), ("—", None, 1, 1.0, 1.0)}
