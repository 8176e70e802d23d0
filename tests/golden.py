"""Twelve hand-made request lines covering the 3- and 10-day boundaries, NULL against '',
a future date and the list/count disagreement, with five users.  Made up for the tests."""

import datetime as dt

from supplydesk.sources.schemas import REQUESTS, USERS

AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0)
JUNE = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def d(m, day):
    return dt.date(2025, m, day)


def ts(m, day, h=0, mi=0, s=0):
    return dt.datetime(2025, m, day, h, mi, s)


# id, group_id, created_by, date_submitted, required_date, status, executor, executor_id,
# actual_time, archived
LINES = [
    (1, 1, "tech1", d(6, 29), d(7, 5), "new", None, None, None, False),
    (2, 1, None, d(6, 29), d(7, 5), "new", None, None, None, False),
    (3, 3, "tech1", d(6, 27), d(7, 3), "pending", "exec1", None, None, False),
    (4, 4, "tech1", d(6, 20), d(7, 4), "in_progress", "exec1", None, None, False),
    (5, 5, "tech2", d(6, 19), d(6, 25), "pending", "chief1", 3, None, False),
    (6, 6, "tech1", d(6, 1), d(6, 10), "completed", "exec1", None, ts(6, 11, 23, 59, 59), True),
    (7, 7, "tech2", d(6, 1), d(6, 10), "completed", "exec2", None, ts(6, 12), True),
    (8, 8, "tech1", d(6, 5), d(6, 8), "completed", "exec2", None, None, True),
    (9, 9, "tech1", d(6, 2), d(6, 9), "отмененная", None, None, None, True),
    (10, 10, "tech2", d(6, 3), d(6, 9), "deleted", "", None, None, False),
    (11, 11, "tech1", d(6, 10), d(6, 15), "shipped", "exec1", None, ts(6, 14, 9), False),
    (12, 12, "chief1", d(7, 5), None, "new", None, None, None, False),
]

USERS_ROWS = [
    (1, "tech1", "technologist", "", "", "", "", None),
    (2, "tech2", "technologist", "", "", "", "", None),
    (3, "chief1", "chief", "", "", "", "", None),
    (4, "exec1", "executor", "", "", "", "", "Цех"),
    (5, "exec2", "executor", "", "", "", "", "Цех"),
]


def requests_df(spark, lines=LINES):
    rows = []
    for (i, g, by, ds, rd, st, ex, eid, at, arch) in lines:
        rows.append((i, g, by, ds, "1", "ЦДНГ-1", "Цех КРС-1", "бр. 1", "Мастер", "К-1", "1",
                     "завоз", f"позиция {i}", None, rd, "10:00:00", ex, st, at, None, eid, arch,
                     False))
    return spark.createDataFrame(rows, REQUESTS)


def users_df(spark):
    return spark.createDataFrame(USERS_ROWS, USERS)
