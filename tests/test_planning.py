"""Supply plan, chase list and suggested assignees on lines made up here, and against plain versions."""

import datetime as dt
from collections import Counter

from supplydesk.operators import planning as P
from supplydesk.plans import planning
from supplydesk.sources.tables import load_table
from tests.test_desk_rules import AS_OF, day, lines, users

ACTS = "seq long, at timestamp_ntz, actor string, kind string, target_id long, status string, executor string, executor_id long"


def test_amounts_are_read_from_descriptions(spark):
    due = day(7, 3)  # a Thursday
    texts = ["Труба — 5 Шт.", " труба — 7 шт\nсрочно", "труба — 1234567890 шт", "труба - 5 шт", None, "а — б — 2 м — 3 м", "труба — 5"]
    r = lines(spark, *({"id": i, "type": " Завоз", "description": t, "required_date": due} for i, t in enumerate(texts)),
              {"id": 10, "type": "вывоз"}, {"id": 11, "type": "завоз", "status": "complete"}, {"id": 12, "type": "завоз"},
              {"id": 13, "type": "завоз", "actual_time": AS_OF})
    monday = day(6, 30)
    assert {tuple(x) for x in P.supply_plan(r).collect()} == {
        (monday, "труба", "шт", 2, 12), (monday, "труба — 1234567890 шт", None, 1, None), (monday, "труба - 5 шт", None, 1, None),
        (monday, "", None, 1, None), (monday, "а — б", "м", 1, 2), (monday, "труба — 5", None, 1, None), (None, "", None, 1, None)}


def test_any_sign_of_life_keeps_a_line_off_the_chase_list(spark):
    old = day(6, 1)
    r = lines(spark, *({"id": i, "group_id": g, "status": s, "date_submitted": d} for i, g, s, d in [
        (1, 1, "new", old), (2, 2, "new", old), (3, 3, "new", day(6, 20)), (4, 4, "new", day(6, 19)), (5, 5, "new", None),
        (6, 6, None, old), (7, 7, "new", old), (8, 7, "deleted", old), (9, 9, "new", day(7, 9)), (10, 10, "new", old)]))
    at = lambda d: dt.datetime(2025, 6, d, 9)
    acts = spark.createDataFrame([
        (1, at(25), "a", "executor_status", 2, None, None, None),  # alters nothing, but somebody was there
        (2, at(5), "a", "cancel_group", 7, None, None, None), (3, at(12), "a", "dispatcher_status", 10, "shipped", None, None)], ACTS)
    posts = spark.createDataFrame([(1, at(10)), (1, dt.datetime(2025, 7, 1)), (5, None)], "id long, at timestamp_ntz")
    got = {tuple(x) for x in P.stalled_requests(r, acts, users(spark, (1, "a", "chief")), posts, AS_OF).collect()}
    assert got == {(1, "new", None, at(10), 20), (4, "new", None, dt.datetime(2025, 6, 19), 11), (10, "shipped", None, at(12), 18)}


def test_a_shop_gets_those_who_served_it(spark):
    staff = users(spark, *((i, n, "executor") for i, n in enumerate("abcde")), (9, "A ", "executor"), (10, " ", "executor"), (11, "z", "chief"))
    past = [("1", "a", 900), ("1", "b", 30), ("2", "c", 500), ("2", "D ", 400)]
    rows = [{"cdng": shop, "executor": who, "date_submitted": day(5, 1), "status": "completed"} for shop, who, n in past for _ in range(n)]
    rows += [{"cdng": " 2", "status": "new"}, {"cdng": "3", "status": "new", "executor": "0", "executor_id": 0},
             {"cdng": "1", "status": "new", "executor_id": 4}, {"cdng": "1", "executor": "E", "date_submitted": day(6, 30)},
             {"cdng": "1", "executor": "z", "date_submitted": day(6, 30)}]
    r = lines(spark, *({"id": i, **row} for i, row in enumerate(rows)))
    got = {}
    for x in P.suggest_executors(r, staff, AS_OF).orderBy("rank").collect():
        got.setdefault((x.line_set, x.id - len(rows)), []).append(x.executor.lower().strip())
    assert got == {("waiting", -5): ["c", "d", "a"], ("waiting", -4): ["a", "c", "d"], ("test", -2): ["a", "c", "d"]}


def test_suggestions_are_about_as_good_as_the_busiest_executors(spark, small_dir):
    people = {x.username.rstrip().lower() for x in load_table(spark, small_dir, "users").collect()
              if x.role == "executor" and (x.username or "").strip()}
    r = load_table(spark, small_dir, "requests").where("executor is not null and date_submitted is not null").collect()
    given = {x.id: (x.executor.rstrip().lower(), x.date_submitted) for x in r if x.executor.rstrip().lower() in people}
    busy = Counter(who for who, filed in given.values() if filed < day(6, 1))
    top = sorted(busy, key=lambda who: (-busy[who], who))[:3]
    tested = {i: who for i, (who, filed) in given.items() if day(6, 1) <= filed <= day(6, 30)}
    got = [x for x in planning.suggest_executors(spark, small_dir).collect() if x.line_set == "test"]
    assert Counter(x.id for x in got) == dict.fromkeys(tested, 3)
    hits = sum(x.executor.rstrip().lower() == tested[x.id] for x in got)
    assert hits >= 0.8 * sum(who in top for who in tested.values()) - 3
