"""The desk's smaller rules, with results worked out by hand on made-up lines, users, edits and forms."""

import datetime as dt

from supplydesk.operators import analytics as A
from supplydesk.operators import inbox, intake, quality, queues, report, views
from supplydesk.sources.schemas import ADDED_LINES, COMMENTS, FIELD_PATCHES, HEADER_EDITS, NOTIFICATIONS, REQUESTS, SUBMISSIONS, USERS

AS_OF = dt.datetime(2025, 6, 30, 12)


def day(month, number):
    return dt.date(2025, month, number)


def table(spark, schema, rows):
    """Rows given by their interesting columns only; the others are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def lines(spark, *rows):
    return table(spark, REQUESTS, [{"archived": False, "deletion_request": False, **row} for row in rows])


def users(spark, *rows):
    return table(spark, USERS, [dict(zip(("id", "username", "role"), row)) for row in rows])


def ids(df):
    return sorted(row.id for row in df.collect())


def test_field_filters_are_all_required(spark):
    r = lines(spark,
              {"id": 1, "date_submitted": day(5, 1), "brigade": "Бр. 12", "type": "завоз", "status": "completed"},
              {"id": 2, "date_submitted": day(5, 31), "brigade": "бр. 1", "type": "Завоз срочно", "status": "completed"},
              {"id": 3, "date_submitted": day(6, 1), "brigade": "бр. 1", "type": "завоз", "status": "completed"},
              {"id": 4, "date_submitted": day(5, 9), "type": "завоз", "status": "completed"},
              {"id": 5, "date_submitted": day(5, 9), "brigade": "бр. 1", "type": "завоз", "status": "complete"},
              {"id": 6, "brigade": "бр. 1", "type": "завоз", "status": "completed"})
    wanted = {"date_from": day(5, 1), "date_to": day(5, 31), "brigade": "бр. 1", "type": "ЗАВОЗ", "status": "completed"}
    assert ids(views.filter_fields(r, wanted)) == [1, 2]
    assert ids(views.filter_fields(r, {"brigade": "", "status": None})) == [1, 2, 3, 4, 5, 6]
    assert ids(views.filter_fields(r, {"brigade": "0"})) == []


def test_search_and_column_filters(spark):
    r = lines(spark, {"id": 120, "brigade": "х"}, {"id": 2, "brigade": "БР. 12"}, {"id": 3, "executor": "a%b"}, {"id": 4},
              {"id": 5, "description": "бр. 12", "date_submitted": day(6, 5), "executor": "kirov"})
    assert ids(views.search_rows(r, " бр. 12\t")) == [2]
    assert ids(views.search_rows(r, "12")) == [2, 120]
    assert ids(views.search_rows(r, "%")) == [3]
    assert ids(views.search_rows(r, " \n")) == [2, 3, 4, 5, 120]
    shown = views.localize(r, "list")
    assert ids(views.filter_columns(shown, {"date_submitted_text": ".06.2025", "executor": "KIR"})) == [5]
    assert ids(views.filter_columns(shown, {"executor": "x"})) == []


def test_display_forms_of_dates_and_statuses(spark):
    r = lines(spark, {"id": 1, "date_submitted": day(6, 5), "status": "new"}, {"id": 2, "status": "complete"},
              {"id": 3, "status": "cancelled"}, {"id": 4, "status": "ready_for_dispatch"}, {"id": 5})
    shown = {x.id: x for x in views.localize(r, "list").collect()}
    assert (shown[1].date_submitted_text, shown[1].required_date_text) == ("05.06.2025", None)
    assert [shown[i].status_label for i in range(1, 6)] == ["Новая", "complete", "cancelled", "Готово к отправке", None]
    report_form = {x.id: x.status_label for x in views.localize(r, "report").collect()}
    assert [report_form[i] for i in range(1, 6)] == ["Новая", "Завершена", "Отменена", "Готово к отгрузке", None]


def test_deletion_lists(spark):
    r = lines(spark, {"id": 1, "deletion_request": True, "status": "new"}, {"id": 2, "deletion_request": True, "status": "deleted"},
              {"id": 3, "deletion_request": True}, {"id": 4, "deletion_request": None, "status": "new"}, {"id": 5, "status": "deleted"})
    assert ids(views.deletion_view(r, "requested")) == [1]
    assert ids(views.deletion_view(r, "deleted")) == [2, 5]


def test_pending_lines_of_technologists(spark):
    u = users(spark, (1, "Tech", "technologist"), (2, "tech ", "technologist"), (3, "chief", "chief"))
    r = lines(spark, {"id": 1, "group_id": 1, "status": "pending", "created_by": "TECH", "required_date": day(7, 1), "archived": True},
              {"id": 2, "group_id": 2, "status": "pending", "created_by": "tech"}, {"id": 3, "group_id": 2, "status": "pending", "created_by": "tech"},
              {"id": 4, "group_id": 4, "status": "pending", "created_by": "chief"}, {"id": 5, "group_id": 5, "status": "new", "created_by": "tech"})
    rows = sorted((x.queue_pos, x.id, x.author_id) for x in queues.technologist_pending(r, u).collect())
    assert rows == [(1, 2, 1), (2, 2, 2), (3, 1, 1), (4, 1, 2)]


def test_aged_lines_are_paged_newest_first(spark):
    r = lines(spark, *({"id": i, "date_submitted": day(6, 19 - i // 3)} for i in range(9)), {"id": 50, "date_submitted": day(6, 20)}, {"id": 51})
    page = sorted((x.pos, x.id) for x in queues.aged_requests(r, AS_OF, 2, 3).collect())
    assert page == [(3, 0), (4, 5), (5, 4)]


def test_executor_counts_join_blank_names(spark):
    r = lines(spark, *({"id": i, "date_submitted": day(6, 30), "executor": name, "status": status} for i, (name, status) in enumerate(
        [(None, "new"), ("", "new"), ("0", "completed"), ("Ann", "new"), ("ann", None), ("ann", "отмененная")])), {"id": 9, "executor": "ann"})
    period = (day(6, 23), day(6, 30))
    assert {x.label: x.n for x in A.executor_counts(r, *period).collect()} == {"—": 3, "Ann": 1, "ann": 2}
    assert {x.label: x.n for x in A.executor_counts(r, *period, open_only=True).collect()} == {"—": 2, "Ann": 1, "ann": 1}


def test_inboxes_and_bells(spark):
    at = dt.datetime(2025, 6, 1)
    n = table(spark, NOTIFICATIONS, [{"id": i, "username": name, "is_read": read, "created_at": at + dt.timedelta(hours=h)} for i, name, read, h in
                                     [(1, "ann", False, 0), (2, "ann", None, 5), (3, "ann", True, 5), (4, "Ann", True, 1)]])
    assert {x.username: x.unread for x in inbox.unread_counts(n).collect()} == {"ann": 1, "Ann": 0}
    assert sorted((x.username, x.inbox_pos, x.id) for x in inbox.inboxes(n).collect()) == [("Ann", 1, 4), ("ann", 1, 3), ("ann", 2, 2), ("ann", 3, 1)]


def test_new_comments_are_trimmed_and_numbered(spark):
    at = dt.datetime(2025, 6, 1)
    make = lambda rows: table(spark, COMMENTS, [dict(zip(("id", "comment", "created_at"), x)) for x in rows])
    new = make([(3, " later\n", at + dt.timedelta(1)), (9, "same time", at), (8, "first", at), (7, " \t", at), (6, None, at)])
    rows = sorted((x.id, x.source_id, x.comment) for x in inbox.append_comments(make([(40, "old", at)]), new).collect())
    assert rows == [(41, 8, "first"), (42, 9, "same time"), (43, 3, "later")]


def test_forms_are_typed_and_blank_positions_dropped(spark):
    position = lambda *values: dict(zip(("type", "description", "required_date", "required_time"), values))
    form = {"seq": 1, "created_by": " ann ", "date_submitted": " 5.6.2025\t", "shift": " 1 ", "positions": [
        position(" ", "\n", "2025-06-09", "8:05"), position("завоз", None, "2025-02-30", "25:99"), position("", " Труба ", " 2025-06-09 ", "8:05")]}
    forms = table(spark, SUBMISSIONS, [form, form, {"seq": 2, "date_submitted": "31.02.2025", "positions": [position("вывоз", "", "", "")]},
                                       {"seq": 3, "date_submitted": "01.06.2025", "positions": []}])
    rows = sorted((x.seq, x.position, x.created_by, x.date_submitted, x.shift, x.type, x.description, x.required_date, x.required_time)
                  for x in intake.normalize_submissions(forms).collect())
    assert rows == [(1, 2, " ann ", day(6, 5), "1", "завоз", None, None, None), (1, 3, " ann ", day(6, 5), "1", "", "Труба", day(6, 9), "08:05:00"),
                    (2, 1, None, None, None, "вывоз", "", None, None)]


def test_added_lines_take_the_header_of_the_lowest_line(spark):
    r = lines(spark, {"id": 4, "group_id": 3, "kust": "К-4", "created_by": "ann"}, {"id": 3, "group_id": 3, "kust": "К-3", "created_by": "ann"}, {"id": 20})
    added = table(spark, ADDED_LINES, [{"seq": 8, "group_id": 3, "type": " "}, {"seq": 7, "group_id": 3, "description": "x"}, {"seq": 9, "group_id": 20}])
    new, skipped = intake.append_group_lines(r, added)
    assert sorted((x.id, x.seq, x.group_id, x.kust, x.type, x.description, x.created_by, x.status) for x in new.collect()) == [
        (21, 7, 3, "К-3", None, "x", None, "new"), (22, 8, 3, "К-3", " ", None, None, "new")]
    assert [(x.seq, x.reason) for x in skipped.collect()] == [(9, "unknown_group")]


def test_the_latest_header_edit_wins(spark):
    r = lines(spark, {"id": 3, "group_id": 3, "type": "a", "kust": "old"}, {"id": 4, "group_id": 3, "type": "b"}, {"id": 5, "group_id": 5, "kust": "kept"})
    edits = table(spark, HEADER_EDITS, [{"seq": 1, "group_id": 3, "kust": "first"}, {"seq": 2, "group_id": 3, "kust": " К ", "date_submitted": "2025-06-31",
                                         "required_date": "2025-06-30", "required_time": "07:30", "type": "новый"}, {"seq": 3, "group_id": 99}])
    snapshot, edited, skipped = intake.update_headers(r, edits)
    assert sorted((x.id, x.kust, x.date_submitted, x.required_date, x.required_time, x.type) for x in edited.collect()) == [
        (3, " К ", None, day(6, 30), "07:30:00", "новый"), (4, " К ", None, day(6, 30), "07:30:00", "b")]
    assert {x.id: x.kust for x in snapshot.collect()}[5] == "kept" and [x.group_id for x in skipped.collect()] == [99]


def test_patches_are_screened_and_the_last_valid_one_wins(spark):
    r = lines(spark, {"id": 1, "note": "old", "required_date": day(1, 1)}, {"id": 2})
    patch = lambda *values: dict(zip(("seq", "id", "field", "value"), values))
    patches = table(spark, FIELD_PATCHES, [patch(1, 1, " note ", " a "), patch(2, 1, "note", ""), patch(2, 1, "note", ""), patch(3, 1, "note", None),
                                           patch(4, 1, "required_date", "9.6.2025"), patch(5, 1, "required_date", "31.6.2025"), patch(6, 1, "status", "new"),
                                           patch(7, 9, "note", "x"), patch(8, 2, "required_time", "7:05:09")])
    screened = intake.screen_patches(r, patches)
    assert {x.seq: x.reason for x in screened.collect() if x.reason} == {3: "null_value", 5: "invalid_value", 6: "field_not_editable", 7: "unknown_line"}
    winners = intake.latest_patches(screened)
    assert sorted(map(tuple, winners.collect())) == [(1, "note", "", 2), (1, "required_date", "2025-06-09", 4), (2, "required_time", "07:05:09", 8)]
    patched = {x.id: x for x in intake.patch_fields(r, winners).collect()}
    assert (patched[1].note, patched[1].required_date, patched[2].required_time) == ("", day(6, 9), "07:05:09")


def test_audit_names_every_problem(spark):
    u = users(spark, (1, "Ann", "executor"), (2, "ann ", "chief"), (3, "bob", "executor"), (4, None, "executor"))
    r = lines(spark, {"id": 1, "group_id": 1, "executor": "ANN", "executor_id": 3}, {"id": 2}, {"id": 3, "group_id": 1, "executor": "eve", "archived": True, "status": "new"},
              {"id": 4, "group_id": 99, "executor": "0", "date_submitted": day(6, 2), "actual_time": dt.datetime(2025, 6, 1, 23)},
              {"id": 5, "group_id": 1, "executor": "", "executor_id": 4})
    comments = table(spark, COMMENTS, [{"id": 1, "position_id": 1}, {"id": 2, "position_id": 77}, {"id": 3}])
    assert sorted((x.problem, x.id) for x in quality.audit_records(r, u, comments).collect()) == [
        ("executor_conflict", 1), ("fulfilled_early", 4), ("hidden_new", 3), ("no_head", 2), ("no_head", 4), ("orphan_comment", 2),
        ("orphan_comment", 3), ("shared_username", 1), ("shared_username", 2), ("unknown_executor", 3)]


def test_every_viewer_has_a_list_of_their_own(spark):
    u = users(spark, (1, "ann", "executor"), (2, "ann", "executor"), (3, " ", "executor"), (4, "bob", "executor"))
    r = lines(spark, {"id": 1, "executor": "ANN ", "status": "pending", "date_submitted": day(6, 20)}, {"id": 2, "executor": "ann", "status": "deleted"},
              {"id": 3, "executor": "ann", "status": "completed"}, {"id": 4, "status": "new"}, {"id": 5, "executor": "ann", "status": "shipped"})
    rows = [tuple(x) for x in views.viewer_lists(r, u, AS_OF, page_size=2).collect()]
    own = sorted((x[2], x[3], x[4], x[8], x[9]) for x in rows if x[:2] == ("executor", "ann"))
    assert own == [(1, 1, 5, 3, 2), (1, 2, 2, 3, 2), (2, 3, 1, 3, 2)]
    assert [(x[4], x[8]) for x in rows if x[0] == "chief"] == [(4, 4)] and not [x for x in rows if x[1] == "bob"]


def test_report_of_chosen_executors_and_statuses(spark):
    r = lines(spark, {"id": 1, "executor": "Ann ", "status": "shipped", "date_submitted": day(6, 1)}, {"id": 2, "executor": "ann", "status": "deleted", "date_submitted": day(6, 25)},
              {"id": 3, "executor": "ann", "status": "new", "date_submitted": day(6, 1)}, {"id": 4, "executor": "eve", "status": "shipped", "date_submitted": day(6, 1)},
              {"id": 5, "executor": "ann", "status": "shipped", "date_submitted": day(7, 1)})
    names = spark.createDataFrame([("ann",), ("ANN",), ("",), (None,)], "username string")
    chosen = report.report_lines(report.of_executors(r, names), day(6, 1), day(6, 30), AS_OF, statuses=["shipped", "deleted", ""])
    assert sorted((x.id, x.section, x.status_label) for x in report.report_rows(chosen).collect()) == [(1, "main", "Отгружено"), (2, "cancelled", "Отменена")]
    assert tuple(report.report_summary(chosen).first()) == (1, 1, 1, 0)
