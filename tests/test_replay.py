"""The set-based replay equals a one-at-a-time fold over random action batches."""

import collections
import datetime as dt
import random

import pytest

from supplydesk.operators import changes as C
from supplydesk.sources.schemas import REQUEST_CHANGES, REQUESTS, USERS

STATUSES = ["new", "pending", "in_progress", "completed", "deleted", "отмененная", None,
            "shipped", "complete"]
KINDS = list(C.KINDS)


def brute_force(lines, users, changes):
    """Apply actions one by one, in seq order, to a dict of lines."""
    names = collections.defaultdict(list)
    uid = {}
    for (i, name, role) in users:
        names[i].append(name)
        if name is not None:
            uid[name] = min(uid.get(name, i), i)
    state = {x["id"]: dict(x) for x in lines}
    groups = collections.defaultdict(list)
    for x in lines:
        if x["group_id"] is not None:
            groups[x["group_id"]].append(x["id"])
    touched = set()
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        k, t = c["kind"], c["target_id"]
        status = c["status"]
        if status is not None:
            status = status.strip(" \t\n\r\x00\x0b")
            if k == "executor_status":
                phrases = {"в работе": "in_progress", "нет в наличии": "not_available",
                           "готово к отгрузке": "ready_for_dispatch", "отгружено": "shipped",
                           "исполнено": "awaiting_confirmation"}
                status = phrases.get(status, status)
        if k in ("dispatcher_status", "executor_status") and status is None:
            continue
        if k == "confirm_group":
            if t not in state:
                continue
            g = state[t]["group_id"]
            targets = groups[g] if g is not None else [t]
        elif k == "cancel_group":
            targets = set(groups.get(t, [])) | ({t} if t in state else set())
        elif k == "delete_group":
            targets = groups.get(t, [])
        else:
            targets = [t] if t in state else []
        for line in targets:
            touched.add(line)
            s = state[line]
            if k == "assign_name":
                s.update(status="pending", executor=c["executor"])
            elif k == "assign_id":
                e = c["executor_id"]
                name = min(n for n in names[e] if n is not None) if e and any(
                    n is not None for n in names.get(e, [])) else ""
                s.update(status="pending", executor_id=e, executor=name)
            elif k == "claim":
                if s["status"] == "new" and s["executor_id"] is None:
                    s.update(status="pending", executor=c["actor"], executor_id=uid.get(c["actor"]))
            elif k == "dispatcher_status":
                st = "in_work" if status == "" else status
                s["status"] = st
                if st in ("ready_for_dispatch", "shipped", "completed"):
                    s.update(actual_time=c["at"], archived=True)
            elif k == "executor_status":
                s["status"] = status
                if status in ("shipped", "completed", "ready_to_ship"):
                    s["actual_time"] = c["at"]
            elif k in ("confirm_group", "confirm_line"):
                s.update(status="completed", archived=True)
            elif k == "cancel_line":
                s.update(status="отмененная", archived=True)
            elif k == "cancel_group":
                if s["status"] is not None and s["status"] not in ("deleted", "completed"):
                    s.update(status="deleted", archived=True)
            elif k == "request_deletion":
                s.update(status="deletion_requested", deletion_request=True)
            elif k in ("delete_line", "delete_group"):
                s["status"] = "deleted"
    return {i: tuple(state[i][c] for c in C.STATE_COLUMNS) for i in touched}


def random_case(seed):
    rnd = random.Random(seed)
    users = [(1, "tech", "technologist"), (2, "boss", "chief"), (3, "ex", "executor"),
             (4, None, "executor"), (5, "ex", "executor")]
    lines = []
    for i in range(1, 31):
        g = rnd.choice([i, i, max(1, i - 1), None, 99])
        lines.append({
            "id": i, "group_id": g, "status": rnd.choice(STATUSES),
            "executor": rnd.choice([None, "", "ex"]), "executor_id": rnd.choice([None, 3, 0]),
            "actual_time": None, "archived": rnd.choice([False, True, None]),
            "deletion_request": rnd.choice([False, None])})
    changes = []
    base = dt.datetime(2025, 6, 1)
    for seq in range(1, 121):
        kind = rnd.choice(KINDS)
        status = None
        if kind == "dispatcher_status":
            status = rnd.choice(["", "shipped", "new", " completed ", "ready_for_dispatch"])
        elif kind == "executor_status":
            status = rnd.choice([" отгружено", "исполнено", "Отгружено", "ready_to_ship", None])
        row = {"seq": seq, "at": base + dt.timedelta(minutes=rnd.randint(0, 9999)),
               "actor": rnd.choice(["tech", "boss", "ex", "nobody"]), "kind": kind,
               "target_id": rnd.randint(1, 33), "status": status,
               "executor": rnd.choice(["ex", "boss", None]),
               "executor_id": rnd.choice([1, 3, 4, 0, 77, None])}
        changes.append(row)
        if rnd.random() < 0.1:
            changes.append(dict(row))  # delivered twice
    rnd.shuffle(changes)
    return lines, users, changes


def to_frames(spark, lines, users, changes):
    r = spark.createDataFrame(
        [tuple(x.get(f.name) for f in REQUESTS.fields) for x in lines], REQUESTS)
    u = spark.createDataFrame([(i, n, role, "", "", "", "", "") for i, n, role in users], USERS)
    ch = spark.createDataFrame(
        [tuple(x[f.name] for f in REQUEST_CHANGES.fields) for x in changes], REQUEST_CHANGES)
    return r, u, ch


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block", [C.SEQ_BLOCK, 5])
def test_replay_matches_one_at_a_time(spark, seed, block):
    lines, users, changes = random_case(seed)
    r, u, ch = to_frames(spark, lines, users, changes)
    got = {x["id"]: tuple(x[c] for c in C.STATE_COLUMNS)
           for x in C.replay(r, C.normalize_changes(ch), u, seq_block=block).collect()}
    assert got == brute_force(lines, users, changes)


def test_two_halves_equal_one_batch(spark):
    lines, users, changes = random_case(7)
    r, u, ch = to_frames(spark, lines, users, changes)
    norm = C.normalize_changes(ch)
    whole = {x["id"]: tuple(x) for x in C.replay(r, norm, u).collect()}
    first = C.replay(r, norm.where("seq <= 60"), u)
    r1 = C.apply_to_snapshot(r, first)
    second = C.replay(r1, norm.where("seq > 60"), u)
    halves = {x["id"]: (x["id"],) + tuple(x[c] for c in C.STATE_COLUMNS)
              for x in C.apply_to_snapshot(r1, second).collect()}
    for i, row in whole.items():
        assert halves[i] == row
