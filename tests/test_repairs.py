"""Repairs of requests without a head line and of assignees whose name and id disagree."""

import shutil

import pyarrow.parquet as pq

from supplydesk.operators import quality as Q
from supplydesk.plans import quality
from tests.test_desk_rules import lines, users


def test_each_repair(spark):
    u = users(spark, (1, "Ann", "executor"), (2, "ann ", "executor"), (3, "bob", "executor"), (4, " ", "executor"), (5, None, "chief"))
    r = lines(spark,
              {"id": 10, "executor": "ANN", "executor_id": 2}, {"id": 11, "group_id": 11, "executor": "ann", "executor_id": 3},
              {"id": 12, "group_id": 90, "executor": "0", "executor_id": 3}, {"id": 13, "group_id": 90, "executor": "eve", "executor_id": 3},
              {"id": 14, "group_id": 12, "executor_id": 4}, {"id": 15, "group_id": 11, "executor": " ", "executor_id": 99},
              {"id": 16, "group_id": 11, "executor": "bob"}, {"id": 17, "group_id": 11})
    found = {(x.id, x.field): (x.old_value, x.new_value) for x in Q.repairs(Q.repair_requests(r, u)).collect()}
    assert found == {(10, "group_id"): (None, "10"), (11, "executor_id"): ("3", "1"), (12, "group_id"): ("90", "12"), (12, "executor"): ("0", "bob"),
                     (13, "group_id"): ("90", "12"), (13, "executor_id"): ("3", None), (14, "group_id"): ("12", "14"), (14, "executor_id"): ("4", None),
                     (15, "executor_id"): ("99", None), (16, "executor_id"): (None, "3")}


def test_repaired_snapshot_needs_no_repair(spark, odd_dir, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("requests", "users", "comments"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", tables / f"{name}.parquet")
    assert quality.repair_requests(spark, str(tables), str(tmp_path / "out")).count() > 0
    [written] = (tmp_path / "out").glob("repair_requests/*/requests")
    before = pq.read_table(tables / "requests.parquet")
    pq.write_table(pq.read_table(written), tables / "requests.parquet", coerce_timestamps="us")
    assert pq.read_metadata(tables / "requests.parquet").num_rows == before.num_rows
    assert quality.repair_requests(spark, str(tables)).count() == 0
    problems = {x.problem for x in quality.audit_records(spark, str(tables)).select("problem").distinct().collect()}
    assert not problems & {"no_head", "executor_conflict"}
