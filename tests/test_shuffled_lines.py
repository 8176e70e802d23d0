"""Jobs that change or check a few lines of a large snapshot don't shuffle the others."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from supplydesk.functions.bitmaps import PLACES, split_by_numbers
from supplydesk.operators import changes as C
from supplydesk.operators import intake as I
from supplydesk.operators import quality as Q
from supplydesk.plans.snapshots import split_bad_keys
from supplydesk.plans.tallies import _changed
from supplydesk.sources.schemas import REQUESTS
from tests.test_desk_rules import users

LINES = 20_000
#: Bytes of a wide text in all lines together; it hardly compresses.
WIDE = LINES * 256


@pytest.fixture(autouse=True)
def large_tables(spark):
    """No table counts as small enough to be sent to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    yield
    spark.conf.unset(setting)


def snapshot(spark, wide="note", **values):
    """Made-up lines 1 to LINES, each its own request, with a wide text in one column."""
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(4)])
    given = {"group_id": F.col("id"), wide: text} | values
    ids = spark.range(1, LINES + 1)
    return ids.select(*[F.col("id") if f.name == "id" else given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in REQUESTS.fields])


def shuffled_bytes(df) -> tuple[list, int]:
    """The rows of ``df`` and the bytes shuffled for them."""
    rows = df.collect()

    def below(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        written = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(below(children.apply(i)) for i in range(children.length()))

    return rows, below(df._jdf.queryExecution().executedPlan())


def test_split_keeps_every_row_once(spark):
    df = spark.createDataFrame([(1, 7), (2, None), (None, 8), (3, 9), (-4, 9), (5, 9)], "id long, group_id long")
    ids = spark.createDataFrame([(1,), (None,), (-4,), (PLACES + 5,)], "n long")
    some, others = split_by_numbers(df, {"id": ids, "group_id": spark.createDataFrame([(8,)], "g long")})
    assert {tuple(x) for x in some.collect()} == {(1, 7), (None, 8), (-4, 9), (5, 9)}
    assert {tuple(x) for x in others.collect()} == {(2, None), (3, 9)}


def test_load_shuffles_only_repeated_keys(spark):
    r = snapshot(spark)
    good, bad = split_bad_keys(r.unionByName(r.where("id = 7")))
    rows, shuffled = shuffled_bytes(good)
    assert len(rows) == LINES - 1 and shuffled < WIDE / 4
    assert [(x["id"], x["reason"]) for x in bad.collect()] == [(7, "repeated_key")] * 2


def test_header_edits_shuffle_only_edited_requests(spark):
    edit = spark.createDataFrame([(1, 7, "1")], "seq long, group_id long, shift string")
    names = ("date_submitted", *I.FORM_TEXT_FIELDS, "required_date", "required_time", "type", "description")
    edits = edit.select("*", *[F.lit("").alias(c) for c in names if c != "shift"])
    rows, shuffled = shuffled_bytes(I.update_headers(snapshot(spark), edits)[0])
    assert len(rows) == LINES and shuffled < WIDE / 4
    assert [x["id"] for x in rows if x["shift"] == "1"] == [7]


def test_patches_shuffle_only_patched_lines(spark):
    winners = spark.createDataFrame([(7, "kust", "K-1", 1)], "id long, field string, value string, seq long")
    rows, shuffled = shuffled_bytes(I.patch_fields(snapshot(spark), winners))
    assert len(rows) == LINES and shuffled < WIDE / 4
    assert [x["id"] for x in rows if x["kust"] == "K-1"] == [7]


def test_actions_shuffle_only_touched_lines(spark):
    updated = snapshot(spark).where("id = 7").select("id", *C.STATE_COLUMNS).withColumn("status", F.lit("completed"))
    rows, shuffled = shuffled_bytes(C.apply_to_snapshot(snapshot(spark), updated))
    assert len(rows) == LINES and shuffled < WIDE / 4
    assert [x["id"] for x in rows if x["status"] == "completed"] == [7]


def test_repairs_shuffle_only_requests_without_head(spark):
    r = snapshot(spark, group_id=F.expr("if(id = 7, 99999, id)"))
    repaired = Q.repair_requests(r, users(spark, (1, "ann", "executor")).hint("broadcast"))
    rows, shuffled = shuffled_bytes(repaired.select("id", "note", "new_group_id"))
    assert len(rows) == LINES and [x["new_group_id"] for x in rows if x["id"] == 7] == [7]
    assert shuffled < WIDE / 4


def test_audit_looks_up_only_lines_that_need_a_head(spark):
    group = F.expr("CASE WHEN id % 4 = 0 THEN NULL WHEN id = 7 THEN 99999 WHEN id = 9 THEN 5 ELSE id END")
    r = snapshot(spark, wide="status", group_id=group, archived=F.lit(True))
    comments = spark.createDataFrame([(1, 7), (2, LINES + 1), (3, None)], "id long, position_id long")
    rows, shuffled = shuffled_bytes(Q.audit_records(r, users(spark, (1, "ann", "executor")), comments))
    assert {(x["problem"], x["id"]) for x in rows} == {("no_head", i) for i in (7, *range(4, LINES + 1, 4))} | {("orphan_comment", 2), ("orphan_comment", 3)}
    assert len(rows) == LINES // 4 + 3 and shuffled < WIDE / 4


def test_added_lines_shuffle_only_the_requests_they_name(spark):
    groups = spark.createDataFrame([(7,)], "group_id long")
    rows, shuffled = shuffled_bytes(I.group_heads_values(snapshot(spark, wide="master"), groups))
    assert [x["group_id"] for x in rows] == [7] and shuffled < WIDE / 4


def test_tallies_shuffle_only_changed_lines(spark):
    now = snapshot(spark).where("id = 7").select("id", *C.STATE_COLUMNS, F.lit(1).cast("long").alias("last_seq"))
    state = SimpleNamespace(lines_after=lambda n: None, lines=lambda: now)
    for changed in _changed(snapshot(spark, wide="brigade"), state, 0):
        rows, shuffled = shuffled_bytes(changed)
        assert [x["id"] for x in rows] == [7] and shuffled < WIDE / 4
