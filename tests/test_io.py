"""Round trips of the sources and sinks, with Cyrillic, quotes and newlines."""

import csv
import datetime as dt
import glob
import io
import json
import os

from pyspark.sql import functions as F

from supplydesk.operators import analytics as A
from supplydesk.operators import report as R
from supplydesk.plans.report import export_rows
from supplydesk.plans.snapshots import split_bad_keys
from supplydesk.sources import sinks
from supplydesk.sources.schemas import COMMENTS
from supplydesk.sources.tables import load_table
from tests.golden import AS_OF, JUNE, requests_df

# Made-up comment texts with quotes, backslashes, newlines and Cyrillic.
TEXTS = ['Привет, "мир"', "строка 1\nстрока 2", "back\\slash", "", None, "emoji 🚚"]


def test_export_json_keeps_nulls_and_text(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2025, 6, 1), t, "new", 3) for t in TEXTS[:4]] + [(2, None, None, None, None)],
        "id long, date_submitted date, executor string, status string, turnaround_days int")
    docs = [json.loads(r["json"]) for r in export_rows(rows).collect()]
    assert all(list(d) == ["id", "date_submitted", "executor", "status", "turnaround_days"]
               for d in docs)
    assert sorted((d["executor"] or "~") for d in docs) == sorted((t or "~") for t in TEXTS[:4] + [None])
    assert {"id": 2, "date_submitted": None, "executor": None, "status": None,
            "turnaround_days": None} in docs
    assert any(d["date_submitted"] == "2025-06-01" for d in docs)


def test_csv_and_json_sources_round_trip(spark, tmp_path):
    rows = [(i + 1, 7, "user", t, dt.datetime(2025, 6, 1, 10, i)) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, COMMENTS)
    df.write.option("header", True).option("escape", '"').csv(str(tmp_path / "comments.csv"))
    df.write.json(str(tmp_path / "comments.json"))
    for fmt in ("csv", "json"):
        back = load_table(spark, str(tmp_path), "comments", fmt).orderBy("id").collect()
        got = [r["comment"] for r in back]
        if fmt == "csv":
            # CSV cannot tell '' from NULL; everything else survives.
            assert [g or "" for g in got] == [t or "" for t in TEXTS]
        else:
            assert got == TEXTS


def test_report_csv_reads_back_with_bom(spark, tmp_path):
    r = requests_df(spark).withColumn(
        "description", F.when(F.col("id") == 3, F.lit('трубы "НКТ"\nи муфты')).otherwise(
            F.col("description")))
    lines = R.report_lines(r, *JUNE, AS_OF)
    detail = R.report_rows(lines).select("section", "id", "description", "status_label")
    out = str(tmp_path / "report")
    sinks.write_spreadsheet_csv(detail, out, ["section"])
    parts = glob.glob(os.path.join(out, "section=main", "*.csv"))
    read = []
    for p in parts:
        with open(p, encoding="utf-8", newline="") as fh:
            raw = fh.read()
            assert raw.startswith("\ufeff")
            read += list(csv.DictReader(io.StringIO(raw[1:], newline="")))
    by_id = {int(x["id"]): x for x in read}
    assert by_id[3]["description"] == 'трубы "НКТ"\nи муфты'
    assert by_id[11]["status_label"] == "Отгружено"
    assert len(by_id) == 9


def test_quarantine_of_bad_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "e")],
                               "id long, v string")
    good, bad = split_bad_keys(df)
    assert sorted(r["id"] for r in good.collect()) == [1, 3]
    assert sorted((r["id"] or 0, r["reason"]) for r in bad.collect()) == [
        (0, "null_key"), (2, "repeated_key"), (2, "repeated_key")]


def test_period_rows_are_pushed_to_the_scan(spark, small_dir):
    r = load_table(spark, small_dir, "requests")
    plan = A.period_rows(r, *JUNE, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date_submitted" in plan.split("PushedFilters")[1][:300]
