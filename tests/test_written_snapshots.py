"""Columns and types of the tables that jobs write."""

import glob

from supplydesk.plans import accounts, report, snapshots
from supplydesk.sources.schemas import USERS
from supplydesk.sources.tables import load_table


def test_new_users_snapshot_has_the_users_columns(spark, small_dir, tmp_path):
    edited = accounts.update_profiles(spark, small_dir, str(tmp_path))
    (path,) = glob.glob(f"{tmp_path}/update_profiles/*/users")
    users = spark.read.parquet(path)
    assert users.columns == USERS.fieldNames()
    assert users.count() == load_table(spark, small_dir, "users").count() and edited.count() > 0


def test_period_report_keeps_dates(spark, small_dir, tmp_path):
    target = report.write_period_report(spark, small_dir, str(tmp_path))
    types = dict(spark.read.parquet(f"{target}/rows").dtypes)
    assert (types["date_submitted"], types["required_date"]) == ("date", "date")


def test_an_empty_table_is_reported(spark, small_dir, tmp_path):
    for name in snapshots.SNAPSHOT_TABLES:
        table = load_table(spark, small_dir, name)
        table.where("id < 0" if name == "comments" else "true").write.parquet(f"{tmp_path}/in/{name}.parquet")
    rows = {r.table_name: r.rows_read for r in snapshots.load_snapshots(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert len(rows) == 4 and rows["comments"] == 0 and rows["requests"] > 0
