"""What was applied or filed counts once, whether the requests are replaced by a new snapshot or copied anew."""

import os
import shutil

import pyarrow as pa

import pyarrow.parquet as pq
import pytest

from supplydesk.plans import intake


@pytest.fixture
def tables(small_dir, tmp_path):
    """A copy of the sample tables, in which a test can replace the requests and add to the logs."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("requests", "users", "notifications"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    for name in ("request_changes", "submissions"):
        (folder / f"{name}.parquet").mkdir()
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet" / "part-0.parquet")
    return str(folder)


def _put_in_place(written, tables):
    pq.write_table(pq.read_table(written), f"{tables}/requests.parquet", coerce_timestamps="us")


def _copy_anew(tables):
    """The same rows in another file, in another order, as after a restored backup."""
    path = f"{tables}/requests.parquet"
    rows = pq.read_table(path).sort_by([("id", "descending")])
    pq.write_table(rows, path, coerce_timestamps="us")
    os.utime(path, (1, 1))


def _more(tables, name, change):
    """A new file of a log: copies of its first rows with new numbers, changed by ``change``."""
    folder = f"{tables}/{name}.parquet"
    old = pq.read_table(f"{folder}/part-0.parquet")
    last = max(old["seq"].to_pylist())
    new = [change(dict(row, seq=last + 1 + k)) for k, row in enumerate(old.slice(0, 40).to_pylist())]
    pq.write_table(pa.Table.from_pylist(new, old.schema), f"{folder}/part-1.parquet", coerce_timestamps="us")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _ids_are_unique(df):
    return df.count() == df.select("id").distinct().count() > 0


def test_forms_are_filed_once(spark, tables, tmp_path):
    state = tmp_path / "state"
    filed = intake.file_requests(spark, tables, str(state)).count()
    [written] = state.glob("snapshot-*/snapshots/*/requests")
    _put_in_place(written, tables)
    assert intake.file_requests(spark, tables, str(state)).count() == filed > 0
    assert len(list(state.glob("snapshot-*/snapshots/*"))) == 1


def test_copied_snapshot_keeps_filed_lines_and_ids(spark, tables, tmp_path):
    state = tmp_path / "state"
    first = _rows(intake.file_requests(spark, tables, str(state)))
    _copy_anew(tables)
    assert _rows(intake.file_requests(spark, tables, str(state))) == first
    _more(tables, "submissions", lambda row: dict(row, date_submitted="01.06.2025"))
    filed = intake.file_requests(spark, tables, str(state))
    assert _ids_are_unique(filed) and set(first) < set(_rows(filed))
    newest = sorted(state.glob("snapshot-*/snapshots/*/requests"))[-1]
    whole = spark.read.parquet(str(newest))
    assert _ids_are_unique(whole)
    assert whole.count() == pq.read_metadata(f"{tables}/requests.parquet").num_rows + filed.count()
