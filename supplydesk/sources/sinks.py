"""Sinks: new snapshot folders, reports, JSON exports.

A job never overwrites or deletes an earlier output: every run writes a new
folder, so the previous snapshot stays readable, and a folder counts as
complete only once Spark's commit marker ``_SUCCESS`` is in it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from supplydesk.session import new_run_id, work_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``<out_dir or work folder>/<job>/run-<id>``."""
    base = (out_dir or work_dir(spark)).rstrip("/")
    return f"{base}/{job}/run-{new_run_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder was fully written (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished files in ``path``, sorted (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())
    return sorted(n for n in names if not n.startswith("."))


def write_mark(spark: SparkSession, path: str, record: dict) -> bool:
    """Write a small record as a new file; False if the file exists already.

    The file appears whole, by a rename.  On HDFS and the like that also
    decides between two runs that write the same mark at the same moment.
    """
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{target.getParent()}/.{target.getName()}-{new_run_id()}")
    out = fs.create(draft, False)
    out.write(json.dumps(record).encode())
    out.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False


def read_mark(spark: SparkSession, path: str) -> dict | None:
    """The record written to ``path``, or None if there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    source = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return json.loads(text)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet dataset; fails rather than overwrite an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_parquet(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Add ``df`` to a partitioned Parquet table, creating it if needed; nothing is replaced."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return path


def write_spreadsheet_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """CSV that spreadsheet tools open with Cyrillic intact.

    UTF-8 with a byte-order mark at the start of every part file (it is
    carried by the first header name), a header row, and values holding
    separators, quotes or newlines quoted with quotes doubled, so such text
    survives.
    """
    first = [c for c in df.columns if not partition_by or c not in partition_by][0]
    marked = df.withColumnRenamed(first, "\ufeff" + first)
    # Rows end in LF: a CR LF separator would also rewrite newlines inside quoted text.
    writer = (marked.write.mode("errorifexists").option("header", True)
              .option("encoding", "UTF-8").option("escape", '"'))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_json_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one JSON document per row, the text of ``column``, to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)
    return path
