"""Intermediate tables in the shared work folder, and batch sizes for long texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from supplydesk.session import new_run_id, work_dir

#: Rows that Spark hands to a Python worker at once.  Texts can be long.
ROWS_PER_BATCH = 500


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    Later steps read the files instead of repeating the work, also after the
    loss of an executor, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small enough for whole texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if now <= 0 or now > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, to be sent along with the tasks.

    ``folder`` defaults to the one that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Each batch as a table, and whether it is the last."""
    held = None
    for batch in batches:
        if held is not None:
            yield pa.Table.from_batches([held]), False
        held = batch
    if held is not None:
        yield pa.Table.from_batches([held]), True
