"""Typed load of the four live snapshots with key validation and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.functions.bitmaps import split_by_numbers
from supplydesk.sources import sinks
from supplydesk.sources.schemas import SNAPSHOT_TABLES
from supplydesk.sources.tables import load_table


def split_bad_keys(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: a row is quarantined when its key is NULL or occurs twice or more.

    Every copy of a repeated key is quarantined.  Key counts are a map-side
    aggregate, so one key repeated very often costs one row per task; only
    rows that may have a repeated key are shuffled for the join with these.
    """
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    suspects, others = split_by_numbers(df, {key: repeated.select(key)})
    marked = suspects.join(repeated, key, "left")
    good = others.where(F.col(key).isNotNull()).unionByName(marked.where(F.col("_dup").isNull()).select(*df.columns))
    bad = (others.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
           .unionByName(marked.where("_dup").withColumn("reason", F.lit("repeated_key")).drop("_dup")))
    return good, bad.select(*df.columns, "reason")


def write_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Read the four snapshots with their schemas and write ``loaded/<table>`` and
    ``quarantine/<table>`` to a new folder, which is returned."""
    target = sinks.output_dir(spark, "load_snapshots", out_dir)
    for name in SNAPSHOT_TABLES:
        good, bad = split_bad_keys(load_table(spark, tables_dir, name))
        sinks.write_parquet(bad, f"{target}/quarantine/{name}")
        sinks.write_parquet(good, f"{target}/loaded/{name}")
    return target


def load_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per table: rows read, loaded and quarantined, counted from the written folders."""
    target = write_snapshots(spark, tables_dir, out_dir)
    parts = []
    for name in SNAPSHOT_TABLES:
        loaded = spark.read.parquet(f"{target}/loaded/{name}").select(
            F.lit(name).alias("table_name"), F.lit(1).alias("l"), F.lit(0).alias("q"))
        quarantined = spark.read.parquet(f"{target}/quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.lit(0).alias("l"), F.lit(1).alias("q"))
        # An empty table still gets its row.
        nothing = spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).alias("l"), F.lit(0).alias("q"))
        parts += [loaded, quarantined, nothing]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("table_name").agg(
        F.sum(F.col("l") + F.col("q")).cast("long").alias("rows_read"), F.sum("l").cast("long").alias("rows_loaded"),
        F.sum("q").cast("long").alias("rows_quarantined"))


LOAD_SNAPSHOTS_SQL = """WITH t AS (
  SELECT 'requests' AS table_name, id FROM requests
  UNION ALL SELECT 'users', id FROM users
  UNION ALL SELECT 'comments', id FROM comments
  UNION ALL SELECT 'notifications', id FROM notifications),
k AS (SELECT table_name, id, count(*) OVER (PARTITION BY table_name, id) AS c FROM t)
SELECT table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE id IS NOT NULL AND c = 1) AS rows_loaded,
  count(*) FILTER (WHERE id IS NULL OR c > 1) AS rows_quarantined
FROM k GROUP BY table_name"""
