"""Typed scans of the desk's tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet`` and is read
with its explicit schema, so column pruning and filter push-down reach the
scan and no job ever depends on inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplydesk.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` with its declared schema.

    ``fmt`` may be ``parquet`` (the default), ``json`` or ``csv`` for exports
    of the same tables; CSV is read with a header and the same schema.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(tables_dir, name))
    if fmt == "json":
        return reader.json(f"{tables_dir.rstrip('/')}/{name}.json")
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).option(
            "escape", '"').csv(f"{tables_dir.rstrip('/')}/{name}.csv")
    raise ValueError(f"unknown format {fmt!r}")


def load_jdbc(spark: SparkSession, url: str, name: str, num_partitions: int,
              lower_id: int, upper_id: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a live database table in parallel, split on ``id`` ranges.

    The result is cast to the declared schema so that it matches the Parquet
    snapshots column for column.
    """
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    schema = SCHEMAS[name]
    return df.selectExpr(*[f"try_cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`"
                           for f in schema.fields])
