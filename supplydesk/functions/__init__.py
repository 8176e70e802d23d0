"""Column expressions shared by the operators: status sets, text, dates, day counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small fixed table built inside the JVM (no Python worker), typed by ``schema``.

    ``schema`` is a DDL string such as ``"label string, n long"``.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
