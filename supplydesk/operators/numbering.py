"""Consecutive row numbers over a total order, at any size.

A global ``row_number()`` window runs in a single task.  Instead the rows are
range-partitioned on the sort key, sorted within each range, and numbered
locally; the per-range counts (one row per range, bounded by the number of
ranges) give each range its starting offset.  The locally numbered rows are
checkpointed to the shared work folder first, so the counts and the numbers
come from the same materialised partitioning even if executors are lost and
tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 1 << 33


# Planned input bytes per numbered range.
BYTES_PER_RANGE = 128 * 1024 * 1024


def range_count(df: DataFrame) -> int:
    """Ranges for numbering ``df``: the shuffle partition count, more for large inputs.

    The size is that of the tables the plan reads, as the estimate of a whole
    plan multiplies the sides of a join.  Checkpointed rows have no file size
    and count by their partitions.  A table of unknown size, such as a live
    database's or a cached one not computed yet, adds nothing.
    """
    unknown = df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    ranges = 0
    for i in range(leaves.length()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRDD":
            ranges += leaf.rdd().getNumPartitions()
        else:
            size = int(str(leaf.stats().sizeInBytes()))
            ranges += size // BYTES_PER_RANGE + 1 if size < unknown else 1
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), ranges)


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no",
                ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... N in ``order``, without gaps or repeats.

    ``order`` must be a total order (add a unique column as the last key);
    then the same rows get the same numbers whatever their partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = ranges or range_count(df)
    part = F.spark_partition_id().cast("long")
    local = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_range", part)
             .withColumn("_local", F.monotonically_increasing_id() - part * _PARTITION_SHIFT)
             .checkpoint(eager=True))
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per range: the broadcast side is bounded by the range count.
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_range", "_local", "_off"))


def number_page(df: DataFrame, order: list[Column], offset: int, limit: int,
                name: str = "row_no") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of ``order`` with their positions.

    A distributed top-(offset + limit) keeps at most that many rows per task,
    so the final window over the page is bounded by ``offset + limit`` rows.
    """
    top = df.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(name) > offset)


#: Rows up to which a page is cut from the top of the whole order.
TOP_ROWS = 20_000
#: Ids in one counted range.
IDS_PER_RANGE = 65_536


def number_page_by_id(df: DataFrame, offset: int, limit: int, name: str = "row_no", day: str | None = None,
                      top_rows: int = TOP_ROWS, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """As ``number_page``, newest first: by the column ``day``, if given, and ``id``, both descending.

    Page 100,000 costs about as much as an early one.  Rows are counted by
    ranges of the order, first by day and then by id, until the page is near
    the top of what is left; only the ranges that hold the page are sorted.
    What reaches the driver are those ranges, at most one for each row of the page.
    """
    passed = 0
    for keys in ([day] if day else [], [day, "id"] if day else ["id"]):
        if not keys or offset - passed + limit <= top_rows:
            continue
        values = [F.floor(F.col(k) / ids_per_range) if k == "id" else F.col(k) for k in keys]
        counts = df.groupBy(*[v.alias(f"_{i}") for i, v in enumerate(values)]).agg(F.count(F.lit(1)).alias("_n"))
        order = Window.orderBy(*[F.desc(f"_{i}") for i in range(len(keys))])
        ranges = (counts.withColumn("_before", passed + F.sum("_n").over(order) - F.col("_n"))
                  .where((F.col("_before") < offset + limit) & (F.col("_before") + F.col("_n") > offset)).collect())
        if not ranges:
            return df.limit(0).withColumn(name, F.lit(0))
        wanted = F.lit(False)
        for found in ranges:
            here = F.lit(True)
            for i, key in enumerate(keys):
                value = found[f"_{i}"]
                here &= F.col(key).eqNullSafe(F.lit(value)) if key != "id" else F.col("id").between(
                    value * ids_per_range, (value + 1) * ids_per_range - 1)
            wanted |= here
        df, passed = df.where(wanted), min(found["_before"] for found in ranges)
    order = [F.desc(day), F.desc("id")] if day else [F.desc("id")]
    return number_page(df, order, offset - passed, limit, name).withColumn(name, F.col(name) + passed)


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                         name: str = "pos") -> DataFrame:
    """Add ``name`` = 1..n within each group of ``keys`` in ``order``.

    A window partitioned by the keys alone would put a hot group (one executor
    can hold a large share of all lines) into a single task.  Instead the rows
    are range-partitioned on ``keys + order``, which splits a hot group across
    many ranges, and numbered within each (range, group).  Only the first group
    of a range can have begun in an earlier one, so the numbers to add are at
    most one row per range.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    ranged = (df.repartitionByRange(range_count(df), *key_cols, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_range", *keys).orderBy(*order)).cast("long"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = (ranged.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0")
             .select(F.col("_range").alias("_r"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                     "_before"))
    cond = [F.col("_range") == F.col("_r"),
            *[F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]]
    return (local.join(F.broadcast(begun), cond, "left")
            .withColumn(name, F.col("_local") + F.coalesce("_before", F.lit(0)))
            .drop("_range", "_local", "_r", "_before", *[f"_key{i}" for i in range(len(keys))]))
