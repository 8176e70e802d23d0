"""Exact copies of texts, with an extendible-hash index on shared files.

The index has one entry for each distinct 64-bit hash of a text.  Its directory
starts as a single bucket.  It doubles as long as a bucket is overfull, and only
overfull buckets are split, so each has its own depth.

A hash that occurs more than once begins a chain in its bucket.  A bitmap of
these hashes, of fixed size, goes to all tasks, so that only texts that may have
a copy are moved.  They are looked up by slot and bucket, and those of one chain
are told apart by all their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplydesk.functions.bitmaps import number_bitmaps, with_numbers
from supplydesk.llm.tables import stored

#: Entries that a bucket holds before it is split.
BUCKET_ENTRIES = 1_000_000
#: Doublings beyond what evenly spread hashes would need.
SPARE_DOUBLINGS = 3
#: Leading bits of a hash that choose its place in the bitmap: 8 MiB in all.
BITMAP_BITS = 26


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The bucket of each slot: ``slot`` (leading bits of a hash), ``depth`` and ``bucket``.

    ``entries`` has a column ``key``, each value once.  A slot's bucket is the
    shallowest range of hashes around it with at most ``bucket_entries``
    entries.  There are a few slots for each bucket.
    """
    bits = max(1, (entries.count() // bucket_entries).bit_length() + SPARE_DOUBLINGS)
    slots = entries.groupBy(slot_of("key", bits).alias("slot")).agg(F.count("*").alias("n"))
    fits = [F.when(F.sum("n").over(Window.partitionBy(F.shiftright("slot", bits - d))) <= bucket_entries, d)
            for d in range(1, bits)]
    depth = F.coalesce(*fits, F.lit(bits))
    return (slots.withColumn("depth", depth)
            .select("slot", "depth", F.expr(f"shiftright(slot, {bits} - depth)").alias("bucket"),
                    F.lit(bits).alias("bits")))


def slot_of(key: str, bits: int) -> F.Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(F.col(key), 64 - bits)


def exact_copies(df: DataFrame, id_col: str, text_col: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Each row's class of equal texts, and whether it is the row that stays.

    Columns: ``id_col``, ``keep_id`` (the largest id of the class, which stays),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal if all their
    bytes are; null counts as empty.  Rows that repeat an id and text are all
    kept or all dropped together.  Other columns are ignored.
    """
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = stored(texts.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("sha")), "digests")
    entries = digests.groupBy("key").agg(F.count("*").alias("n"))
    slots = stored(directory(entries, bucket_entries), "directory")
    first = slots.first()
    bits = first["bits"] if first else 1
    index = stored(entries.withColumn("slot", slot_of("key", bits)).join(slots, "slot")
                   .select("bucket", "depth", "key", "n").repartition("depth", "bucket")
                   .sortWithinPartitions("depth", "bucket", "key"), "index")

    chains = index.where("n > 1").select("bucket", "depth", "key")
    bitmap = number_bitmaps(chains.select(slot_of("key", BITMAP_BITS).alias("seq")))
    moved = with_numbers(texts.withColumn("key", F.xxhash64("text")).withColumn("seq", slot_of("key", BITMAP_BITS)), bitmap)
    # Equal texts become one row before they are moved, so a large group of copies never meets in one task.
    distinct = moved.groupBy("key", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    classes = (distinct.select("key", F.sha2("text", 256).alias("sha"), "keep_id", "group_size", slot_of("key", bits).alias("slot"))
               .join(slots.select("slot", "bucket", "depth"), "slot").join(chains, ["bucket", "depth", "key"])
               .select("key", "sha", "keep_id", "group_size"))
    keep = F.coalesce("keep_id", "id")
    return digests.join(classes, ["key", "sha"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.col("sha").alias("text_sha256"))
