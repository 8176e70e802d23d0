"""Sets of action and form numbers as bitmaps: 32,768 numbers in a row of 4 KiB."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places in the bitmaps of ``split_by_numbers``, at most 32 MiB.  Numbers this far apart share one; as it is a prime,
#: numbers with regular gaps still spread.
PLACES = 268_435_399

# The 4 KiB of a bitmap as 64-bit words, whose first byte is the highest one.  A join reads one word without copying the rest.
_WORDS = "transform(sequence(0, 511), i -> CAST(conv(hex(substring(bits, i * 8 + 1, 8)), 16, -10) AS BIGINT))"


def number_bitmaps(df: DataFrame, number: str = "seq") -> DataFrame:
    """The numbers of ``df`` as rows of ``bucket`` and ``bits``."""
    return (df.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One row for each bucket, with the numbers of all its rows."""
    return bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def _looked_up(df: DataFrame, bitmaps: DataFrame, number: str) -> DataFrame:
    """``df`` with ``_known``: whether the number is in one of the bitmaps, which have one row for each bucket."""
    known = bitmaps.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = df.join(known, F.bitmap_bucket_number(number) == F.col("_bucket"), "left")
    known = F.col("_bits").isNotNull() & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return joined.withColumn("_known", known).drop("_bucket", "_bits")


def without_numbers(df: DataFrame, bitmaps: DataFrame, number: str = "seq") -> DataFrame:
    """The rows of ``df`` whose number is in none of the bitmaps."""
    return _looked_up(df, merge_bitmaps(bitmaps), number).where("not _known").drop("_known")


def with_numbers(df: DataFrame, bitmaps: DataFrame, number: str = "seq") -> DataFrame:
    """The rows of ``df`` whose number is in the bitmaps, which are broadcast: keep their numbers in a fixed range."""
    return _looked_up(df, F.broadcast(bitmaps), number).where("_known").drop("_known")


def split_by_numbers(df: DataFrame, wanted: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that a join with ``wanted`` may hit, and those that it cannot.

    ``wanted`` holds tables of one column of numbers, by the column of ``df`` that has to match one of them.  Their
    bitmaps are broadcast, so a job that changes some lines of a snapshot shuffles only these.  The first part may
    hold a few rows without a match; the join then tells.
    """
    hit = F.lit(False)
    marked = df
    for column, numbers in wanted.items():
        [number] = numbers.columns
        places = numbers.select(F.pmod(number, F.lit(PLACES)).alias("place"))
        words = number_bitmaps(places, "place").select(F.col("bucket").alias(f"_{column}_bucket"), F.expr(_WORDS).alias(f"_{column}_words"))
        place = F.pmod(column, F.lit(PLACES))
        marked = marked.join(F.broadcast(words), F.bitmap_bucket_number(place) == F.col(f"_{column}_bucket"), "left")
        bit = F.bitmap_bit_position(place)
        word = F.get(f"_{column}_words", F.floor(bit / 64).cast("int"))
        hit |= F.coalesce(F.getbit(word, (56 - F.floor(bit % 64 / 8) * 8 + bit % 8).cast("int")) == 1, F.lit(False))
    return marked.where(hit).select(*df.columns), marked.where(~hit).select(*df.columns)
