"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then all but one of the documents with the same text
and of those with nearly the same, then passages that occurred before.  What is
left is packed.  Every stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.llm import exact_copies, near_copies, packing, passages, toxicity
from supplydesk.llm.tables import read, stored


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and a column that tells their rows apart.

    That is the id where each row has its own.  Where ids are missing or
    repeated, rows get numbers, which are written, so that they stay the same
    when an executor is lost.
    """
    n, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n == ids:
        return docs, "doc_id"
    name = "row_number"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _kept(docs: DataFrame, rows: DataFrame, judged: DataFrame, number: str) -> DataFrame:
    """Those ``rows`` that are not judged as dropped, with the columns of ``docs``."""
    dropped = stored(judged.where("not kept").select(number), "dropped")
    return rows.join(dropped, number, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the severity at which they are rejected; the labels teach the model."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return toxicity.keep_clean(docs, "text", model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    rows, number = _numbered(docs)
    return _kept(docs, rows, exact_copies.exact_copies(rows, number, "text"), number)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group in which links of 80 % equal five-word shingles lead to all others."""
    rows, number = _numbered(docs)
    return _kept(docs, rows, near_copies.near_copies(rows, number, "text"), number)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the passages that occurred before; ``n_chars``, if there, counts what is left."""
    rows, number = _numbered(docs)
    left = passages.remove_repeated(rows, number, "text", carried=[c for c in docs.columns if c != "text"])
    kept = left.select("carried.*", F.col("kept_text").alias("text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack_documents(docs, "doc_id", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
