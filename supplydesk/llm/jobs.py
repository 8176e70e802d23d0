"""The operators of this package over the tables of one folder.

Every job reads its whole table and takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.llm import bpe, exact_copies as copies, language, near_copies as near, neighbours, packing, passages, quality, toxicity, url_filter
from supplydesk.llm.tables import read


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token counts and digests."""
    return bpe.round_trip_digests(read(spark, tables_dir, "documents"), "doc_id", "text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), "doc_id", "text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return copies.exact_copies(read(spark, tables_dir, "documents"), "doc_id", "text")


#: Web addresses that are decided without a model: host and beginning of the path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their address."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), "page_id", "url", URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that name theirs."""
    return language.identify(read(spark, tables_dir, "documents"), "doc_id", "text", "lang")


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How severe the language of every document is, learned from the labelled ones."""
    documents = read(spark, tables_dir, "documents")
    model = toxicity.fit(documents, read(spark, tables_dir, "labels"), "doc_id", "text", "toxic")
    return toxicity.score(documents, "doc_id", "text", model)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    embeddings = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 100 = 0"), "vec_id", "embedding")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and the one of each that stays."""
    return near.near_copies(read(spark, tables_dir, "documents"), "doc_id", "text", words=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is passages of 100 bytes or more that occurred before."""
    return passages.remove_repeated(read(spark, tables_dir, "documents"), "doc_id", "text").drop("kept_text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality.

    A fifth of the documents, chosen by their id, is held out: their labels
    teach nothing, so they show how well the scores hold for unseen texts.
    """
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit(documents, labels.where(~held_out), "doc_id", "text", "quality")
    scored = quality.score(documents, "doc_id", "text", model, wanted=1, accept_from=0.3)
    return scored.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
