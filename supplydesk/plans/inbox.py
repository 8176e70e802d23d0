"""Notification and comment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.operators import inbox as I
from supplydesk.operators.queues import users_in_role
from supplydesk.plans.ids import reserve
from supplydesk.sources import sinks
from supplydesk.sources.tables import load_table


def unread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number on each user's bell."""
    return I.unread_counts(load_table(spark, tables_dir, "notifications"))


UNREAD_COUNTS_SQL = """SELECT username, count(*) FILTER (WHERE is_read = false) AS unread
FROM notifications GROUP BY username"""


def inboxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's inbox, newest first."""
    n = load_table(spark, tables_dir, "notifications")
    return I.inboxes(n).select(
        "username", F.col("inbox_pos").cast("long").alias("inbox_pos"), "id", "message",
        "is_read", "created_at")


INBOXES_SQL = """SELECT username,
  row_number() OVER (PARTITION BY username ORDER BY created_at DESC, id DESC) AS inbox_pos,
  id, message, is_read, created_at FROM notifications"""


def mark_read(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark every technologist's notifications read and write the new notifications snapshot."""
    n = load_table(spark, tables_dir, "notifications")
    techs = users_in_role(load_table(spark, tables_dir, "users"), "technologist").select("username")
    target = sinks.output_dir(spark, "mark_read", out_dir)
    sinks.write_parquet(I.mark_read(n, techs), f"{target}/notifications")
    return spark.read.parquet(f"{target}/notifications").select("id", "username", "is_read")


MARK_READ_SQL = """SELECT id, username,
  CASE WHEN lower(rtrim(username)) IN (SELECT lower(rtrim(username)) FROM users
                                       WHERE role = 'technologist') THEN true ELSE is_read END
    AS is_read
FROM notifications"""


def comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's comment thread, newest first."""
    c = load_table(spark, tables_dir, "comments")
    return I.comment_threads(c).select(
        "position_id", F.col("thread_pos").cast("long").alias("thread_pos"), "id", "username",
        "comment", "created_text")


COMMENT_THREADS_SQL = """SELECT position_id,
  row_number() OVER (PARTITION BY position_id ORDER BY id DESC) AS thread_pos, id, username,
  comment, strftime(created_at, '%d.%m.%Y %H:%M') AS created_text FROM comments"""


def append_comment_batch(spark: SparkSession, comments: DataFrame, new: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """Append a batch of new comments and write the new comments snapshot.

    Returns the appended rows as written (with ``source_id``, the id each new
    comment arrived with).
    """
    highest = comments.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = I.append_comments(comments, new, reserve(spark, "comments", highest, new.count()))
    target = sinks.output_dir(spark, "append_comments", out_dir)
    sinks.write_parquet(added, f"{target}/new_comments")
    written = spark.read.parquet(f"{target}/new_comments")
    sinks.write_parquet(comments.unionByName(written.drop("source_id")), f"{target}/comments")
    return written
