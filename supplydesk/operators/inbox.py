"""Notifications and comments: bells, inboxes, read marks and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.functions.text import form_trim, name_key
from supplydesk.operators.numbering import number_rows, number_within_groups


def unread_counts(notifications: DataFrame) -> DataFrame:
    """Unread notifications per user name (exact); users with none unread get 0."""
    return notifications.groupBy("username").agg(
        F.count_if(F.col("is_read") == F.lit(False)).alias("unread"))


def inboxes(notifications: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Every notification with its place in the user's inbox, newest first.

    ``users`` (a one-column table of user names) limits the result to those inboxes.
    """
    if users is not None:
        keys = users.select(F.col(users.columns[0]).alias("username")).distinct()
        notifications = notifications.join(keys, "username", "left_semi")
    order = [F.desc("created_at"), F.desc("id")]
    return number_within_groups(notifications, ["username"], order, "inbox_pos")


def mark_read(notifications: DataFrame, keys: DataFrame, by: str = "username") -> DataFrame:
    """Set ``is_read`` on the notifications named by the one-column key table.

    ``by="username"``: every notification of those users (names match
    ignoring case and trailing spaces); ``by="id"``: those notifications.
    Others keep their value, NULL included.
    """
    if by == "id":
        ids = keys.select(F.col(keys.columns[0]).alias("_k")).distinct()
        marked = notifications.join(ids, F.col("id") == F.col("_k"), "left")
        return marked.withColumn(
            "is_read", F.when(F.col("_k").isNotNull(), F.lit(True)).otherwise(F.col("is_read"))
        ).drop("_k")
    names = (keys.select(name_key(F.col(keys.columns[0])).alias("_k"))
                               .distinct())
    marked = notifications.join(names, name_key(F.col("username")) == F.col("_k"), "left")
    return marked.withColumn(
        "is_read", F.when(F.col("_k").isNotNull(), F.lit(True)).otherwise(F.col("is_read"))
    ).drop("_k")


def comment_threads(comments: DataFrame, position_ids: DataFrame | None = None) -> DataFrame:
    """Each line's comments numbered newest first, with the display time ``dd.MM.yyyy HH:mm``.

    ``position_ids`` (a one-column table of line ids) limits the result to those threads.
    """
    if position_ids is not None:
        keys = position_ids.select(F.col(position_ids.columns[0]).alias("position_id")).distinct()
        comments = comments.join(keys, "position_id", "left_semi")
    threads = number_within_groups(comments, ["position_id"], [F.desc("id")], "thread_pos")
    return threads.withColumn("created_text", F.date_format("created_at", "dd.MM.yyyy HH:mm"))


def append_comments(comments: DataFrame, new: DataFrame, after: int | None = None) -> DataFrame:
    """New comments with trimmed text and fresh ids after the existing ones.

    Comments blank after trimming are dropped; the others get ids
    ``max(id) + 1, + 2, ...`` (or after ``after``) in (created_at, source id) order without gaps.
    Returns the new rows, with ``source_id`` the id they arrived with.
    """
    highest = comments.agg(F.coalesce(F.max("id"), F.lit(0))).scalar() if after is None else F.lit(after).cast("long")
    kept = (new.withColumn("comment", form_trim(F.col("comment")))
            .where(F.col("comment").isNotNull() & (F.col("comment") != ""))
            .withColumnRenamed("id", "source_id"))
    numbered = number_rows(kept, [F.asc("created_at"), F.asc("source_id")], "_n")
    return numbered.select(
        "source_id", (highest + F.col("_n")).alias("id"),
        "position_id", "username", "comment", "created_at")
