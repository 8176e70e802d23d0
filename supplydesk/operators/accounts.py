"""User accounts: sign-ups and profile edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.functions.text import name_key
from supplydesk.operators.numbering import number_rows

PROFILE_FIELDS = ("fullname", "position", "email", "phone")


def screen_registrations(u: DataFrame, forms: DataFrame) -> DataFrame:
    """Every sign-up form with ``accepted`` and, when rejected, ``reason``.

    A form is rejected when its user name is taken by an existing account or
    by an earlier form of the batch (names compared ignoring case and
    trailing spaces); the first form of each name wins.
    """
    taken = u.select(name_key(F.col("username")).alias("_k")).distinct()
    keyed = forms.withColumn("_k", name_key(F.col("username")))
    first = keyed.groupBy("_k").agg(F.min("seq").alias("_first"))
    marked = (keyed.join(first, "_k")
              .join(taken.withColumn("_taken", F.lit(True)), "_k", "left"))
    reason = (F.when(F.col("_taken"), F.lit("name_taken"))
              .when(F.col("seq") != F.col("_first"), F.lit("duplicate_in_batch")))
    return (marked.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_k", "_first", "_taken"))


def register_users(u: DataFrame, forms: DataFrame) -> DataFrame:
    """New accounts for the accepted forms, with ids ``max(users.id) + 1, ...`` in seq order.

    The division is kept for executors only; no password is carried.
    """
    accepted = screen_registrations(u, forms).where("accepted")
    numbered = number_rows(accepted, [F.asc("seq")], "_n")
    top = u.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).select("m").scalar()
    return numbered.select(
        (top + F.col("_n")).alias("id"), "seq", "username", "role", "fullname", "position",
        "email", "phone",
        F.when(F.col("role") == "executor", F.col("structural_division"))
        .otherwise(F.lit("")).alias("structural_division"))


def latest_per_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """The row with the highest ``order`` per ``key``, by a map-side ``max_by`` aggregate."""
    cols = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return latest.select(key, "_r.*")


def update_profiles(u: DataFrame, edits: DataFrame) -> DataFrame:
    """Users with the latest edit per id applied: name, position, e-mail and phone
    replaced exactly, blanks included.  Returns the full new users table and a flag
    ``edited`` for the rows that changed."""
    latest = latest_per_key(edits, "id").select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in PROFILE_FIELDS])
    joined = u.join(latest.withColumn("edited", F.lit(True)), "id", "left")
    hit = F.coalesce(F.col("edited"), F.lit(False))
    return joined.select(
        "id", "username", "role",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE_FIELDS],
        "structural_division", hit.alias("edited"))

