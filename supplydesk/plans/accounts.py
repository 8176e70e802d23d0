"""Account jobs: sign-ups and profile edits, each writing a new users snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.operators import accounts as U
from supplydesk.sources import sinks
from supplydesk.sources.schemas import USERS
from supplydesk.sources.tables import load_table


def register_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the sign-up forms: write the new users snapshot and the rejected forms.

    Returns the new users rows as written.
    """
    u = load_table(spark, tables_dir, "users")
    forms = load_table(spark, tables_dir, "registrations")
    target = sinks.output_dir(spark, "register_users", out_dir)
    screened = U.screen_registrations(u, forms)
    sinks.write_parquet(screened.where(~F.col("accepted")).drop("accepted"), f"{target}/rejected")
    new = U.register_users(u, forms)
    sinks.write_parquet(new, f"{target}/new_users")
    added = spark.read.parquet(f"{target}/new_users")
    sinks.write_parquet(u.unionByName(added.select(*USERS.fieldNames())), f"{target}/users")
    return added


REGISTER_USERS_SQL = """WITH f AS (
  SELECT r.*, min(seq) OVER (PARTITION BY lower(rtrim(username))) AS first_seq FROM registrations r),
a AS (SELECT * FROM f WHERE seq = first_seq
        AND lower(rtrim(username)) NOT IN (SELECT lower(rtrim(username)) FROM users
                                           WHERE username IS NOT NULL))
SELECT (SELECT max(id) FROM users) + row_number() OVER (ORDER BY seq) AS id, seq, username, role,
  fullname, position, email, phone,
  CASE WHEN role = 'executor' THEN structural_division ELSE '' END AS structural_division
FROM a"""


def update_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the latest profile edit per user and write the new users snapshot.

    Returns the edited users as written.
    """
    u = load_table(spark, tables_dir, "users")
    edits = load_table(spark, tables_dir, "profile_edits")
    target = sinks.output_dir(spark, "update_profiles", out_dir)
    updated = U.update_profiles(u, edits)
    sinks.write_parquet(updated.select(*USERS.fieldNames()), f"{target}/users")
    sinks.write_parquet(updated.where("edited").select("id", "username", *U.PROFILE_FIELDS), f"{target}/edited")
    return spark.read.parquet(f"{target}/edited")


UPDATE_PROFILES_SQL = """WITH e AS (
  SELECT * FROM profile_edits QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT u.id, u.username, e.fullname, e.position, e.email, e.phone
FROM users u JOIN e ON e.id = u.id"""
