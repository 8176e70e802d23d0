"""Conversations as one row each, with their turns in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: anything between spaces, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def gather(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each conversation: ``id_col`` and ``turns``, an array of (turn, role, text).

    Turns are ordered by ``turn_col`` with nulls first, then by role and text;
    repeated rows are separate turns.  Null roles and texts become empty, and
    rows without an id belong to no conversation and are left out.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), or_empty(role_col).alias("role"), or_empty(text_col).alias("text"))
    return (df.where(F.col(id_col).isNotNull()).select(F.col(id_col), turn.alias("turn")).groupBy(id_col)
            .agg(F.sort_array(F.collect_list("turn")).alias("turns")))


def or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))
