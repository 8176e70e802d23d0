"""Text helpers: the form trim, user-name keys and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the forms strip from both ends of a value: space, tab, LF, CR, NUL, VT.
TRIM_CHARS = " \t\n\r\x00\x0b"

# Label shown for a line with no assignee.
NO_EXECUTOR = "—"
# Label of the remainder row of the executor ranking.
OTHERS = "Другие"


def form_trim(c: Column) -> Column:
    """Strip form white space (space, tab, LF, CR, NUL, VT) from both ends; NULL stays NULL."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def name_key(c: Column) -> Column:
    """Key for names that the database compares ignoring case and trailing spaces."""
    return F.lower(F.rtrim(c))


def spelling_key(c: Column) -> Column:
    """Key of values that are the same but for case and outer form white space."""
    return F.lower(form_trim(c))


def executor_label(executor: Column) -> Column:
    """Executor as the analytics page shows it: NULL, '' and '0' become a dash."""
    return F.when(executor.isNull() | executor.isin("", "0"), F.lit(NO_EXECUTOR)).otherwise(executor)


def null_label(c: Column) -> Column:
    """Value as stored, with only NULL shown as a dash."""
    return F.coalesce(c, F.lit(NO_EXECUTOR))


def contains_ci(c: Column, text: str) -> Column:
    """Literal, case-insensitive substring test; NULL never matches."""
    return F.coalesce(F.contains(F.lower(c), F.lit(text.lower())), F.lit(False))


def like_pattern(value: str) -> str:
    """``%value%`` for an SQL LIKE, with backslashes doubled so the pattern is valid.

    ``%`` and ``_`` inside the value stay wildcards, as in the list's filters.
    """
    return "%" + value.replace("\\", "\\\\") + "%"
