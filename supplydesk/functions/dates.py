"""Parsing of dates and times typed into the forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ru_date(c: Column) -> Column:
    """``d.M.yyyy`` (one- or two-digit day and month) to a date.

    Anything else, impossible dates such as ``31.02.2025`` and ``''`` give NULL.
    """
    ok = c.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$")
    return F.when(ok, F.try_to_date(c, "d.M.yyyy"))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` to a date; anything else gives NULL."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))


def _clock(c: Column, pattern: str, with_seconds: bool) -> Column:
    parts = F.split(c, ":")
    h = parts.getItem(0).cast("int")
    m = parts.getItem(1).cast("int")
    s = parts.getItem(2).cast("int") if with_seconds else F.lit(0)
    valid = c.rlike(pattern) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, s))


def parse_form_time(c: Column) -> Column:
    """Filing form time ``H:mm`` or ``HH:mm`` to ``HH:mm:00``; other text gives NULL."""
    return _clock(c, r"^[0-9]{1,2}:[0-9]{2}$", False)


def parse_edit_time(c: Column) -> Column:
    """Inline-edit time ``H:mm`` or ``H:mm:ss`` to ``HH:mm:ss``; other text gives NULL."""
    short = _clock(c, r"^[0-9]{1,2}:[0-9]{2}$", False)
    long = _clock(c, r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$", True)
    return F.coalesce(short, long)
