"""Status codes of a request line and the sets and labels built on them.

Near-synonyms (``completed``/``complete``, ``deleted``/``cancelled``/
``отмененная``) behave differently in different screens, so they are never
merged except where a screen merges them (the report labels).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closed lines leave the working list and form the archive.
CLOSED = ("completed", "отмененная")
# Cancelled lines, as the analytics and the report count them.
CANCELLED = ("deleted", "cancelled", "отмененная")
# Finished lines no longer count as anyone's open work.
FINISHED = ("completed", "deleted", "отмененная")

# Status labels of the request list; other codes are shown as they are.
LIST_LABELS = {
    "new": "Новая",
    "pending": "В ожидании",
    "in_progress": "В работе",
    "ready_for_dispatch": "Готово к отправке",
    "shipped": "Отправлено",
    "completed": "Завершена",
    "deleted": "Удалена",
    "отмененная": "Отменена",
}

# Status labels of the period report, which merges near-synonyms.
REPORT_LABELS = {
    "new": "Новая",
    "pending": "В ожидании",
    "in_progress": "В работе",
    "ready_for_dispatch": "Готово к отгрузке",
    "shipped": "Отгружено",
    "completed": "Завершена",
    "complete": "Завершена",
    "deleted": "Отменена",
    "cancelled": "Отменена",
    "отмененная": "Отменена",
}

# Executors' progress phrases as typed in the progress form, and their codes.
PROGRESS_PHRASES = {
    "в работе": "in_progress",
    "нет в наличии": "not_available",
    "готово к отгрузке": "ready_for_dispatch",
    "отгружено": "shipped",
    "исполнено": "awaiting_confirmation",
}


def label_map(mapping: dict[str, str]) -> Column:
    """A literal map column built from a small fixed dictionary."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def relabel(code: Column, mapping: dict[str, str]) -> Column:
    """``mapping[code]`` when the code has a label, else the code itself (NULL stays NULL)."""
    return F.coalesce(F.try_element_at(label_map(mapping), code), code)


def is_in(code: Column, codes: tuple[str, ...]) -> Column:
    """Exact membership; NULL is in no set (the result is false, not NULL)."""
    return F.coalesce(code.isin(*codes), F.lit(False))


def not_in(code: Column, codes: tuple[str, ...]) -> Column:
    """Status present and outside the set, as an SQL ``NOT IN`` filter keeps it."""
    return code.isNotNull() & ~code.isin(*codes)
