"""The request list: named views with role visibility, field filters, counts,
search and display forms.

The list and the count shown above it follow different rules, and both
are kept: ``list_predicate`` decides which lines the list shows and
``count_predicate`` which lines the count reports, so the two numbers can
differ exactly as the desk's screens show them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import (CLOSED, FINISHED, LIST_LABELS, REPORT_LABELS, is_in,
                                           not_in, relabel)
from supplydesk.functions.text import contains_ci, like_pattern, name_key
from supplydesk.settings import OVERDUE_DAYS, PAGE_SIZE

# The named views of the list, as (view, role) pairs of the screens.
LIST_VIEWS = ("default", "chief", "archive", "waiting_technologist", "waiting_other", "overdue")

# Text fields the list filters by substring.
TEXT_FILTER_FIELDS = ("shift", "cdng", "ceh_krs", "brigade", "master", "kust", "skvazhina", "type")


def list_predicate(as_of: dt.datetime, view: str | None = None, role: str | None = None,
                   user: str | None = None) -> Column:
    """Which lines the list shows for a view and a viewer.

    Open lines (not closed) unless the view is ``archive`` or ``overdue``;
    ``archive``: closed lines; ``waiting``: for a technologist, assigned open
    lines, for other roles ``new`` or ``pending`` ones; ``overdue``: more than
    10 turnaround days and not cancelled by a technologist; no view for a
    chief: ``new`` lines only.  An executor sees only lines assigned to them
    (names compared ignoring case and trailing spaces).  NULL status fails
    every status test.
    """
    st = F.col("status")
    cond = F.lit(True)
    if view not in ("archive", "overdue"):
        cond = cond & not_in(st, CLOSED)
    if view == "archive":
        cond = cond & is_in(st, CLOSED)
    elif view == "waiting":
        if role == "technologist":
            cond = cond & F.col("executor").isNotNull() & not_in(st, CLOSED)
        else:
            cond = cond & is_in(st, ("new", "pending"))
    elif view == "overdue":
        turnaround = days.turnaround_days(F.col("date_submitted"), F.col("actual_time"), as_of)
        cond = cond & F.coalesce((turnaround > OVERDUE_DAYS) & (st != "отмененная"), F.lit(False))
    elif view is None and role == "chief":
        cond = cond & (st == "new")
    if role == "executor" and user:
        cond = cond & (name_key(F.col("executor")) == user.lower().rstrip(" "))
    return cond


def count_predicate(as_of: dt.datetime, view: str | None = None, role: str | None = None,
                    user: str | None = None) -> Column:
    """Which lines the list's count query counts; its rules differ from the list's.

    Not deleted (and a status present) unless the view is ``deleted``;
    ``archive``: closed; ``waiting``: for a technologist, assigned and not
    finished, else ``new`` or ``pending``; ``overdue``: filed more than 10
    days ago; no view for a technologist: not closed; an executor's own lines.
    """
    st = F.col("status")
    cond = F.lit(True)
    if view != "deleted":
        cond = cond & not_in(st, ("deleted",))
    if view == "archive":
        cond = cond & is_in(st, CLOSED)
    elif view == "waiting":
        if role == "technologist":
            cond = cond & F.col("executor").isNotNull() & not_in(st, FINISHED)
        else:
            cond = cond & is_in(st, ("new", "pending"))
    elif view == "overdue":
        cond = cond & F.coalesce(days.filed_before(F.col("date_submitted"), as_of, OVERDUE_DAYS),
                                 F.lit(False))
    elif view is None and role == "technologist":
        cond = cond & not_in(st, CLOSED)
    if role == "executor" and user:
        cond = cond & (name_key(F.col("executor")) == user.lower().rstrip(" "))
    return cond


# The named views as (view, viewer role) pairs.
NAMED_VIEWS = {
    "default": (None, None),
    "chief": (None, "chief"),
    "archive": ("archive", None),
    "waiting_technologist": ("waiting", "technologist"),
    "waiting_other": ("waiting", "cits"),
    "overdue": ("overdue", None),
}


def list_rules(as_of: dt.datetime) -> dict[str, Column]:
    """Predicate of each named view under the list's rules."""
    return {name: list_predicate(as_of, v, role) for name, (v, role) in NAMED_VIEWS.items()}


def count_rules(as_of: dt.datetime) -> dict[str, Column]:
    """Predicate of each named view under the count query's own rules."""
    return {name: count_predicate(as_of, v, role) for name, (v, role) in NAMED_VIEWS.items()}


def filter_view(r: DataFrame, view: str, as_of: dt.datetime, user: str | None = None,
                role: str | None = None) -> DataFrame:
    """Rows of a named view (``default``, ``chief``, ...) or of a (view, role, user) triple."""
    if view in NAMED_VIEWS:
        v, named_role = NAMED_VIEWS[view]
        return r.where(list_predicate(as_of, v, role or named_role, user))
    return r.where(list_predicate(as_of, view, role, user))


def list_requests(r: DataFrame, as_of: dt.datetime, view: str | None = None,
                  filters: Mapping[str, object] | None = None, role: str | None = None,
                  user: str | None = None, page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of the list, id descending, with row numbers and the cumulative age flags."""
    from supplydesk.operators.lines import with_age_flags
    from supplydesk.operators.numbering import number_page_by_id
    rows = filter_fields(r, filters or {}).where(list_predicate(as_of, view, role, user))
    page_rows = number_page_by_id(rows, (max(page, 1) - 1) * page_size, page_size)
    return with_age_flags(page_rows, as_of, "cumulative")


def count_requests(r: DataFrame, as_of: dt.datetime, view: str | None = None,
                   filters: Mapping[str, object] | None = None, role: str | None = None,
                   user: str | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row: the count query's ``n`` for a view and viewer, and ``pages = ceil(n / size)``."""
    rows = filter_fields(r, filters or {}).where(count_predicate(as_of, view, role, user))
    return rows.agg(F.count(F.lit(1)).alias("n")).withColumn(
        "pages", F.ceil(F.col("n") / page_size).cast("long"))


def list_views(r: DataFrame, as_of: dt.datetime, views=LIST_VIEWS) -> DataFrame:
    """One row per (view, line) that the view lists, for all views in one scan."""
    rules = list_rules(as_of)
    names = F.array(*[F.when(rules[v], F.lit(v)) for v in views])
    return r.withColumn("view", F.explode(F.filter(names, lambda v: v.isNotNull())))


def _counts_by_view(r: DataFrame, rules: dict[str, Column], page_size: int) -> DataFrame:
    """A single global aggregate of one conditional count per view, unpivoted to rows.

    Views with no rows appear with ``n = 0``.
    """
    one = r.agg(*[F.count_if(rules[v]).alias(v) for v in rules])
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("view"), F.col(v).alias("n")) for v in rules])).alias("c"))
    return rows.select("c.view", "c.n", F.ceil(F.col("c.n") / page_size).cast("long").alias("pages"))


def count_views(r: DataFrame, as_of: dt.datetime, page_size: int = PAGE_SIZE) -> DataFrame:
    """Row count and pages per view under the count query's rules."""
    return _counts_by_view(r, count_rules(as_of), page_size)


def count_list_views(r: DataFrame, as_of: dt.datetime, page_size: int = PAGE_SIZE) -> DataFrame:
    """Row count and pages per view under the list's own rules, matching the list."""
    return _counts_by_view(r, list_rules(as_of), page_size)


def filter_fields(r: DataFrame, filters: Mapping[str, str | dt.date | None]) -> DataFrame:
    """AND of the list's optional field filters.

    ``date_from`` / ``date_to`` bound ``date_submitted`` inclusively; the text
    fields match ``%value%`` ignoring case (``%`` and ``_`` in the value stay
    wildcards); ``status`` is an exact match.  A filter given as None or ''
    is ignored; '0' is a real value.  A NULL field fails its filter.
    """
    cond = F.lit(True)
    for key, value in filters.items():
        if value is None or value == "":
            continue
        if key == "date_from":
            cond = cond & (F.col("date_submitted") >= F.lit(value))
        elif key == "date_to":
            cond = cond & (F.col("date_submitted") <= F.lit(value))
        elif key == "status":
            cond = cond & (F.col("status") == F.lit(value))
        elif key in TEXT_FILTER_FIELDS:
            cond = cond & F.coalesce(F.col(key).ilike(like_pattern(str(value))), F.lit(False))
        else:
            raise ValueError(f"unknown filter {key!r}")
    return r.where(cond)


# Fields the free-text search looks in, as displayed.
SEARCH_FIELDS = ("id", "status", "shift", "executor", "brigade", "type")


def search_rows(r: DataFrame, text: str) -> DataFrame:
    """Lines where any of id, status, shift, executor, brigade or type contains ``text``.

    The text is trimmed and matched literally and case-insensitively; an
    empty text keeps every line.
    """
    needle = text.strip(" \t\n\r\x00\x0b")
    if not needle:
        return r
    cond = F.lit(False)
    for field in SEARCH_FIELDS:
        c = F.col(field).cast("string")
        cond = cond | contains_ci(c, needle)
    return r.where(cond)


def display_date(c: Column) -> Column:
    """Date as the list shows it, ``dd.MM.yyyy``; NULL stays NULL."""
    return F.date_format(c, "dd.MM.yyyy")


def localize(r: DataFrame, form: str = "list") -> DataFrame:
    """Display form of request lines.

    ``list``: dates as ``dd.MM.yyyy`` text (timestamps untouched) and the
    list's status labels.  ``report``: the report's status labels, which merge
    near-synonyms; dates stay dates.
    """
    if form == "list":
        return r.withColumns({
            "date_submitted_text": display_date(F.col("date_submitted")),
            "required_date_text": display_date(F.col("required_date")),
            "status_label": relabel(F.col("status"), LIST_LABELS),
        })
    if form == "report":
        return r.withColumn("status_label", relabel(F.col("status"), REPORT_LABELS))
    raise ValueError(f"unknown display form {form!r}")


def filter_columns(rows: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Per-column grid filters: every named column must contain its text, ignoring case.

    Columns are matched on their displayed values (NULL shows as '', so it
    never matches a non-empty filter).
    """
    cond = F.lit(True)
    for column, text in filters.items():
        if text is None or text == "":
            continue
        shown = F.coalesce(F.col(column).cast("string"), F.lit(""))
        cond = cond & F.contains(F.lower(shown), F.lit(text.lower()))
    return rows.where(cond)


def deletion_view(r: DataFrame, kind: str) -> DataFrame:
    """``requested``: deletion asked for and not yet deleted.  ``deleted``: status deleted."""
    if kind == "requested":
        return r.where(F.coalesce(F.col("deletion_request"), F.lit(False))
                       & not_in(F.col("status"), ("deleted",)))
    if kind == "deleted":
        return r.where(F.col("status") == "deleted")
    raise ValueError(f"unknown deletion view {kind!r}")



def viewer_lists(r: DataFrame, u: DataFrame, as_of: dt.datetime, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every viewer's own list: all pages, numbered by id descending, with the count above it.

    One list for each executor's user name, one for all technologists (their
    waiting lines) and one for all chiefs; the last two have the user name ''.
    The count follows its own rules, so it may differ from the rows listed.
    """
    from supplydesk.operators.lines import with_age_flags
    from supplydesk.operators.numbering import number_within_groups
    names = (u.where((F.col("role") == "executor") & (F.trim("username") != ""))
             .groupBy(name_key(F.col("username")).alias("_name")).agg(F.collect_set("username").alias("_names")))
    # Lines without an executor get keys of their own, so they don't meet in one task.
    own = name_key(F.when(F.col("executor") != "", F.col("executor")))
    lines = r.join(names, F.coalesce(own, F.concat(F.lit("line "), F.col("id"))) == F.col("_name"), "left")

    def lists(of_executor: Column, rules: dict[str, Column]) -> Column:
        """The lists that a line is in, by one set of rules."""
        entry = lambda role, name: F.struct(F.lit(role).alias("role"), name.alias("username"))
        shared = [F.when(rules[view], entry(role, F.lit("")))
                  for role, view in (("technologist", "waiting_technologist"), ("chief", "chief"))]
        executors = F.when(of_executor, F.transform("_names", lambda name: entry("executor", name)))
        return F.explode(F.concat(F.coalesce(executors, F.array()), F.array_compact(F.array(*shared)))).alias("list")

    listed = lines.select("id", "date_submitted", lists(list_predicate(as_of, role="executor"), list_rules(as_of))).select(
        "list.*", "id", "date_submitted")
    counts = (lines.select(lists(count_predicate(as_of, role="executor"), count_rules(as_of)))
              .groupBy("list.role", "list.username").agg(F.count(F.lit(1)).alias("total_count")))
    numbered = number_within_groups(listed, ["role", "username"], [F.desc("id")], "row_no")
    total = F.coalesce("total_count", F.lit(0))
    return with_age_flags(numbered, as_of, "cumulative").join(counts, ["role", "username"], "left").select(
        "role", "username", F.ceil(F.col("row_no") / page_size).cast("long").alias("page"), "row_no", "id",
        "age_days", "over10", "over3", total.alias("total_count"),
        F.ceil(total / page_size).cast("long").alias("pages"))
