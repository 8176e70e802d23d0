"""Filing and editing request lines: raw forms cleaned, appended and applied.

Every new line gets an id after the current largest one, allocated without
gaps by ``number_rows`` in the order the forms define, and existing lines
are never rewritten by an append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.functions.bitmaps import split_by_numbers
from supplydesk.functions.dates import (parse_edit_time, parse_form_time, parse_iso_date,
                                        parse_ru_date)
from supplydesk.functions.text import form_trim
from supplydesk.operators.numbering import number_rows
from supplydesk.sources.schemas import HEADER_FIELDS, REQUESTS

# Header text fields of a filing form (the filing date is parsed separately).
FORM_TEXT_FIELDS = ("shift", "cdng", "ceh_krs", "brigade", "master", "kust", "skvazhina")

# Fields an inline edit may change.
PATCHABLE_FIELDS = HEADER_FIELDS + ("type", "description", "note")
PATCH_DATE_FIELDS = ("date_submitted", "required_date")


def normalize_submissions(raw: DataFrame) -> DataFrame:
    """One typed candidate line per submitted position.

    Repeated forms (same seq) count once.  Texts are trimmed of form white
    space; positions whose type and description are both blank are dropped
    (``position`` is the 1-based place in the form, counted before dropping).
    The filing date parses ``d.M.yyyy``, the due date ``yyyy-MM-dd``, the due
    time ``H:mm`` / ``HH:mm`` to ``HH:mm:00``; anything else gives NULL.
    """
    forms = raw.dropDuplicates(["seq"])
    lines = forms.select(
        "seq", "created_by", "date_submitted", *FORM_TEXT_FIELDS,
        F.posexplode("positions").alias("pos0", "p"))
    blank_type = F.coalesce(form_trim(F.col("p.type")), F.lit("")) == ""
    blank_desc = F.coalesce(form_trim(F.col("p.description")), F.lit("")) == ""
    return lines.where(~(blank_type & blank_desc)).select(
        "seq", (F.col("pos0") + 1).cast("int").alias("position"), "created_by",
        parse_ru_date(form_trim(F.col("date_submitted"))).alias("date_submitted"),
        *[form_trim(F.col(c)).alias(c) for c in FORM_TEXT_FIELDS],
        form_trim(F.col("p.type")).alias("type"),
        form_trim(F.col("p.description")).alias("description"),
        parse_iso_date(form_trim(F.col("p.required_date"))).alias("required_date"),
        parse_form_time(form_trim(F.col("p.required_time"))).alias("required_time"),
    )


def _after(r: DataFrame, after: int | None):
    """``after``, or ``max(id)`` of a table as a scalar subquery (0 for an empty table)."""
    return F.coalesce(r.agg(F.max("id")).scalar(), F.lit(0)) if after is None else F.lit(after).cast("long")


def _as_request_rows(df: DataFrame) -> DataFrame:
    """Pad to the requests schema: missing columns NULL, columns typed and ordered."""
    cols = []
    for f in REQUESTS.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    extra = [c for c in df.columns if c not in REQUESTS.fieldNames()]
    return df.select(*cols, *extra)


def append_requests(r: DataFrame, cleaned: DataFrame, after: int | None = None) -> DataFrame:
    """New ``new`` lines for cleaned positions, ids after ``max(r.id)`` in (seq, position) order.

    Ids follow ``after`` instead where it is given.  Each line is its own group (``group_id = id``), even lines of one form.
    Returns the new rows only, with ``seq`` and ``position`` kept.
    """
    numbered = number_rows(cleaned, [F.asc("seq"), F.asc("position")], "_n")
    new = numbered.withColumn("id", _after(r, after) + F.col("_n")).drop("_n").withColumns({
        "group_id": F.col("id"), "status": F.lit("new"), "archived": F.lit(False),
        "deletion_request": F.lit(False)})
    return _as_request_rows(new)


def group_heads_values(r: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per group, the header fields of its lowest-id line (a ``min_by`` aggregate).

    With ``groups`` (a table of group ids) only those groups are aggregated.
    """
    if groups is not None:
        keys = groups.select("group_id").where(F.col("group_id").isNotNull()).distinct()
        r = split_by_numbers(r, {"group_id": keys})[0].join(keys, "group_id", "left_semi")
    return (r.where(F.col("group_id").isNotNull()).groupBy("group_id")
            .agg(F.min_by(F.struct(*HEADER_FIELDS), F.col("id")).alias("h"))
            .select("group_id", "h.*"))


def append_group_lines(r: DataFrame, added: DataFrame, after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines added to existing requests, inheriting the header of the group's lowest-id line.

    Returns ``(new_rows, skipped)``: new rows get ids after ``max(r.id)`` (or
    ``after``) in seq order, type and description as given, no author, status ``new``; rows of
    unknown groups are skipped.
    """
    heads = group_heads_values(r, added)
    kept = added.join(heads, "group_id", "inner")
    skipped = added.join(heads.select("group_id"), "group_id", "left_anti").withColumn(
        "reason", F.lit("unknown_group"))
    numbered = number_rows(kept, [F.asc("seq")], "_n")
    new = numbered.withColumn("id", _after(r, after) + F.col("_n")).drop("_n").withColumns({
        "created_by": F.lit(None).cast("string"), "status": F.lit("new"),
        "archived": F.lit(False), "deletion_request": F.lit(False)})
    return _as_request_rows(new), skipped


def latest_edits(edits: DataFrame, key: str) -> DataFrame:
    """The edit with the highest seq per key (map-side ``max_by``)."""
    cols = [c for c in edits.columns if c != key]
    return (edits.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("e"))
            .select(key, "e.*"))


def update_headers(r: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the latest request-edit form per group.

    Every line of the group gets the ten header fields (dates ``yyyy-MM-dd``,
    time ``HH:mm`` to ``HH:mm:00``, '' or invalid giving NULL); only the
    group's lowest-id line also gets type and description.  Returns
    ``(snapshot, edited_lines, skipped_edits)``.
    """
    named, others = split_by_numbers(r, {"group_id": edits.select("group_id")})
    changed, edited, skipped = update_headers_of(named, edits)
    return others.unionByName(changed), edited, skipped


def update_headers_of(r: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``update_headers`` for lines that are mostly edited: all of them take part in the join."""
    e = latest_edits(edits, "group_id")
    typed = e.select(
        F.col("group_id").alias("_g"),
        parse_iso_date(F.col("date_submitted")).alias("_date_submitted"),
        *[F.col(c).alias(f"_{c}") for c in FORM_TEXT_FIELDS],
        parse_iso_date(F.col("required_date")).alias("_required_date"),
        parse_form_time(F.col("required_time")).alias("_required_time"),
        F.col("type").alias("_type"), F.col("description").alias("_description"))
    edited = e.select("group_id").where(F.col("group_id").isNotNull())
    heads = (r.join(edited, "group_id", "left_semi").groupBy("group_id")
             .agg(F.min("id").alias("_head")))
    typed = typed.join(heads, typed["_g"] == heads["group_id"], "inner").drop("group_id")
    joined = r.join(typed, r["group_id"] == typed["_g"], "left")
    hit = F.col("_g").isNotNull()
    head = hit & (F.col("id") == F.col("_head"))
    out = []
    for c in r.columns:
        if c in HEADER_FIELDS:
            out.append(F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        elif c in ("type", "description"):
            out.append(F.when(head, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    snapshot = joined.select(*out, hit.alias("_edited"))
    skipped = edits.join(heads, "group_id", "left_anti").withColumn(
        "reason", F.lit("unknown_group"))
    return snapshot.drop("_edited"), snapshot.where("_edited").drop("_edited"), skipped


def screen_patches(r: DataFrame, patches: DataFrame,
                   allowed: tuple[str, ...] = PATCHABLE_FIELDS) -> DataFrame:
    """Every distinct patch with its stored text ``stored`` and, if ignored, ``reason``.

    Field names and values are trimmed first.  Ignored: fields outside the editable set, NULL values, dates that do not
    parse ``d.M.yyyy``, times that are not ``H:mm`` / ``H:mm:ss``, and
    unknown line ids.
    """
    once = patches.dropDuplicates(["seq"]).withColumns({c: form_trim(F.col(c)) for c in ("field", "value")})
    field, value = F.col("field"), F.col("value")
    stored = (F.when(field.isin(*PATCH_DATE_FIELDS),
                     F.date_format(parse_ru_date(value), "yyyy-MM-dd"))
              .when(field == "required_time", parse_edit_time(value))
              .otherwise(value))
    named, _ = split_by_numbers(r.select("id"), {"id": patches.select("id")})
    known = named.withColumn("_known", F.lit(True))
    checked = once.join(known, "id", "left").withColumn("stored", stored)
    reason = (F.when(~field.isin(*allowed), F.lit("field_not_editable"))
              .when(value.isNull(), F.lit("null_value"))
              .when(F.col("stored").isNull(), F.lit("invalid_value"))
              .when(F.col("_known").isNull(), F.lit("unknown_line")))
    return checked.withColumn("reason", reason).drop("_known")


def latest_patches(screened: DataFrame) -> DataFrame:
    """Per (line, field), the valid patch with the highest seq: ``(id, field, value, seq)``."""
    valid = screened.where(F.col("reason").isNull())
    return (valid.groupBy("id", "field")
            .agg(F.max_by(F.struct("stored", "seq"), F.col("seq")).alias("w"))
            .select("id", "field", F.col("w.stored").alias("value"), F.col("w.seq").alias("seq")))


def patch_fields(r: DataFrame, winners: DataFrame) -> DataFrame:
    """The snapshot with each line's winning patches applied (dates and times typed)."""
    patched, others = split_by_numbers(r, {"id": winners.select("id")})
    return others.unionByName(patch_fields_of(patched, winners))


def patch_fields_of(r: DataFrame, winners: DataFrame) -> DataFrame:
    """``patch_fields`` for lines that are mostly patched: all of them take part in the join."""
    wide = winners.groupBy("id").agg(*[
        F.max(F.when(F.col("field") == f, F.struct(F.lit(True).alias("set"),
                                                   F.col("value").alias("v")))).alias(f"_p_{f}")
        for f in PATCHABLE_FIELDS])
    joined = r.join(wide.withColumnRenamed("id", "_pid"),
                    r["id"] == F.col("_pid"), "left")
    out = []
    for c in r.columns:
        if c in PATCHABLE_FIELDS:
            v = F.col(f"_p_{c}.v")
            if c in PATCH_DATE_FIELDS:
                v = F.to_date(v)
            out.append(F.when(F.col(f"_p_{c}.set"), v).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
