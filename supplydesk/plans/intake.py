"""Intake and editing jobs: filing forms, added lines, header edits, inline patches,
and the nightly roll-forward of the requests snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk.functions.bitmaps import number_bitmaps, split_by_numbers
from supplydesk.functions.dates import parse_ru_date
from supplydesk.functions.text import form_trim
from supplydesk.operators import changes as C
from supplydesk.operators import intake as I
from supplydesk.plans.batches import Batches
from supplydesk.plans.change_state import state_dir_for
from supplydesk.plans.descent import Snapshot
from supplydesk.plans.ids import reserve
from supplydesk.plans.sql_common import TRIM_RE
from supplydesk.sources import sinks
from supplydesk.sources.schemas import REQUESTS
from supplydesk.sources.tables import load_table

# Columns of a filed line as the intake reports it.
FILED_COLUMNS = ("id", "group_id", "seq", "position", "created_by", "date_submitted", "shift",
                 "cdng", "ceh_krs", "brigade", "master", "kust", "skvazhina", "type",
                 "description", "required_date", "required_time", "status")


def normalize_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw filing forms cleaned into typed candidate lines."""
    return I.normalize_submissions(load_table(spark, tables_dir, "submissions"))


# Form white space as a regular-expression class, and the trim built on it.
_WS = r"[ \t\n\r\x00\x0b]"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ru_date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({x}, '%d.%m.%Y') AS DATE) END")


def _iso_date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _time_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}:[0-9]{{2}}$') "
            f"THEN lpad(split_part({x}, ':', 1), 2, '0') || ':' || split_part({x}, ':', 2) "
            f"|| ':00' END")


_HEADER_TRIMS = ", ".join(f"{_trim_sql(c)} AS {c}" for c in I.FORM_TEXT_FIELDS)

NORMALIZE_SUBMISSIONS_SQL = f"""WITH f AS (SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
l AS (SELECT f.*, g.i AS position, f.positions[g.i] AS p
      FROM f, LATERAL (SELECT unnest(generate_series(1, len(f.positions))) AS i) g)
SELECT seq, CAST(position AS INTEGER) AS position, created_by,
  {_ru_date_sql(_trim_sql('date_submitted'))} AS date_submitted, {_HEADER_TRIMS},
  {_trim_sql('p.type')} AS type, {_trim_sql('p.description')} AS description,
  {_iso_date_sql(_trim_sql('p.required_date'))} AS required_date,
  {_time_sql(_trim_sql('p.required_time'))} AS required_time
FROM l
WHERE NOT (coalesce({_trim_sql('p.type')}, '') = '' AND coalesce({_trim_sql('p.description')}, '') = '')"""


def append_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one new line per cleaned position and write the new requests snapshot.

    Returns the new lines as written.
    """
    r = load_table(spark, tables_dir, "requests")
    forms = load_table(spark, tables_dir, "submissions")
    cleaned = I.normalize_submissions(forms)
    new = I.append_requests(r, cleaned, reserve(spark, "requests", _highest_id(r), cleaned.count()))
    target = sinks.output_dir(spark, "append_requests", out_dir)
    sinks.write_parquet(new, f"{target}/new_lines")
    written = spark.read.parquet(f"{target}/new_lines")
    snapshot = Snapshot(spark, r)
    snapshot.write_next(r.unionByName(written.select(*REQUESTS.fieldNames())), target, "append_requests",
                        {"submissions": number_bitmaps(forms)},
                        filed=snapshot.record.get("filed", []) + [f"{target}/new_lines"])
    return written.select("id", "group_id", "seq", "position", "created_by", "date_submitted",
                          "shift", "brigade", "type", "description", "required_date",
                          "required_time", "status", "archived")


APPEND_REQUESTS_SQL = f"""WITH n AS ({NORMALIZE_SUBMISSIONS_SQL})
SELECT (SELECT max(id) FROM requests) + row_number() OVER (ORDER BY seq, position) AS id,
  (SELECT max(id) FROM requests) + row_number() OVER (ORDER BY seq, position) AS group_id,
  seq, position, created_by, date_submitted, shift, brigade, type, description, required_date,
  required_time, 'new' AS status, false AS archived
FROM n"""


def append_group_lines(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Add lines to existing requests and write the new requests snapshot; returns the new lines."""
    r = load_table(spark, tables_dir, "requests")
    added = load_table(spark, tables_dir, "added_lines")
    new, skipped = I.append_group_lines(r, added, reserve(spark, "requests", _highest_id(r), added.count()))
    target = sinks.output_dir(spark, "append_group_lines", out_dir)
    sinks.write_parquet(skipped, f"{target}/skipped")
    sinks.write_parquet(new, f"{target}/new_lines")
    written = spark.read.parquet(f"{target}/new_lines")
    Snapshot(spark, r).write_next(r.unionByName(written.select(*REQUESTS.fieldNames())), target, "append_group_lines",
                                  {"added_lines": number_bitmaps(added)})
    return written.select("id", "group_id", "seq", "type", "description", "date_submitted",
                          "shift", "kust", "required_date", "required_time", "created_by",
                          "status")


APPEND_GROUP_LINES_SQL = """WITH h AS (
  SELECT * FROM requests WHERE group_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY id) = 1),
k AS (SELECT a.seq, a.group_id, a.type, a.description, h.date_submitted, h.shift, h.kust,
             h.required_date, h.required_time
      FROM added_lines a JOIN h ON h.group_id = a.group_id)
SELECT (SELECT max(id) FROM requests) + row_number() OVER (ORDER BY seq) AS id, group_id, seq,
  type, description, date_submitted, shift, kust, required_date, required_time,
  CAST(NULL AS VARCHAR) AS created_by, 'new' AS status
FROM k"""


def update_headers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the request-edit forms and write the new snapshot; returns the edited lines."""
    r = load_table(spark, tables_dir, "requests")
    edits = load_table(spark, tables_dir, "header_edits")
    snapshot, edited, skipped = I.update_headers(r, edits)
    target = sinks.output_dir(spark, "update_headers", out_dir)
    sinks.write_parquet(skipped, f"{target}/skipped")
    sinks.write_parquet(edited, f"{target}/edited_lines")
    Snapshot(spark, r).write_next(snapshot, target, "update_headers", {"header_edits": number_bitmaps(edits)})
    return spark.read.parquet(f"{target}/edited_lines").select(
        "id", "group_id", "date_submitted", *I.FORM_TEXT_FIELDS, "required_date",
        "required_time", "type", "description")


UPDATE_HEADERS_SQL = f"""WITH e AS (SELECT * FROM header_edits
  QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY seq DESC) = 1),
h AS (SELECT group_id, min(id) AS head FROM requests WHERE group_id IS NOT NULL GROUP BY 1)
SELECT r.id, r.group_id, {_iso_date_sql('e.date_submitted')} AS date_submitted,
  e.shift, e.cdng, e.ceh_krs, e.brigade, e.master, e.kust, e.skvazhina,
  {_iso_date_sql('e.required_date')} AS required_date,
  {_time_sql('e.required_time')} AS required_time,
  CASE WHEN r.id = h.head THEN e.type ELSE r.type END AS type,
  CASE WHEN r.id = h.head THEN e.description ELSE r.description END AS description
FROM requests r JOIN e ON e.group_id = r.group_id JOIN h ON h.group_id = r.group_id"""


def patch_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply inline field edits: write the new snapshot and the ignored patches with reasons.

    Returns the winning edit per (line, field) with the value as stored.
    """
    r = load_table(spark, tables_dir, "requests")
    patches = load_table(spark, tables_dir, "field_patches")
    screened = I.screen_patches(r, patches)
    target = sinks.output_dir(spark, "patch_fields", out_dir)
    sinks.write_parquet(screened.where(F.col("reason").isNotNull()), f"{target}/ignored")
    sinks.write_parquet(I.latest_patches(screened), f"{target}/applied")
    winners = spark.read.parquet(f"{target}/applied")
    Snapshot(spark, r).write_next(I.patch_fields(r, winners), target, "patch_fields",
                                  {"field_patches": number_bitmaps(patches)})
    return winners.select("id", "field", "value", "seq")


_PATCH_TIME_SQL = ("CASE WHEN regexp_matches(value, '^[0-9]{1,2}:[0-9]{2}$') "
                   "THEN lpad(split_part(value, ':', 1), 2, '0') || ':' || split_part(value, ':', 2)"
                   " || ':00' WHEN regexp_matches(value, '^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$') "
                   "THEN lpad(split_part(value, ':', 1), 2, '0') || ':' || split_part(value, ':', 2)"
                   " || ':' || split_part(value, ':', 3) END")

PATCH_FIELDS_SQL = f"""WITH p AS (SELECT DISTINCT seq, id,
        regexp_replace(field, {TRIM_RE}, '', 'g') AS field,
        regexp_replace(value, {TRIM_RE}, '', 'g') AS value FROM field_patches),
v AS (SELECT id, field, seq,
        CASE WHEN field IN ('date_submitted', 'required_date')
               THEN strftime({_ru_date_sql('value')}, '%Y-%m-%d')
             WHEN field = 'required_time' THEN {_PATCH_TIME_SQL}
             ELSE value END AS stored
      FROM p WHERE field IN ('date_submitted', 'shift', 'cdng', 'ceh_krs', 'brigade', 'master',
                             'kust', 'skvazhina', 'required_date', 'required_time', 'type',
                             'description', 'note')
        AND value IS NOT NULL AND id IN (SELECT id FROM requests))
SELECT id, field, stored AS value, seq FROM v WHERE stored IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY seq DESC) = 1"""


def _highest_id(*tables: DataFrame | None) -> int:
    return max([t.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for t in tables if t is not None], default=0)


def file_requests(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Nightly intake of filing forms, restartable.

    Repeated forms count once; a form whose filing date does not parse is
    quarantined and files nothing; every other kept position becomes one new
    line.  Each run adds a batch with the quarantine, the new lines and the new
    requests snapshot (old rows plus every line filed so far).  A rerun skips
    forms already handled over the same snapshot, also a copy of it, and those
    whose lines a new snapshot holds.  Returns every line filed so far that is
    in the snapshot or goes into the next one.
    """
    r = load_table(spark, tables_dir, "requests")
    snapshot = Snapshot(spark, r)
    state = Batches(spark, f"{state_dir_for(spark, 'file_requests', tables_dir, state_dir)}/snapshot-{snapshot.id}")
    forms = load_table(spark, tables_dir, "submissions").dropDuplicates(["seq"])
    forms = state.unhandled(snapshot.not_held(forms, "submissions"))
    in_snapshot = snapshot.record.get("filed", [])
    if not forms.isEmpty():
        name = state.new_name()
        ok = parse_ru_date(form_trim(F.col("date_submitted"))).isNotNull()
        state.add(forms.where(~ok).withColumn("reason", F.lit("unparseable_date")), "quarantine", name)
        cleaned = I.normalize_submissions(forms.where(ok))
        after = reserve(spark, "requests", _highest_id(r, state.read("new_lines")), cleaned.count())
        state.add(I.append_requests(r, cleaned, after), "new_lines", name)
        state.mark_handled(forms, name)
        filed = state.read("new_lines", extra=name)
        rows = r if filed is None else r.unionByName(filed.select(*REQUESTS.fieldNames()))
        snapshot.write_next(rows, f"{state.path}/snapshots/{name}", "file_requests",
                            {"submissions": state.handled(extra=name)},
                            filed=in_snapshot + _written(spark, state, [*state.names, name]))
        if not state.commit(name):
            raise RuntimeError(f"another run has filed forms in {state.path}; run the job again")
    folders = in_snapshot + _written(spark, state, state.names)
    if not folders:
        return I.append_requests(r, I.normalize_submissions(forms.limit(0))).select(*FILED_COLUMNS)
    return spark.read.parquet(*folders).select(*FILED_COLUMNS)


def _written(spark: SparkSession, state: Batches, names: list[str]) -> list[str]:
    """Folders with the new lines of these batches; a batch may have none."""
    folders = [f"{state.path}/new_lines/batch={n}" for n in names]
    return [f for f in folders if sinks.exists(spark, f)]


FILE_REQUESTS_SQL = f"""WITH n AS ({NORMALIZE_SUBMISSIONS_SQL}), k AS (SELECT * FROM n WHERE date_submitted IS NOT NULL)
SELECT (SELECT max(id) FROM requests) + row_number() OVER (ORDER BY seq, position) AS id,
  (SELECT max(id) FROM requests) + row_number() OVER (ORDER BY seq, position) AS group_id,
  seq, position, created_by, date_submitted, shift, cdng, ceh_krs, brigade, master, kust,
  skvazhina, type, description, required_date, required_time, 'new' AS status
FROM k"""


def nightly_rollforward(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The next requests snapshot from the current one and one day's raw inputs.

    In order, each on the result of the one before: filings, added lines,
    header edits, inline patches, then the accepted actions (whose targets
    match only lines that existed before the run).  Inputs that the snapshot
    holds already are left out.  Writes the new snapshot
    to a new folder next to the rejected inputs with their reasons; the
    input snapshot is never touched.  Returns the new snapshot as written.
    """
    r0 = load_table(spark, tables_dir, "requests")
    u = load_table(spark, tables_dir, "users")
    target = sinks.output_dir(spark, "nightly_rollforward", out_dir)
    snapshot = Snapshot(spark, r0)
    logs = ("submissions", "added_lines", "header_edits", "field_patches", "request_changes")
    day = {log: snapshot.not_held(load_table(spark, tables_dir, log), log) for log in logs}

    forms = day["submissions"].dropDuplicates(["seq"])
    cleaned = I.normalize_submissions(forms)
    sinks.write_parquet(forms.join(cleaned.select("seq"), "seq", "left_anti")
                        .withColumn("reason", F.lit("no_positions")), f"{target}/rejected/forms")
    # Only the new lines are materialised between steps; the full snapshot is written once.
    cols = REQUESTS.fieldNames()
    highest = _highest_id(r0)
    after = reserve(spark, "requests", highest, cleaned.count())
    sinks.write_parquet(I.append_requests(r0, cleaned, after).select(*cols), f"{target}/new_lines/filed")
    filed = spark.read.schema(REQUESTS).parquet(f"{target}/new_lines/filed")
    r1 = r0.unionByName(filed)

    after = reserve(spark, "requests", max(highest, _highest_id(filed)), day["added_lines"].count())
    added, skipped_lines = I.append_group_lines(r1, day["added_lines"], after)
    sinks.write_parquet(skipped_lines, f"{target}/rejected/added_lines")
    sinks.write_parquet(added.select(*cols), f"{target}/new_lines/added")
    r2 = r1.unionByName(spark.read.schema(REQUESTS).parquet(f"{target}/new_lines/added"))

    # Edits leave ids alone, so the lines before them tell which ids exist.
    screened = I.screen_patches(r2, day["field_patches"])
    sinks.write_parquet(screened, f"{target}/screened_patches")
    screened = spark.read.parquet(f"{target}/screened_patches")
    sinks.write_parquet(screened.where(F.col("reason").isNotNull()), f"{target}/rejected/patches")
    sinks.write_parquet(I.latest_patches(screened), f"{target}/applied_patches")
    patches = spark.read.parquet(f"{target}/applied_patches")

    actions = C.screen_changes(C.normalize_changes(day["request_changes"]), u)
    sinks.write_parquet(actions.where(~F.col("accepted")).drop("accepted"),
                        f"{target}/rejected/actions")
    accepted = actions.where("accepted").drop("accepted", "reason")
    sinks.write_parquet(C.fold_effects(C.expand_to_lines(accepted, r0, u)),
                        f"{target}/action_results")
    updated = spark.read.parquet(f"{target}/action_results")

    # Lines that no edit, patch or action concerns go straight into the new snapshot.
    changing, others = split_by_numbers(r2, {"group_id": day["header_edits"].select("group_id"),
                                             "id": patches.select("id").unionByName(updated.select("id"))})
    r3, _, skipped_edits = I.update_headers_of(changing, day["header_edits"])
    sinks.write_parquet(skipped_edits, f"{target}/rejected/header_edits")
    changed = C.apply_to_lines(I.patch_fields_of(r3, patches), updated)
    written = snapshot.write_next(others.unionByName(changed).select(*cols), target, "nightly_rollforward",
                                  {log: number_bitmaps(rows) for log, rows in day.items()})
    return spark.read.parquet(written)
