"""Assignment, status, confirm, cancel and delete actions applied to the requests table.

A whole table of actions is applied to a snapshot at once, giving the
state that executing them one at a time in ``seq`` order would give.

Most actions simply overwrite some columns, but two depend on the state
they meet: ``claim`` acts only on a ``new`` line with no assignee id, and
``cancel_group`` skips lines already ``deleted`` or ``completed``.  Those
guards only look at a small abstract state of the line: its status class
(new / deleted-or-completed / other / NULL) and whether ``executor_id`` is
NULL, eight states in all.  So a run of actions on one line is summarised,
for each of the eight states it might start in, by the state it ends in and
the last value it writes to each column.  Summaries of consecutive runs
compose exactly, which lets the work split two ways:

1. actions are expanded to the lines they hit and grouped by (line, block
   of ``seq``); each group (at most ``seq_block`` actions) is folded into
   its eight-way summary with Spark's higher-order ``aggregate``;
2. per line, the block summaries (one per block the line has actions in)
   are applied in block order to the line's stored values.

A line that receives a large share of all actions is thereby spread over
many tasks in step 1, and step 2 holds only one small summary per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.functions.bitmaps import split_by_numbers
from supplydesk.functions.statuses import PROGRESS_PHRASES, label_map
from supplydesk.functions.text import form_trim
from supplydesk.operators.numbering import number_within_groups

# The twelve action kinds.
KINDS = ("assign_name", "assign_id", "claim", "dispatcher_status", "executor_status",
         "confirm_group", "confirm_line", "cancel_line", "cancel_group", "request_deletion",
         "delete_line", "delete_group")

ASSIGN_KINDS = ("assign_name", "assign_id", "claim")
STATUS_KINDS = ("dispatcher_status", "executor_status")
CONFIRM_KINDS = ("confirm_group", "confirm_line")
CANCEL_KINDS = ("cancel_line", "cancel_group")
DELETE_KINDS = ("request_deletion", "delete_line", "delete_group")

# Roles allowed to perform each kind of action.
ALLOWED_ROLES = {
    "confirm_group": ("technologist",),
    "confirm_line": ("technologist",),
    "cancel_line": ("technologist",),
    "cancel_group": ("technologist",),
    "assign_name": ("chief", "cits"),
    "claim": ("chief", "cits"),
    "dispatcher_status": ("chief", "cits"),
    "assign_id": ("chief", "cits", "admin"),
    "executor_status": ("executor",),
    "request_deletion": ("admin",),
    "delete_line": ("admin",),
    "delete_group": ("admin",),
}

# Statuses that stamp the fulfilment time, per path.
DISPATCHER_STAMPS = ("ready_for_dispatch", "shipped", "completed")
EXECUTOR_STAMPS = ("shipped", "completed", "ready_to_ship")

# Fields describing what one action does to one line, seq first (the fold order).
EFFECT_FIELDS = ("seq", "guard", "new_status", "sets_exec", "new_exec", "sets_eid", "new_eid",
                 "stamps", "at", "archives", "sets_delreq")

# Actions per (line, block) folded in one group; bounds the size of any one group.
SEQ_BLOCK = 100_000
# The same for the status history, which keeps a row for each change while it folds.
HISTORY_BLOCK = 10_000

# Columns an action can change, and so the columns of the result.
STATE_COLUMNS = ("status", "executor", "executor_id", "actual_time", "archived",
                 "deletion_request")


def normalize_changes(raw: DataFrame) -> DataFrame:
    """One row per ``seq``; status trimmed; executors' progress phrases mapped to codes.

    For ``executor_status`` the trimmed phrase maps exactly (other text,
    other capitalisations included, stays as trimmed); other kinds keep the
    trimmed status, '' and NULL included.
    """
    # Rows with equal seq are copies of one delivery, so a hash distinct keeps one of each.
    once = raw.distinct()
    trimmed = form_trim(F.col("status"))
    mapped = F.coalesce(F.try_element_at(label_map(PROGRESS_PHRASES), trimmed), trimmed)
    return once.withColumn(
        "status", F.when(F.col("kind") == "executor_status", mapped).otherwise(trimmed))


def screen_changes(changes: DataFrame, u: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` by the actor's roles.

    The actor's roles are those of the users rows with exactly that user
    name.  ``reason`` is NULL when accepted, ``unknown_actor`` or ``role``.
    Whether the target exists is not checked here.
    """
    roles = u.groupBy("username").agg(F.collect_set("role").alias("_roles"))
    allowed = F.create_map(*[x for kind, rs in ALLOWED_ROLES.items()
                             for x in (F.lit(kind), F.array(*[F.lit(r) for r in rs]))])
    joined = changes.join(roles, changes["actor"] == roles["username"], "left").drop(
        roles["username"])
    may = F.coalesce(F.arrays_overlap(F.col("_roles"),
                                      F.try_element_at(allowed, F.col("kind"))), F.lit(False))
    reason = (F.when(F.col("_roles").isNull(), F.lit("unknown_actor"))
              .when(~may, F.lit("role")))
    return (joined.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()).drop("_roles"))


def _new_status() -> Column:
    kind, status = F.col("kind"), F.col("status")
    return (F.when(kind.isin(*ASSIGN_KINDS), F.lit("pending"))
            .when(kind == "dispatcher_status",
                  F.when(status == "", F.lit("in_work")).otherwise(status))
            .when(kind == "executor_status", status)
            .when(kind.isin(*CONFIRM_KINDS), F.lit("completed"))
            .when(kind == "cancel_line", F.lit("отмененная"))
            .when(kind == "cancel_group", F.lit("deleted"))
            .when(kind == "request_deletion", F.lit("deletion_requested"))
            .when(kind.isin("delete_line", "delete_group"), F.lit("deleted")))


def _effects(expanded: DataFrame) -> DataFrame:
    """Describe each (line, action) by what it writes, as plain columns."""
    kind = F.col("kind")
    new_status = F.col("new_status")
    stamps = (((kind == "dispatcher_status") & new_status.isin(*DISPATCHER_STAMPS))
              | ((kind == "executor_status") & new_status.isin(*EXECUTOR_STAMPS)))
    archives = (((kind == "dispatcher_status") & new_status.isin(*DISPATCHER_STAMPS))
                | kind.isin(*CONFIRM_KINDS) | kind.isin(*CANCEL_KINDS))
    return expanded.select(
        "line_id", F.struct(*[F.col(f"_s_{c}").alias(c) for c in STATE_COLUMNS]).alias("start"),
        "seq",
        F.when(kind == "claim", F.lit(1)).when(kind == "cancel_group", F.lit(2))
        .otherwise(F.lit(0)).alias("guard"),
        "new_status",
        kind.isin(*ASSIGN_KINDS).alias("sets_exec"),
        F.when(kind == "assign_name", F.col("executor"))
        .when(kind == "assign_id",
              F.when(F.col("executor_id") == 0, F.lit("")).otherwise(
                  F.coalesce(F.col("id_name"), F.lit(""))))
        .when(kind == "claim", F.col("actor")).alias("new_exec"),
        kind.isin("assign_id", "claim").alias("sets_eid"),
        F.when(kind == "assign_id", F.col("executor_id"))
        .when(kind == "claim", F.col("actor_uid")).alias("new_eid"),
        F.coalesce(stamps, F.lit(False)).alias("stamps"),
        F.col("at"),
        F.coalesce(archives, F.lit(False)).alias("archives"),
        (kind == "request_deletion").alias("sets_delreq"),
    )


def lines_hit(acts: DataFrame, r: DataFrame) -> DataFrame:
    """One row per (action, line it acts on): the action, ``line_id`` and the line's stored state (``_s_...``).

    Line actions hit their target line if it exists.  ``confirm_group`` hits
    every line of the target line's group (just the target if it has no
    group); ``cancel_group`` the lines whose group or id equals the target,
    each once; ``delete_group`` the lines of the target group.

    Actions that hit only their target take it from a join by id.  Only group
    actions reach the join by group.  Lines that no action can hit are left
    out before they are shuffled for either join.
    """
    state = [F.col(c).alias(f"_s_{c}") for c in STATE_COLUMNS]
    kind, target, group = F.col("kind"), F.col("target_id"), F.col("_t_group")
    named, _ = split_by_numbers(r.select("id", "group_id", *STATE_COLUMNS), {"id": acts.select("target_id")})
    by_id = named.select(F.col("id").alias("line_id"), F.col("group_id").alias("_t_group"), *state)
    targets = acts.join(by_id, target == F.col("line_id"))
    # A group action hits its target alone if the group it asks for does not hold it.
    alone = (F.when(kind == "confirm_group", group.isNull())
             .when(kind == "cancel_group", group.isNull() | (group != target))
             .otherwise(kind != "delete_group"))
    hit_columns = [*acts.columns, "line_id", *[f"_s_{c}" for c in STATE_COLUMNS]]
    single = targets.where(alone).select(*hit_columns)

    by_target = acts.where(kind.isin("cancel_group", "delete_group")).withColumn("_group", target)
    by_line = (targets.where((kind == "confirm_group") & group.isNotNull())
               .select(*acts.columns, group.alias("_group")))
    on_groups = by_target.unionByName(by_line)
    members, _ = split_by_numbers(r.select("id", "group_id", *STATE_COLUMNS), {"group_id": on_groups.select("_group")})
    by_group = members.select(F.col("id").alias("line_id"), F.col("group_id").alias("_group"), *state)
    grouped = on_groups.join(by_group, "_group").select(*hit_columns)
    return single.unionByName(grouped)


def expand_to_lines(changes: DataFrame, r: DataFrame, u: DataFrame) -> DataFrame:
    """What each action does to each line it hits, with the user look-ups it needs.

    Status actions without a status alter nothing and are dropped.  Each row
    carries its line's stored state columns, which the fold starts from.
    """
    kind = F.col("kind")
    hits = lines_hit(changes.where(~(kind.isin(*STATUS_KINDS) & F.col("status").isNull())), r)
    names = u.groupBy("id").agg(F.min("username").alias("id_name"))
    uids = u.groupBy("username").agg(F.min("id").alias("actor_uid"))
    # Only assignments by id need a name; the others get keys of their own, so they don't meet in one task.
    by_id = F.when(kind == "assign_id", F.col("executor_id").cast("string"))
    names = names.select(F.col("id").cast("string").alias("_user"), "id_name")
    hits = (hits.join(names, F.coalesce(by_id, F.concat(F.lit("action "), F.col("seq"))) == F.col("_user"), "left").drop("_user")
            .join(uids, hits["actor"] == uids["username"], "left").drop(uids["username"]))
    return _effects(hits.withColumn("new_status", _new_status()))


# Fold of one line's actions from each of the eight abstract entry states.
_INIT = ("named_struct('cls', CAST(i div 2 AS INT), 'en', i % 2 = 1, "
         "'st_set', false, 'st', CAST(NULL AS STRING), "
         "'ex_set', false, 'ex', CAST(NULL AS STRING), "
         "'eid_set', false, 'eid', CAST(NULL AS BIGINT), "
         "'at_set', false, 'at', CAST(NULL AS TIMESTAMP_NTZ), "
         "'arch', false, 'delreq', false)")
_EFFECTIVE = ("(CASE c.guard WHEN 1 THEN a.cls = 0 AND a.en "
              "WHEN 2 THEN a.cls IN (0, 2) ELSE true END)")
_NEXT_CLS = ("CASE WHEN c.new_status = 'new' THEN 0 "
             "WHEN c.new_status IN ('deleted', 'completed') THEN 1 ELSE 2 END")
_NEXT_EN = "CASE WHEN c.sets_eid THEN c.new_eid IS NULL ELSE a.en END"
_STEP = f"""CASE WHEN {_EFFECTIVE} THEN named_struct(
  'cls', {_NEXT_CLS}, 'en', {_NEXT_EN},
  'st_set', true, 'st', c.new_status,
  'ex_set', a.ex_set OR c.sets_exec, 'ex', CASE WHEN c.sets_exec THEN c.new_exec ELSE a.ex END,
  'eid_set', a.eid_set OR c.sets_eid, 'eid', CASE WHEN c.sets_eid THEN c.new_eid ELSE a.eid END,
  'at_set', a.at_set OR c.stamps, 'at', CASE WHEN c.stamps THEN c.at ELSE a.at END,
  'arch', a.arch OR c.archives, 'delreq', a.delreq OR c.sets_delreq) ELSE a END"""
_BLOCK_SUMMARY = f"transform(sequence(0, 7), i -> aggregate(acts, {_INIT}, (a, c) -> {_STEP}))"

# Applying block summaries, in block order, to a line's stored values.
_START = ("named_struct('status', status, 'executor', executor, 'executor_id', executor_id, "
          "'actual_time', actual_time, 'archived', archived, "
          "'deletion_request', deletion_request, "
          "'cls', CASE WHEN status IS NULL THEN 3 WHEN status = 'new' THEN 0 "
          "WHEN status IN ('deleted', 'completed') THEN 1 ELSE 2 END, "
          "'en', executor_id IS NULL)")
_APPLY = """named_struct(
  'status', CASE WHEN x.st_set THEN x.st ELSE s.status END,
  'executor', CASE WHEN x.ex_set THEN x.ex ELSE s.executor END,
  'executor_id', CASE WHEN x.eid_set THEN x.eid ELSE s.executor_id END,
  'actual_time', CASE WHEN x.at_set THEN x.at ELSE s.actual_time END,
  'archived', CASE WHEN x.arch THEN true ELSE s.archived END,
  'deletion_request', CASE WHEN x.delreq THEN true ELSE s.deletion_request END,
  'cls', x.cls, 'en', x.en)"""
_FINAL = (f"aggregate(blocks, {_START}, (s, b) -> "
          f"transform(array(b.summary[s.cls * 2 + CASE WHEN s.en THEN 1 ELSE 0 END]), "
          f"x -> {_APPLY})[0])")


def _blocks(effects: DataFrame, seq_block: int) -> DataFrame:
    """Per line and block of ``seq``, the line's stored values and the block's actions in order."""
    return (effects.withColumn("block", F.floor(F.col("seq") / seq_block))
            .groupBy("line_id", "block")
            .agg(F.any_value("start").alias("start"),
                 F.array_sort(F.collect_list(F.struct(*EFFECT_FIELDS))).alias("acts")))


def fold_effects(effects: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Final state columns of every line in ``effects`` (rows of ``expand_to_lines``).

    Each effect row carries its line's stored values (``start``), so no
    further join with the snapshot is needed.
    """
    blocks = _blocks(effects, seq_block).select(
        "line_id", "block", "start", F.expr(_BLOCK_SUMMARY).alias("summary"))
    per_line = blocks.groupBy("line_id").agg(
        F.any_value("start").alias("start"),
        F.array_sort(F.collect_list(F.struct("block", "summary"))).alias("blocks"))
    final = per_line.select(F.col("line_id").alias("id"), "start.*", "blocks").select(
        "id", F.expr(_FINAL).alias("f"))
    return final.select("id", *[F.col(f"f.{c}").alias(c) for c in STATE_COLUMNS])


# Replaying one block from the state a line enters it with, noting each change of status.
_HISTORY = f"""aggregate(acts,
  named_struct('cls', entry.cls, 'en', entry.en, 'st', entry.status, 'log', CAST(array() AS
    ARRAY<STRUCT<seq: BIGINT, old_status: STRING, new_status: STRING>>)),
  (a, c) -> CASE WHEN {_EFFECTIVE} THEN named_struct(
    'cls', {_NEXT_CLS}, 'en', {_NEXT_EN}, 'st', c.new_status,
    'log', CASE WHEN c.new_status <=> a.st THEN a.log ELSE concat(a.log, array(named_struct(
      'seq', c.seq, 'old_status', a.st, 'new_status', c.new_status))) END) ELSE a END).log"""


def status_history(r: DataFrame, changes: DataFrame, u: DataFrame,
                   seq_block: int = HISTORY_BLOCK) -> DataFrame:
    """One row per line and action that leaves it with another status than before.

    ``change_no`` numbers a line's rows in ``seq`` order and ``until_at`` is the
    time of its next row.  Each block of a line's actions is replayed on its
    own, from the state that the summaries of the earlier blocks lead to.
    """
    earlier = Window.partitionBy("line_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = (_blocks(expand_to_lines(changes, r, u), seq_block)
               .withColumn("summary", F.expr(_BLOCK_SUMMARY))
               .withColumn("blocks", F.collect_list(F.struct("block", "summary")).over(earlier))
               .select("line_id", "acts", "start.*", "blocks")
               .select("line_id", "acts", F.expr(_FINAL).alias("entry")))
    rows = (entered.select(F.col("line_id").alias("id"), F.explode(F.expr(_HISTORY)).alias("h"))
            .select("id", "h.*").join(changes.select("seq", "at", "actor", "kind"), "seq"))
    numbered = number_within_groups(rows, ["id"], [F.asc("seq")], "change_no")
    following = numbered.select("id", (F.col("change_no") - 1).alias("change_no"), F.col("at").alias("until_at"))
    return numbered.join(following, ["id", "change_no"], "left").select(
        "id", "change_no", "seq", "at", "until_at", "actor", "kind", "old_status", "new_status")


def replay(r: DataFrame, changes: DataFrame, u: DataFrame,
           seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Final values of every line hit by at least one action, actions applied in ``seq`` order.

    ``changes`` are normalised actions (one row per seq); no role screening
    happens here.  Returns ``id`` and the six state columns.
    """
    return fold_effects(expand_to_lines(changes, r, u), seq_block)


def apply_to_snapshot(r: DataFrame, updated: DataFrame) -> DataFrame:
    """The full snapshot with the updated lines' state columns replaced."""
    touched, others = split_by_numbers(r, {"id": updated.select("id")})
    return others.unionByName(apply_to_lines(touched, updated))


def apply_to_lines(r: DataFrame, updated: DataFrame) -> DataFrame:
    """``apply_to_snapshot`` for lines that are mostly updated: all of them take part in the join."""
    upd = updated.select(F.col("id").alias("_uid"),
                         *[F.col(c).alias(f"_u_{c}") for c in STATE_COLUMNS])
    joined = r.join(upd, r["id"] == upd["_uid"], "left")
    hit = F.col("_uid").isNotNull()
    return joined.select(*[
        F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in STATE_COLUMNS
        else F.col(c) for c in r.columns])
