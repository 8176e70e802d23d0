"""Records that mislead the desk: broken references, split spellings and repeated orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.functions.bitmaps import split_by_numbers
from supplydesk.functions.statuses import CANCELLED, is_in
from supplydesk.functions.text import form_trim, name_key, spelling_key

# Fields whose values are typed by hand and counted by.
SPELLED_FIELDS = ("shift", "cdng", "ceh_krs", "brigade", "master", "kust", "skvazhina", "type")

# A quantity with its unit at the end of an item's description.
QUANTITY = r"\s*[—–-]\s*[0-9]+([.,][0-9]+)?\s*\S*\s*$"
# Days within which a second order of an item for a well is taken for a repeat.
REPEAT_DAYS = 7


def _problems(rules: dict[str, Column]) -> Column:
    """The names of the rules that hold."""
    return F.filter(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]), lambda p: p.isNotNull())


def audit_records(r: DataFrame, u: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per problem and record: ``problem``, ``table_name``, ``id``.

    On request lines: ``no_head`` (the request has no line with its own number),
    ``unknown_executor``, ``executor_conflict`` (name and user id disagree),
    ``hidden_new`` (archived before anyone took it) and ``fulfilled_early``.  On
    comments: ``orphan_comment``.  On users: ``shared_username``.  User names
    compare ignoring case and trailing spaces.
    """
    heads = r.where(F.col("id") == F.col("group_id")).select(F.col("id").alias("_head"))
    names = u.where("username is not null").select(name_key(F.col("username")).alias("_name")).distinct()
    by_id = u.select(F.col("id").alias("_uid"), name_key(F.coalesce("username", F.lit(""))).alias("_id_name"))
    executor = F.col("executor")
    lines = (r.select("id", "group_id", "executor", "executor_id", "archived", "status", "actual_time",
                      "date_submitted")
             .join(names, name_key(executor) == F.col("_name"), "left")
             .join(by_id, F.col("executor_id") == F.col("_uid"), "left"))
    judged = lines.select("id", "group_id", _problems({
        "unknown_executor": ~executor.isin("", "0") & F.col("_name").isNull(),
        "executor_conflict": F.col("_id_name") != name_key(F.coalesce(executor, F.lit(""))),
        "hidden_new": F.col("archived") & F.col("status").isin("new", "pending"),
        "fulfilled_early": F.to_date("actual_time") < F.col("date_submitted"),
    }).alias("_found"))
    # A head line without another problem needs no look-up, and lines without a request have nothing to look up.
    asking = judged.where("group_id is not null and (id is distinct from group_id or size(_found) > 0)")
    looked_up = asking.join(heads, F.col("group_id") == F.col("_head"), "left")
    alone = judged.where("group_id is null").withColumn("_head", F.lit(None).cast("long"))
    no_head = F.when(F.col("_head").isNull(), F.array(F.lit("no_head"))).otherwise(F.array().cast("array<string>"))
    on_lines = looked_up.unionByName(alone).select(
        F.explode(F.concat(no_head, "_found")).alias("problem"), F.lit("requests").alias("table_name"), "id")
    commented, _ = split_by_numbers(r.select("id"), {"id": comments.select("position_id")})
    orphans = comments.join(commented.withColumnRenamed("id", "position_id"), "position_id", "left_anti").select(
        F.lit("orphan_comment").alias("problem"), F.lit("comments").alias("table_name"), "id")
    same = Window.partitionBy(name_key(F.col("username")))
    shared = (u.where("username is not null").withColumn("_n", F.count(F.lit(1)).over(same)).where("_n > 1")
              .select(F.lit("shared_username").alias("problem"), F.lit("users").alias("table_name"), "id"))
    return on_lines.unionByName(orphans).unionByName(shared)


def spellings(r: DataFrame, fields: tuple[str, ...] = SPELLED_FIELDS) -> DataFrame:
    """Per field and stored value, its lines ``n`` and the ``canonical`` spelling.

    Values that differ only in case or outer blanks belong together; the
    trimmed spelling with the most lines stands for all, the smaller one on a
    tie.  Blank values become ''.  NULL has no row.
    """
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in fields]))
    counted = (r.select(each.alias("v")).select("v.*").where("spelling is not null")
               .groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("n"))
               .withColumns({"_key": spelling_key(F.col("spelling")), "_trimmed": form_trim(F.col("spelling"))}))
    best = (counted.groupBy("field", "_key", "_trimmed").agg(F.sum("n").alias("_lines"))
            .groupBy("field", "_key")
            .agg(F.min_by("_trimmed", F.struct(-F.col("_lines"), F.col("_trimmed"))).alias("canonical")))
    return counted.join(best, ["field", "_key"]).select("field", "spelling", "n", "canonical")


def with_spellings(r: DataFrame, chosen: DataFrame, fields: tuple[str, ...] = SPELLED_FIELDS) -> DataFrame:
    """The snapshot with each value replaced by its canonical spelling; ``chosen`` comes from ``spellings``."""
    out = r
    for f in fields:
        changed = chosen.where((F.col("field") == f) & (F.col("spelling") != F.col("canonical"))).select(
            F.col("spelling").alias("_old"), F.col("canonical").alias("_new"))
        out = (out.join(changed, F.col(f) == F.col("_old"), "left")
               .withColumn(f, F.coalesce("_new", f)).drop("_old", "_new"))
    return out.select(*r.columns)


def item_key(description: Column) -> Column:
    """The distinct words of an ordered item in alphabetical order, without its quantity."""
    text = F.translate(F.lower(F.regexp_replace(description, QUANTITY, "")), "ё", "е")
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def repeat_orders(r: DataFrame, within: int = REPEAT_DAYS) -> DataFrame:
    """Lines that order an item again for the same well: ``id``, ``repeats_id``, ``days_since``.

    Two lines order the same if pad, well, type and ``item_key`` agree; order of
    words, case, punctuation and quantity don't matter.  A line repeats the first
    line of the same day, or else the last line of the latest earlier day with
    such an order, at most ``within`` days before.  Cancelled lines, undated ones
    and those without a well or an item are left out.  Lines are first reduced to
    one row per order and day, so no order's lines are gathered in one place.
    """
    key = ["kust", "skvazhina", "type", "item"]
    keys = {c: F.coalesce(spelling_key(F.col(c)), F.lit("")) for c in key[:3]}
    lines = (r.where(F.col("date_submitted").isNotNull() & ~is_in(F.col("status"), CANCELLED))
             .select("id", F.col("date_submitted").alias("day"), *[c.alias(n) for n, c in keys.items()],
                     item_key(F.col("description")).alias("item"))
             .where((F.col("skvazhina") != "") & (F.col("item") != "")))
    before = Window.partitionBy(*key).orderBy("day")
    per_day = (lines.groupBy(*key, "day").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .withColumns({"before": F.lag("last").over(before),
                             "gap": F.datediff("day", F.lag("day").over(before))})
               .where((F.col("first") < F.col("last")) | (F.col("gap") <= within)))
    later = F.col("id") != F.col("first")
    return (lines.join(per_day, [*key, "day"]).where(later | (F.col("gap") <= within))
            .select("id", F.when(later, F.col("first")).otherwise(F.col("before")).alias("repeats_id"),
                    F.when(later, F.lit(0)).otherwise(F.col("gap")).alias("days_since")))


# Fields that ``repair_requests`` can change.
REPAIRED_FIELDS = ("group_id", "executor", "executor_id")


def repair_requests(r: DataFrame, u: DataFrame) -> DataFrame:
    """``r`` with the repaired value of each of ``REPAIRED_FIELDS`` in ``new_<field>``.

    A line without a request becomes its own, and a request without a head line
    is numbered by its lowest line, so none merge or split.  A line with an
    assignee's id but no name gets the name.  A name keeps the id if that is one
    of its accounts, else takes its lowest; any other id is removed.  Accounts
    are users with a user name; names compare ignoring case and trailing spaces.
    """
    headless = (r.where(F.col("group_id").isNotNull()).groupBy("group_id")
                .agg(F.min("id").alias("_lowest"), F.max(F.col("id") == F.col("group_id")).alias("_headed"))
                .where(~F.col("_headed")).select(F.col("group_id").alias("_group"), "_lowest"))
    accounts = u.where(F.trim("username") != "")
    by_id = accounts.select(F.col("id").alias("_uid"), F.col("username").alias("_username"))
    by_name = (accounts.groupBy(name_key(F.col("username")).alias("_name"))
               .agg(F.collect_set("id").alias("_ids"), F.min("id").alias("_first")))
    # Only lines of requests without a head are shuffled to find it.
    lost, others = split_by_numbers(r, {"group_id": headless.select("_group")})
    headed = others.withColumn("_lowest", F.lit(None).cast("long"))
    joined = (lost.join(headless, F.col("group_id") == F.col("_group"), "left").drop("_group").unionByName(headed)
              .join(by_id, F.col("executor_id") == F.col("_uid"), "left")
              .join(by_name, name_key(F.col("executor")) == F.col("_name"), "left"))
    unnamed = F.trim(F.coalesce("executor", F.lit(""))).isin("", "0") & F.col("_uid").isNotNull()
    own = F.coalesce(F.array_contains("_ids", F.col("executor_id")), F.lit(False))
    return joined.select(
        *r.columns, F.coalesce("_lowest", "group_id", "id").alias("new_group_id"),
        F.when(unnamed, F.col("_username")).otherwise(F.col("executor")).alias("new_executor"),
        F.when(unnamed | own, F.col("executor_id")).otherwise(F.col("_first")).alias("new_executor_id"))


def repairs(repaired: DataFrame) -> DataFrame:
    """One row per line and changed field, with both values as text."""
    changes = [F.when(~F.col(f).eqNullSafe(F.col(f"new_{f}")), F.struct(
        F.lit(f).alias("field"), F.col(f).cast("string").alias("old_value"), F.col(f"new_{f}").cast("string").alias("new_value")))
        for f in REPAIRED_FIELDS]
    return repaired.select("id", F.explode(F.filter(F.array(*changes), lambda c: c.isNotNull())).alias("c")).select("id", "c.*")
