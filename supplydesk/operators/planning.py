"""Lists that the desk plans its work by: material still to deliver, lines to chase and likely assignees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.functions import days
from supplydesk.functions.statuses import CANCELLED, is_in, not_in
from supplydesk.functions.text import name_key, spelling_key
from supplydesk.operators.changes import apply_to_snapshot, lines_hit, replay
from supplydesk.operators.trends import DONE
from supplydesk.settings import OVERDUE_DAYS

# Statuses of lines that need no more work.
SETTLED = DONE + CANCELLED
# What is asked for, how many and in which unit, as in "долото 124 мм — 130 шт".
AMOUNT = r"(?s)^(.*?) — ([0-9]{1,9}) ([^ \t\r\n]+)"

# Assignees suggested for a line.
SUGGESTIONS = 3
# Weight of the whole desk's habits against those of a line's own shop, in lines.
DESK_WEIGHT = 200


def supply_plan(r: DataFrame) -> DataFrame:
    """Deliveries not yet made, per due week, item and unit: number of lines and total quantity.

    Item, quantity and unit are read from the description.  Without an amount
    the whole description is the item, and unit and quantity are NULL.
    """
    waiting = r.where((spelling_key(F.col("type")) == "завоз") & F.col("actual_time").isNull() & ~is_in(F.col("status"), SETTLED))
    part = lambda i: F.regexp_extract("description", AMOUNT, i)
    has_amount = F.coalesce(part(3) != "", F.lit(False))
    return (waiting.select(
        F.to_date(F.date_trunc("week", "required_date")).alias("week_start"),
        F.coalesce(spelling_key(F.when(has_amount, part(1)).otherwise(F.col("description"))), F.lit("")).alias("item"),
        F.when(has_amount, F.rtrim(F.lower(part(3)), F.lit("."))).alias("unit"),
        F.when(has_amount, part(2)).cast("long").alias("amount"))
        .groupBy("week_start", "item", "unit").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("quantity")))


def stalled_requests(r: DataFrame, accepted: DataFrame, u: DataFrame, posts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open lines on which nothing has happened for more than ten days, as the accepted actions leave them.

    Signs of life are the filing, every accepted action on the line or its
    group, even one that altered nothing, and its ``posts`` (``id`` of the line
    and ``at``).  Signs after ``as_of`` don't count; lines without any are left out.
    """
    acts = lines_hit(accepted, r).select(F.col("line_id").alias("id"), "at")
    signs = (acts.unionByName(posts.select("id", "at")).where(F.col("at") <= F.lit(as_of).cast("timestamp_ntz"))
             .groupBy("id").agg(F.max("at").alias("last")))
    today = days.today_lit(as_of)
    filed = F.when(F.col("date_submitted") <= today, F.col("date_submitted").cast("timestamp_ntz"))
    return (apply_to_snapshot(r, replay(r, accepted, u)).where(not_in(F.col("status"), SETTLED))
            .join(signs, "id", "left")
            .select("id", "status", "executor", F.greatest(filed, "last").alias("last_sign"))
            .withColumn("idle_days", F.datediff(today, F.to_date("last_sign"))).where(F.col("idle_days") > OVERDUE_DAYS))


def _best(rows: DataFrame, keys: list[str], score: Column) -> DataFrame:
    """The best few executors of each key, ties to the smaller name."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(score.desc(), "executor"))
    return rows.withColumn("place", place).where(F.col("place") <= SUGGESTIONS)


def _in_order(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The executors of each key as one array."""
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "executor"))).alias(name))


def suggest_executors(r: DataFrame, u: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Three executors for every new line without an assignee, by who got the lines of its shop before.

    Shops with few lines follow the habits of the whole desk.  ``line_set`` is
    ``waiting`` for these lines.  As a test, the lines filed in the clock's
    month that have an executor are in the set ``test``, and their suggestions
    are learned from the lines filed before that month.
    """
    month = as_of.date().replace(day=1)
    after = (month + dt.timedelta(days=32)).replace(day=1)
    people = (u.where((F.col("role") == "executor") & (F.trim("username") != ""))
              .groupBy(name_key(F.col("username")).alias("name")).agg(F.min("username").alias("executor")))
    lines = r.select("id", F.coalesce(spelling_key(F.col("cdng")), F.lit("")).alias("shop"), F.col("date_submitted").alias("filed"),
                     name_key(F.col("executor")).alias("name"), (
        (F.col("status") == "new") & ~F.col("archived") & (F.coalesce("executor", F.lit("")).isin("", "0"))
        & (F.coalesce("executor_id", F.lit(0)) == 0)).alias("waiting"))
    given = lines.join(people, "name")

    learned_by = F.array_compact(F.array(F.when(F.col("filed") < F.lit(month), F.lit("test")),
                                         F.when(F.col("filed") <= days.today_lit(as_of), F.lit("waiting"))))
    in_shop = (given.select("shop", "executor", F.explode(learned_by).alias("line_set"))
               .groupBy("line_set", "shop", "executor").agg(F.count(F.lit(1)).alias("n")))
    totals = in_shop.groupBy("line_set").agg(F.sum("n").alias("all_lines"))
    desk = (people.select("executor", F.explode(F.array(F.lit("test"), F.lit("waiting"))).alias("line_set"))
            .join(in_shop.groupBy("line_set", "executor").agg(F.sum("n").alias("own_lines")), ["line_set", "executor"], "left")
            .join(totals, "line_set", "left")
            .select("line_set", "executor", F.coalesce(F.col("own_lines") / F.col("all_lines"), F.lit(0.0)).alias("share")))
    desk_best = _best(desk, ["line_set"], F.col("share"))

    # Of those without a line in the shop, only the desk's best can be among the shop's best.
    others = in_shop.select("line_set", "shop").distinct().join(F.broadcast(desk_best), "line_set")
    scored = (in_shop.join(desk, ["line_set", "executor"]).select("line_set", "shop", "executor", "n", "share")
              .unionByName(others.select("line_set", "shop", "executor", F.lit(0).cast("long").alias("n"), "share"))
              .groupBy("line_set", "shop", "executor").agg((F.sum("n") + DESK_WEIGHT * F.max("share")).alias("score")))
    shop_best = _in_order(_best(scored, ["line_set", "shop"], F.col("score")), ["line_set", "shop"], "by_shop")

    tested = given.where((F.col("filed") >= F.lit(month)) & (F.col("filed") < F.lit(after)))
    wanted = (tested.select("id", "shop", F.lit("test").alias("line_set"))
              .unionByName(lines.where("waiting").select("id", "shop", F.lit("waiting").alias("line_set"))))
    return (wanted.join(shop_best, ["line_set", "shop"], "left")
            .join(F.broadcast(_in_order(desk_best, ["line_set"], "by_desk")), "line_set")
            .select("line_set", "id", F.explode(F.coalesce("by_shop", "by_desk")).alias("best"))
            .select("line_set", "id", F.col("best.place").alias("rank"), "best.executor"))
