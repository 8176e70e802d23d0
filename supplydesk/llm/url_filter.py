"""Filtering of web addresses by rules, and by character models where no rule fits.

Addresses that a rule decides teach two models: one of accepted and one of
rejected addresses.  Each predicts a character from the longest run of
characters before it that it has seen, smoothed with the shorter ones.  An
address is accepted if the accepted model predicts it better by at least a
threshold, per character, that separates the decided addresses best.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplydesk.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
#: Characters before the predicted one that the models look at, at most.
ORDER = 4
#: Weight of the prediction from the next shorter context, in observations.
SMOOTHING = 2.0
#: One decided address text in so many is left out of the models and sets the threshold.
HELD_OUT = 5
#: Weights that are sent to every task, at most (about 50 bytes each), and rows that share a gram in one task, about.
BROADCAST_ROWS, GRAM_ROWS = 500_000, 1_000_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule ``host/path`` fits its host and all subdomains if the path begins
    with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, _, rest = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{rest}"))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _grams(texts: DataFrame) -> DataFrame:
    """Each character with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), "address", F.lit("\n"))
    return texts.withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("address") + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))))


def _weights(grams: DataFrame) -> DataFrame:
    """For each gram, how much better the accepted model predicts its last character, and how often it occurs.

    Shorter grams are counted from the longer ones.  At each length, a context
    and a shorter gram belong to no more rows than there are characters.
    """
    counts = [F.sum(c).alias(c) for c in ("allowed", "blocked", "times")]
    levels = [stored(grams.withColumn("times", F.lit(1)).groupBy("gram").agg(*counts), "grams")]
    for size in range(ORDER, 1, -1):
        levels.append(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(*counts))
    known = None
    for size, level in zip(range(2, ORDER + 2), reversed(levels)):
        if known is None:
            level = level.withColumns({"if_allowed": F.lit(1 / 64), "if_blocked": F.lit(1 / 64)})
        else:
            level = level.withColumn("rest", F.substring("gram", 2, size - 1)).join(known.drop("times"), "rest")
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        chance = lambda side: (F.col(side) + SMOOTHING * F.col(f"if_{side}")) / (F.sum(side).over(context) + SMOOTHING)
        level = level.select("gram", "times", chance("allowed").alias("if_allowed"), chance("blocked").alias("if_blocked"))
        known = level.withColumnRenamed("gram", "rest")
    return stored(level.select("gram", "times", (F.log("if_allowed") - F.log("if_blocked")).alias("weight")), "weights")


def _scores(grams: DataFrame, weights: DataFrame, broadcast_rows: int) -> DataFrame:
    """The mean weight of each address: ``n`` and ``score``.

    Up to ``broadcast_rows`` weights are sent to every task.  More are joined by
    gram; then each weight is copied so often that no copy of the most frequent
    gram, such as the common beginning of addresses, meets more than ``GRAM_ROWS`` rows.
    """
    size = weights.agg(F.count("*").alias("rows"), F.coalesce(F.max("times"), F.lit(0)).alias("most")).first()
    weights, grams = weights.select("gram", "weight"), grams.select("n", "gram")
    if size.rows <= broadcast_rows:
        weighed = grams.join(F.broadcast(weights), "gram")
    else:
        copies = size.most // GRAM_ROWS + 1
        weights = weights.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        weighed = grams.withColumn("copy", F.pmod(F.xxhash64("n"), F.lit(copies)).cast("int")).join(weights, ["gram", "copy"])
    return weighed.groupBy("n").agg(F.avg("weight").alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that separates the held-out decided addresses best; 0 without both kinds.

    Scores are counted in steps of 0.01, so the driver gets a bounded histogram.
    """
    decided = scored.where("held_out and all_allowed + all_blocked > 0")
    steps = (decided.groupBy(F.round(F.greatest(F.least("score", F.lit(20)), F.lit(-20)), 2).alias("s"))
             .agg(F.sum("all_allowed").alias("a"), F.sum("all_blocked").alias("b")).orderBy("s").collect())
    allowed, blocked = sum(r.a for r in steps), sum(r.b for r in steps)
    if not allowed or not blocked:
        return 0.0
    best, threshold, below_a, below_b = 1.0, steps[0].s - 0.005, 0, 0
    for now, after in zip(steps, [*steps[1:], None]):
        below_a, below_b = below_a + now.a, below_b + now.b
        right = 1 - below_a / allowed + below_b / blocked
        if right > best:
            best, threshold = right, (now.s + after.s) / 2 if after else now.s + 0.005
    return threshold


def judge_urls(df: DataFrame, id_col: str, url_col: str, rules: dict[str, str],
               broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Judge every address: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps ``host/path`` texts to ``allow`` or ``block``; the longest
    that fits decides and ``rule`` names it.  Elsewhere ``rule`` is null and the
    models decide; ``score`` is their log-likelihood difference per character.
    The models read host and path, with all digits as 0, and addresses that
    are then alike are scored once.  Null addresses and those without ``://``
    have an empty host and path.  Without decided addresses of both kinds,
    those without a rule are judged at threshold 0.
    """
    host, path = split_url(F.col(url_col))
    pages = df.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    address = F.translate(F.concat("host", "path"), "123456789", "000000000")
    pages = pages.withColumns({"rule": rule, "ruled": verdict, "address": address})

    held_out = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    texts = pages.groupBy("address").agg(
        F.count(F.when(F.col("ruled") == ALLOW, 1)).alias("all_allowed"),
        F.count(F.when(F.col("ruled") == BLOCK, 1)).alias("all_blocked")).withColumn("held_out", held_out)
    texts = stored(texts.withColumn("allowed", F.when(F.col("held_out"), 0).otherwise(F.col("all_allowed")))
                   .withColumn("blocked", F.when(F.col("held_out"), 0).otherwise(F.col("all_blocked")))
                   .withColumn("n", F.monotonically_increasing_id()), "addresses")
    grams = _grams(texts)
    scored = stored(texts.join(_scores(grams, _weights(grams), broadcast_rows), "n"), "scores")
    learned = F.when(F.col("score") >= _threshold(scored), ALLOW).otherwise(BLOCK)
    return pages.join(scored.select("address", "score"), "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "score")
