"""Consecutive numbering at any size and per group."""

import random

from pyspark.sql import functions as F

from supplydesk.operators.numbering import number_page, number_page_by_id, number_rows, number_within_groups


def test_number_rows_is_dense_and_partition_independent(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, id long")
    expect = {r[1]: n + 1 for n, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    for parts, ranges in ((1, 3), (7, 16)):
        out = number_rows(df.repartition(parts), [F.desc("k"), F.asc("id")], "n", ranges)
        assert {r["id"]: r["n"] for r in out.collect()} == expect


def test_number_within_groups_with_a_hot_group(spark):
    # One group holds half of all rows; nulls form their own group.
    rows = [("hot" if i % 2 else f"g{i % 7}", i) for i in range(2000)] + [(None, 5000), (None, 5001)]
    df = spark.createDataFrame(rows, "g string, id long")
    out = number_within_groups(df, ["g"], [F.desc("id")], "pos").collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append((r["pos"], r["id"]))
    for g, items in by.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [i for _, i in items] == sorted((i for _, i in items), reverse=True)


def test_pages_concatenate_to_the_full_list(spark):
    df = spark.createDataFrame([(i,) for i in range(1234)], "id long")
    pages = []
    for p in range(3):
        pages += [r["id"] for r in number_page(df, [F.desc("id")], p * 500, 500, "pos")
                  .orderBy("pos").collect()]
    assert pages == list(range(1233, -1, -1))


def test_a_cached_table_that_is_not_computed_yet_can_be_numbered(spark):
    df = spark.range(500).cache()
    try:
        assert number_rows(df, [F.asc("id")], "n").where("n = id + 1").count() == 500
    finally:
        df.unpersist()


def test_deep_pages_read_only_their_ranges(spark):
    draw = random.Random(4)
    rows = [(i * 3, draw.choice([None, 1, 1, 1, 2, 5])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, day int")
    by_id = sorted((i for i, _ in rows), reverse=True)
    by_day = [i for i, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]), reverse=True)]
    for offset in (0, 40, 990, 1777, 2950, 5000):
        for day, expect in ((None, by_id), ("day", by_day)):
            page = number_page_by_id(df, offset, 100, "n", day, top_rows=150, ids_per_range=64)
            got = [(r.n, r.id) for r in page.orderBy("n").collect()]
            assert got == [(offset + 1 + k, i) for k, i in enumerate(expect[offset:offset + 100])]
