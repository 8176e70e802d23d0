"""The status history agrees with the snapshot it starts from and with the replayed result."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplydesk.operators import changes as C
from supplydesk.sources.tables import load_table


@pytest.mark.parametrize("block", [7, C.HISTORY_BLOCK])
def test_history_is_a_chain_from_snapshot_to_result(spark, odd_dir, block):
    r, u = load_table(spark, odd_dir, "requests"), load_table(spark, odd_dir, "users")
    log = C.normalize_changes(load_table(spark, odd_dir, "request_changes"))
    accepted = C.screen_changes(log, u).where("accepted")
    rows = C.status_history(r, accepted, u, block).cache()
    assert rows.where(F.col("old_status").eqNullSafe(F.col("new_status"))).count() == 0

    # Each change starts from the status that the one before it left, the first from the snapshot's.
    line = Window.partitionBy("id").orderBy("change_no")
    stored = r.select("id", F.col("status").alias("stored"))
    chain = rows.join(stored, "id").withColumns({
        "n": F.row_number().over(line), "next_at": F.lead("at").over(line),
        "before": F.when(F.col("change_no") == 1, F.col("stored")).otherwise(F.lag("new_status").over(line))})
    assert chain.where((F.col("n") != F.col("change_no")) | ~F.col("before").eqNullSafe(F.col("old_status"))
                       | ~F.col("next_at").eqNullSafe(F.col("until_at"))).count() == 0

    # The last status is the replayed one, and lines whose status changed have a history.
    last = rows.groupBy("id").agg(F.max_by("new_status", "seq").alias("last"))
    final = C.replay(r, accepted, u).select("id", "status").join(stored, "id").join(last, "id", "left")
    assert final.where(~F.coalesce("last", "stored").eqNullSafe(F.col("status"))).count() == 0
    assert rows.count() > 0
