"""Daily tallies of the requests, kept current from each batch of actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplydesk import settings
from supplydesk.functions.bitmaps import split_by_numbers
from supplydesk.operators import changes as C
from supplydesk.operators import tallies as T
from supplydesk.plans.batches import Batches
from supplydesk.plans.change_state import ChangeState
from supplydesk.plans.changes import apply_request_changes, open_state
from supplydesk.sources.tables import load_table


def daily_tallies(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines per filing day, dimension and label, once all actions of the log are applied.

    The first run over a snapshot counts every line.  Later ones apply the new
    actions and count only the lines these have changed, before and after.  The
    tallies are written beside the state of the applied actions, and belong to
    one snapshot and clock, as lines grow old without any action.
    """
    apply_request_changes(spark, tables_dir, state_dir)
    r = load_table(spark, tables_dir, "requests")
    state = open_state(spark, tables_dir, r, state_dir)
    clock = settings.as_of(spark)
    tallies = Batches(spark, f"{state.path}/tallies/{clock:%Y%m%dT%H%M%S}")
    counted = tallies.newest.get("actions_of")
    if counted != len(state.names) or not tallies.names:
        lines = state.lines()
        if counted is None:
            counts = T.daily_counts(r if lines is None else C.apply_to_snapshot(r, lines.drop("last_seq")), clock)
        else:
            counts = T.recount(_newest(tallies), *_changed(r, state, counted), clock)
        name = tallies.new_name()
        tallies.add(counts, "counts", name)
        if not tallies.commit(name, actions_of=len(state.names)):
            tallies.reload()
    return _newest(tallies)


def _newest(tallies: Batches) -> DataFrame:
    return tallies.read("counts", [f"batch={tallies.names[-1]}"]).select(*T.KEYS, "n")


def _changed(r: DataFrame, state: ChangeState, since: int) -> tuple[DataFrame, DataFrame]:
    """The lines that batches after the first ``since`` have changed, before and after them."""
    earlier, now = state.lines_after(since), state.lines()
    if earlier is not None:
        now = now.join(earlier.select("id", "last_seq"), ["id", "last_seq"], "left_anti")
    stored = split_by_numbers(r, {"id": now.select("id")})[0].join(now.select("id"), "id", "left_semi")
    before = stored if earlier is None else C.apply_to_lines(stored, earlier.drop("last_seq"))
    return before, C.apply_to_lines(stored, now.drop("last_seq"))
