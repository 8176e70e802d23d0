"""Sign-ups and profile edits with awkward names and blanks."""

from supplydesk.operators import accounts as U
from supplydesk.sources.schemas import PROFILE_EDITS, REGISTRATIONS, USERS


def test_register_users_first_form_wins(spark):
    # Made-up accounts and forms.
    u = spark.createDataFrame([(1, "Ivan", "executor", "", "", "", "", "Цех-1"),
                               (5, "olga", "technologist", "", "", "", "", "")], USERS)
    forms = spark.createDataFrame([
        (10, "ivan ", "chief", "И", "", "", "", "x"),          # taken: case and trailing blank
        (11, "petr", "executor", "П", "", "", "", "Цех-2"),
        (12, "PETR", "executor", "П2", "", "", "", "Цех-3"),   # second form of the same name
        (13, " anna", "chief", "А", "", "", "", "Цех-4"),       # leading blank is kept apart
        (14, "anna", "cits", "А2", "", "", "", None),
    ], REGISTRATIONS)
    new = {r["seq"]: r for r in U.register_users(u, forms).collect()}
    assert sorted(new) == [11, 13, 14]
    assert [new[s]["id"] for s in (11, 13, 14)] == [6, 7, 8]
    assert new[11]["structural_division"] == "Цех-2"
    assert new[13]["structural_division"] == "" and new[14]["structural_division"] == ""
    reasons = {r["seq"]: r["reason"] for r in U.screen_registrations(u, forms).collect()}
    assert reasons[10] == "name_taken" and reasons[12] == "duplicate_in_batch"


def test_update_profiles_latest_edit_with_blanks(spark):
    u = spark.createDataFrame([(1, "a", "executor", "A", "p", "e", "t", "d"),
                               (2, "b", "chief", "B", "p", "e", "t", "")], USERS)
    edits = spark.createDataFrame([(1, 1, "A1", "p1", "e1", "t1"), (3, 1, "", "", "", ""),
                                   (2, 9, "X", "X", "X", "X")], PROFILE_EDITS)
    out = {r["id"]: r for r in U.update_profiles(u, edits).collect()}
    assert out[1]["edited"] and (out[1]["fullname"], out[1]["phone"]) == ("", "")
    assert not out[2]["edited"] and out[2]["fullname"] == "B"
    assert set(out) == {1, 2}
