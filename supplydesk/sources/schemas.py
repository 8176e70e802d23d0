"""Explicit schemas of the desk's tables.  Types are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS, I = (T.StringType(), T.LongType(), T.DateType(), T.BooleanType(),
                     T.TimestampNTZType(), T.IntegerType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Header fields shared by all lines of one request.
HEADER_FIELDS = ("date_submitted", "shift", "cdng", "ceh_krs", "brigade", "master", "kust",
                 "skvazhina", "required_date", "required_time")

REQUESTS = _struct(
    ("id", L), ("group_id", L), ("created_by", S), ("date_submitted", D), ("shift", S),
    ("cdng", S), ("ceh_krs", S), ("brigade", S), ("master", S), ("kust", S), ("skvazhina", S),
    ("type", S), ("description", S), ("responsible_executive", S), ("required_date", D),
    ("required_time", S), ("executor", S), ("status", S), ("actual_time", TS), ("note", S),
    ("executor_id", L), ("archived", B), ("deletion_request", B),
)

USERS = _struct(
    ("id", L), ("username", S), ("role", S), ("fullname", S), ("position", S), ("email", S),
    ("phone", S), ("structural_division", S),
)

COMMENTS = _struct(
    ("id", L), ("position_id", L), ("username", S), ("comment", S), ("created_at", TS),
)

# Comments as posted, not yet in ``comments``.
NEW_COMMENTS = _struct(
    ("seq", L), ("at", TS), ("position_id", L), ("username", S), ("comment", S),
)

NOTIFICATIONS = _struct(
    ("id", L), ("username", S), ("message", S), ("link", S), ("is_read", B), ("created_at", TS),
)

REQUEST_CHANGES = _struct(
    ("seq", L), ("at", TS), ("actor", S), ("kind", S), ("target_id", L), ("status", S),
    ("executor", S), ("executor_id", L),
)

POSITION = _struct(("type", S), ("description", S), ("required_date", S), ("required_time", S))

SUBMISSIONS = T.StructType(
    [T.StructField(n, t, True) for n, t in (
        ("seq", L), ("created_by", S), ("date_submitted", S), ("shift", S), ("cdng", S),
        ("ceh_krs", S), ("brigade", S), ("master", S), ("kust", S), ("skvazhina", S))]
    + [T.StructField("positions", T.ArrayType(POSITION, True), True)]
)

FIELD_PATCHES = _struct(("seq", L), ("id", L), ("field", S), ("value", S))

HEADER_EDITS = _struct(
    ("seq", L), ("group_id", L), ("date_submitted", S), ("shift", S), ("cdng", S),
    ("ceh_krs", S), ("brigade", S), ("master", S), ("kust", S), ("skvazhina", S),
    ("required_date", S), ("required_time", S), ("type", S), ("description", S),
)

ADDED_LINES = _struct(("seq", L), ("group_id", L), ("type", S), ("description", S))

PROFILE_EDITS = _struct(("seq", L), ("id", L), ("fullname", S), ("position", S), ("email", S),
                        ("phone", S))

REGISTRATIONS = _struct(
    ("seq", L), ("username", S), ("role", S), ("fullname", S), ("position", S), ("email", S),
    ("phone", S), ("structural_division", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "requests": REQUESTS,
    "users": USERS,
    "comments": COMMENTS,
    "new_comments": NEW_COMMENTS,
    "notifications": NOTIFICATIONS,
    "request_changes": REQUEST_CHANGES,
    "submissions": SUBMISSIONS,
    "field_patches": FIELD_PATCHES,
    "header_edits": HEADER_EDITS,
    "added_lines": ADDED_LINES,
    "profile_edits": PROFILE_EDITS,
    "registrations": REGISTRATIONS,
}

# The four live snapshot tables; each is keyed by ``id``.
SNAPSHOT_TABLES = ("requests", "users", "comments", "notifications")
