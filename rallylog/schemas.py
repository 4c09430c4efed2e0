"""Column layouts of the event, roster and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

LINEUP_HOME = [f"h{i}" for i in range(1, 7)]
LINEUP_GUEST = [f"g{i}" for i in range(1, 7)]
LINEUP = LINEUP_HOME + LINEUP_GUEST

# The 27 ';'-separated fields of a scout body line, in file order, and their types.
BODY_FIELDS: list[tuple[str, T.DataType]] = [
    ("code", T.StringType()), ("cp", T.StringType()), ("attack_id", T.StringType()),
    ("spare_1", T.StringType()), ("start_xy", T.StringType()), ("direction", T.StringType()),
    ("end_xy", T.StringType()), ("clock", T.StringType()), ("set_no", T.StringType()),
    ("home_rot", T.IntegerType()), ("guest_rot", T.IntegerType()), ("video_no", T.StringType()),
    ("elapsed_s", T.IntegerType()), ("spare_2", T.StringType()),
    *[(c, T.IntegerType()) for c in LINEUP],
    ("trailer", T.StringType()),
]
BODY_COLUMNS = [name for name, _ in BODY_FIELDS]
INT_BODY_COLUMNS = [name for name, t in BODY_FIELDS if isinstance(t, T.IntegerType)]

EVENT_COLUMNS = ["match_id", "seq", *BODY_COLUMNS, "loaded_at"]

# What the repair reads of events; the others only pass through it.
REPAIR_COLUMNS = ["match_id", "seq", "code", "home_rot", "guest_rot", "elapsed_s", *LINEUP, "loaded_at"]

EVENTS = T.StructType(
    [T.StructField("match_id", T.StringType()), T.StructField("seq", T.IntegerType())]
    + [T.StructField(n, t) for n, t in BODY_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType())])

ROSTER = T.StructType([
    T.StructField("match_id", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("team", T.StringType()), T.StructField("jersey", T.IntegerType()),
    T.StructField("last_name", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("nickname", T.StringType()), T.StructField("role", T.IntegerType()),
])
ROSTER_COLUMNS = [f.name for f in ROSTER.fields]

FILES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])

SETTER_ROLE = 5
