"""A hand-made single match with a known repair, used by several tests.

The match, its roster and every player name are made up for the tests.  It
has one clean rally, a home double substitution, a rally where both teams
were substituted, and a set end.
"""

from __future__ import annotations

import datetime as dt

from rallylog.schemas import BODY_FIELDS, EVENTS, ROSTER
from pyspark.sql import types as T

BODY = """\
*z1;;;;;;;;1;1;2;1;10;;4;21;22;9;24;25;25;7;21;22;9;24;
az2;;;;;;;;1;1;2;1;11;;4;21;22;9;24;25;25;7;21;22;9;24;
*04SM+;;;;0042;;0815;18.00.12;1;1;2;1;12;;4;21;22;9;24;25;25;7;21;22;9;24;
a07EH#;;;;;;;;1;0;0;1;;;4;21;22;9;24;25;25;7;21;22;9;24;
*p01:00;;;;;;;;1;1;2;1;20;;4;21;22;9;24;25;25;7;21;22;9;24;
*P14;;;;;;;;1;1;2;1;40;;;;;;;;;;;;;;
*z1;;;;;;;;1;1;2;1;41;;14;21;22;12;24;25;25;7;21;22;9;24;
az2;;;;;;;;1;1;2;1;42;;14;21;22;12;24;25;25;7;21;22;9;24;
*14SM-;;;;;;;;1;1;2;1;45;;14;21;22;12;24;25;25;7;21;22;9;24;
*14EH#~14;;;;;;;;1;1;2;1;50;;14;21;22;12;24;25;25;7;21;22;9;24;
*p02:00;;;;;;;;1;1;2;1;55;;14;21;22;12;24;25;25;7;21;22;9;24;
aP14;;;;;;;;1;1;2;1;70;;14;21;22;12;24;25;25;14;21;22;3;24;
*z1;;;;;;;;1;1;2;1;71;;14;21;22;12;24;25;25;14;21;22;3;24;
az2;;;;;;;;1;1;2;1;72;;14;21;22;12;24;25;25;14;21;22;3;24;
*14SQ!;;;;;;;;1;1;2;1;75;;14;21;22;12;24;25;25;14;21;22;3;24;
a14ET+;;;;;;;;1;1;2;1;78;;14;21;22;12;24;25;25;14;21;22;3;24;
*04EH+;;;;;;;;1;1;2;1;80;;14;21;22;12;24;25;25;14;21;22;3;24;
*p03:00;;;;;;;;1;1;2;1;85;;14;21;22;12;24;25;25;14;21;22;3;24;
**1set;;;;;;;;1;1;2;1;90;;14;21;22;12;24;25;25;14;21;22;3;24;
"""

HEADER = """\
[3DATAVOLLEYSCOUT]
synthetic match;v1
[ROSTER-HOME]
4;rossi;anna;ann;5
12; BIANCHI ;bea;bee;5
14;verdi;cleo;cle;3
[ROSTER-GUEST]
14;gallo;fia;fi;3
3;d'amico;eva;evi;5
[3SCOUT]
"""

ROSTER_ROWS = [
    (0, "home", 4, "rossi", "anna", "ann", 5),
    (1, "home", 12, " BIANCHI ", "bea", "bee", 5),
    (2, "home", 14, "verdi", "cleo", "cle", 3),
    (3, "guest", 14, "gallo", "fia", "fi", 3),
    (4, "guest", 3, "d'amico", "eva", "evi", 5),
]

LOADED = dt.datetime(2026, 1, 1, 12, 0, 0)


def parse_line(line: str) -> list:
    fields = line.split(";")
    fields = (fields + [""] * 27)[:27]
    out = []
    for (name, typ), text in zip(BODY_FIELDS, fields):
        if text == "":
            out.append(None)
        elif isinstance(typ, T.IntegerType):
            out.append(int(text))
        else:
            out.append(text)
    return out


def body_lines(body: str = BODY) -> list[str]:
    return [line for line in body.splitlines() if line]


def event_rows(match_id: str = "f1", lines: list[str] | None = None) -> list[tuple]:
    lines = body_lines() if lines is None else lines
    return [tuple([match_id, seq, *parse_line(line), LOADED]) for seq, line in enumerate(lines)]


def events_df(spark, match_id: str = "f1", lines: list[str] | None = None):
    return spark.createDataFrame(event_rows(match_id, lines), EVENTS)


def roster_df(spark, match_ids=("f1",)):
    rows = [(m, *r) for m in match_ids for r in ROSTER_ROWS]
    return spark.createDataFrame(rows, ROSTER)
