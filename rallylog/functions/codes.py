"""Event-code forms of a scouting log and column expressions over them.

Codes are matched at their start, case-sensitively, with any suffix allowed.
``*`` opens a home code and ``a`` a guest code.  Java regexes are unanchored
under ``rlike``, so every start pattern carries its own ``^``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code forms (start patterns).  Skill letters: S serve, R reception, E set,
# A attack, B block, D dig, F free ball; then a type letter and a grade sign.
SERVE = r"^[*a]\d\dS[HMTQNOU][#+!/=-]"
SET = r"^[*a]\d\dE[HMTQNOU][#+!/=-]"
ATTACK = r"^[*a]\d\dA[HMTQNOU][#+!/=-]"
TOUCH = r"^[*a]\d\d[SREABDF]"
GRADED_TOUCH = r"^[*a]\d\d[SREABDF][HMTQNOU][#+!/=-]"
ROTATION = r"^[*a]z\d"
ASSIGNMENT = r"^[*a]P"
POINT = r"^[*a]p\d\d:\d\d"
SET_END = r"^\*\*\dset"
MARKER = r"^\*\*"
SUBSTITUTION = r"^[*a]c\d\d:\d\d"
TERMINATOR = r"^([*a]p\d\d:\d\d|\*\*\dset)"
# The same terminator forms found anywhere inside a code (rally counting).
TERMINATOR_ANYWHERE = r"[*a]p\d\d:\d\d|\*\*\dset"

HOME, GUEST = "home", "guest"
PREFIX = {HOME: "*", GUEST: "a"}


def matches(code: Column | str, pattern: str) -> Column:
    """True when the code has the form; false for a null code."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.rlike(pattern), F.lit(False))


def side_of(code: Column | str) -> Column:
    """'home' for a code opening with '*', 'guest' for 'a', else null."""
    c = F.col(code) if isinstance(code, str) else code
    first = F.substring(c, 1, 1)
    return F.when(first == "*", F.lit(HOME)).when(first == "a", F.lit(GUEST))


def two_digits(code: Column | str, start: int) -> Column:
    """The two characters at 1-based ``start`` as an integer (null if not digits)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, start, 2).try_cast("int")


def is_terminator(code: Column | str) -> Column:
    return matches(code, TERMINATOR)


def is_set_end(code: Column | str) -> Column:
    return matches(code, SET_END)


def is_point(code: Column | str) -> Column:
    return matches(code, POINT)


def terminator_count(code: Column | str) -> Column:
    """Non-overlapping terminator forms anywhere in the code; 0 for null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.regexp_count(c, F.lit(TERMINATOR_ANYWHERE)), F.lit(0)).cast("long")


def point_scores(code: Column | str) -> tuple[Column, Column, Column]:
    """(winner, home score, guest score) of a point code ``*pHH:GG``/``apHH:GG``."""
    c = F.col(code) if isinstance(code, str) else code
    point = matches(c, POINT)
    winner = F.when(point, side_of(c))
    return (winner,
            F.when(point, two_digits(c, 3)),
            F.when(point, two_digits(c, 6)))


def classify(code: Column | str) -> dict[str, Column]:
    """Kind of a code and its parts: team, jersey, position, type, grade."""
    c = F.col(code) if isinstance(code, str) else code
    kind = (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(c.rlike(SERVE), "serve")
             .when(c.rlike(SET), "set")
             .when(c.rlike(ROTATION), "rotation")
             .when(c.rlike(ASSIGNMENT), "assignment")
             .when(c.rlike(POINT), "point")
             .when(c.rlike(SET_END), "set_end")
             .when(c.rlike(MARKER), "marker")
             .otherwise("other"))
    k = kind
    skilled = k.isin("serve", "set")
    assignment_digits = F.regexp_extract(c, r"^[*a]P(\d*)", 1)
    return {
        "kind": kind,
        "code_team": F.when(k.isin("serve", "set", "rotation", "assignment", "point"), side_of(c)),
        "jersey": (F.when(skilled, two_digits(c, 2))
                    .when(k == "assignment",
                          F.when(assignment_digits != "", assignment_digits.try_cast("int")))),
        "position": F.when(k == "rotation", F.substring(c, 3, 1).try_cast("int")),
        "skill_type": F.when(skilled, F.substring(c, 5, 1)),
        "grade": F.when(skilled, F.substring(c, 6, 1)),
    }
