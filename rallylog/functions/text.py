"""Text clean-up expressions for names and file lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separator controls Python also strips.
_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, '\\r', ...)."""
    return F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+$", "")


def strip_line(col: Column | str) -> Column:
    """Strip a file line: surrounding white space, '\\r' and a leading byte order mark."""
    return F.regexp_replace(_c(col), rf"^[\x{{feff}}]?{_WS}*|{_WS}+$", "")


def title_case(col: Column | str) -> Column:
    """Title-case like Python's ``str.title``: a letter after a letter is lower-case,
    any other letter upper-case ("d'amico" gives "D'Amico")."""
    pieces = F.split(_c(col), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def display_name_part(col: Column | str) -> Column:
    """A stripped, title-cased name part; a null part becomes empty text."""
    return F.coalesce(title_case(strip(col)), F.lit(""))
