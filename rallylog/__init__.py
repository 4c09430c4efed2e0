"""rallylog: validate and repair volleyball scouting logs with Spark.

Scouting software records a match event by event: each event carries a code
(serve, set, attack, rotation, point, ...), both teams' recorded rotation (the
court position of each team's setter) and both lineups.  After a double
substitution the recorded rotation often keeps the old setter's position.
rallylog loads many matches into event and roster tables, fills their gaps,
splits them into rallies, finds rallies whose recorded rotation contradicts
where the rostered setter stands, and rewrites the affected rotations and
event codes, with an audit of every change.

Everything is expressed as DataFrame transformations.  Per-match ordered work
(fills, running counts, neighbours) goes through :mod:`rallylog.operators.ordered`,
which scans fixed-size blocks of each match in parallel so that one huge match
never lands in a single task.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
