"""Streaming jobs run over a folder of landed tables until all input is read.

Each function streams the landed table (one Parquet file or a folder of
them) through the job with a fresh checkpoint and output folder under
the session's shared root, waits until everything available is processed,
and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.schemas import EVENTS
from rallylog.session import fresh_folder
from rallylog.sources import tables as tb

EVENTS_FILE = "scout_events.parquet"
FILES_FILE = "scout_files.parquet"


def _done(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
