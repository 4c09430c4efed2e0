"""Events are shuffled once and never sorted just to be counted by rally, so memory stays small."""

from __future__ import annotations

import pytest

from rallylog.operators import events as ev
from rallylog.operators import ordered
from rallylog.plans import repair as job
from rallylog.schemas import REPAIR_COLUMNS
from rallylog.session import materialize
from tests import golden


@pytest.fixture
def events(spark, tmp_path):
    golden.events_df(spark).write.parquet(f"{tmp_path}/events")
    return spark.read.parquet(f"{tmp_path}/events")


def _plan(df) -> str:
    """The physical plan as it is before any part of it has run."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_rally_summaries_read_events_once_without_sorting_them_by_rally(spark, events):
    plan = _plan(job.prepare(events, golden.roster_df(spark)).summary)
    assert "SortAggregate" not in plan
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1


def test_validation_does_not_sort_events_by_match(events):
    assert "SortAggregate" not in _plan(ev.validate_events(ev.latest_events(events)))


def test_larger_tables_are_sorted_in_more_tasks(events, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 2)
    assert ev.latest_events(events).rdd.getNumPartitions() == events.count() // 2 + 1 > 4


def test_later_steps_read_only_the_columns_they_use(events):
    plan = _plan(materialize(events).select("seq"))
    assert "ReadSchema: struct<seq:int>" in plan


def test_the_repair_works_without_columns_that_it_only_passes_on(spark, events):
    roster = golden.roster_df(spark)
    whole, narrow = (job.repair_tables(rows, roster) for rows in (events, events.select(*REPAIR_COLUMNS)))
    assert narrow.events.columns != whole.events.columns
    rows = lambda df: sorted(map(str, df.select(*(c for c in REPAIR_COLUMNS if c in df.columns)).collect()))
    assert rows(narrow.events) == rows(whole.events) != []
    assert rows(narrow.changes) == rows(whole.changes) != []
