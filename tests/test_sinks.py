"""Tables with a folder for each match."""

from __future__ import annotations

from rallylog.sources import sinks


def test_folders_of_many_matches_are_listed_in_few_tasks(spark, tmp_path):
    rows = spark.createDataFrame([(f"0{i}", i) for i in range(60)], "match_id string, seq int").coalesce(1)
    sinks.write_by_match(rows, f"{tmp_path}/events")
    context, before = spark.sparkContext, spark.conf.get(sinks.LISTING_TASKS_CONF)
    context.setJobGroup("listing", "listing")
    try:
        table = sinks.read_by_match(spark, f"{tmp_path}/events", rows.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism < 60
    assert sorted(table.collect()) == sorted(rows.collect()) and spark.conf.get(sinks.LISTING_TASKS_CONF) == before
