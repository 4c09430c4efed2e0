"""Estimated counts and percentiles stay close to exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from rallylog.operators import stats
from rallylog.plans import reports
from rallylog.sources import tables as tb


def test_distinct_codes_within_five_percent(spark, sf_mid):
    exact = dict(tb.scout_events(spark, sf_mid).join(tb.match_catalog(spark, sf_mid), "match_id")
                 .groupBy("competition_id").agg(F.count_distinct("code")).collect())
    found = dict(reports.approx_distinct_codes_by_competition(spark, sf_mid).collect())
    assert set(found) == {c for c, n in exact.items() if n}
    assert all(abs(found[c] - exact[c]) <= 0.05 * exact[c] for c in found)


def test_percentiles_within_one_percent_of_the_rank(spark):
    # Made-up rally lengths: 0 to 9,999, each once.
    spans = spark.range(10_000).select(F.lit("m").alias("match_id"), F.col("id").alias("n_events"))
    catalog = spark.createDataFrame([("m", 1)], "match_id string, competition_id long")
    row = stats.rally_length_quantiles(spans, catalog).first()
    assert all(abs(found - rank) <= 100 for found, rank in ((row.p50, 5000), (row.p90, 9000), (row.p99, 9900)))
