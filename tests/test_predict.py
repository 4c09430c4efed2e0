"""On held-out matches, predicted setter positions beat the recorded rotation."""

from __future__ import annotations

from pyspark.sql import functions as F

from rallylog.operators import predict as pr
from rallylog.plans import repair as job
from rallylog.sources import tables as tb


def test_held_out_matches(spark, sf_mid):
    p = job.prepare(tb.scout_events(spark, sf_mid), tb.roster_players(spark, sf_mid))
    found = pr.held_out(pr.rally_features(p.team_events))
    right, recorded = F.col("predicted_pos") == F.col("label"), F.coalesce(F.col("rot") == F.col("label"), F.lit(False))
    share = lambda condition: F.avg(condition.cast("double"))
    overall, baseline, where_wrong = found.agg(
        share(right), share(recorded), share(F.when(~recorded, right))).first()
    assert overall > baseline
    assert overall > 0.97 and where_wrong > 0.5
