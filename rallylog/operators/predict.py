"""Predict the setter's court position where a roster lacks the setter role.

Who sets shows in the set codes: of the players on court at a rally's start, the
one who makes most of the team's sets in the match is taken for the setter.  How
far that can be trusted depends on the player's share of all sets.  Rallies with a
rostered setter on court show how often the player with such a share is the
setter, and how often the recorded rotation is right; the better of the two is
used.  The model has one row for each tenth of the share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.functions import codes

TENTHS = 10


def rally_features(team_events: DataFrame) -> DataFrame:
    """(match_id, team, rally, rot, set_pos, share, label) per numbered team rally.

    ``rot`` is the rotation recorded at the first event, ``set_pos`` the position of
    the player on court who sets most in the match, ``share`` the tenth of the team's
    sets that are this player's, and ``label`` the rostered setter's position (0: none)."""
    # Plain numbers are aggregated in a hash table; an array would make Spark sort every event.
    at_first = {"rot": F.col("rot"), "setter_pos": F.col("setter_pos")} | {f"p{i}": F.get("lineup", F.lit(i)) for i in range(6)}
    first = team_events.filter(F.col("rally").isNotNull()).groupBy("match_id", "team", "rally").agg(
        *(F.min_by(value, "seq").alias(name) for name, value in at_first.items()))
    own_set = codes.matches("code", codes.SET) & (F.substring("code", 1, 1) == F.col("prefix"))
    # A team has 99 jersey numbers at most.
    sets = (team_events.filter(own_set).groupBy("match_id", "team", codes.two_digits("code", 2).alias("jersey"))
                       .agg(F.count("*").alias("n")).groupBy("match_id", "team")
                       .agg(F.map_from_entries(F.collect_list(F.struct("jersey", "n"))).alias("sets"),
                            F.sum("n").alias("all_sets")))
    made = F.transform(F.array(*(f"p{i}" for i in range(6))), lambda jersey: F.coalesce(F.try_element_at("sets", jersey), F.lit(0)))
    return (first.join(sets, ["match_id", "team"], "left").withColumn("made", made)
                 .withColumn("most", F.coalesce(F.array_max("made"), F.lit(0)))
                 .select("match_id", "team", "rally", "rot",
                         F.when(F.col("most") > 0, F.array_position("made", F.col("most"))).cast("int").alias("set_pos"),
                         F.coalesce(F.floor(TENTHS * F.col("most") / F.col("all_sets")), F.lit(0)).alias("share"),
                         F.col("setter_pos").alias("label")))


def train(features: DataFrame) -> DataFrame:
    """For each share: how often the main setting player and the recorded rotation are right."""
    right = lambda guess: F.avg(F.coalesce(F.col(guess) == F.col("label"), F.lit(False)).cast("double"))
    return features.filter(F.col("label") > 0).groupBy("share").agg(
        right("set_pos").alias("by_sets"), right("rot").alias("by_rot"))


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_pos`` and ``confidence``, the share of such predictions that are right."""
    by_sets, by_rot = F.coalesce("by_sets", F.lit(0.0)), F.coalesce("by_rot", F.lit(0.0))
    use_sets = F.col("set_pos").isNotNull() & (by_sets >= by_rot)
    # The model has eleven rows at most.
    return features.join(F.broadcast(model), "share", "left").withColumns({
        "predicted_pos": F.when(use_sets, F.col("set_pos")).otherwise(F.col("rot")).cast("int"),
        "confidence": F.when(use_sets, by_sets).otherwise(by_rot)}).drop("by_sets", "by_rot")


def held_out(features: DataFrame, folds: int = 5) -> DataFrame:
    """Predictions for the labelled rallies of one match fold, learned from the others."""
    fold = F.pmod(F.xxhash64("match_id"), F.lit(folds))
    return predict(features.filter((fold == 0) & (F.col("label") > 0)), train(features.filter(fold != 0)))
