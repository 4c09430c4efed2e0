"""Corrected files, published day by day as uploads arrive in one or more landing folders.

A match's file at the end of a day is the corrected version of its newest upload up to
then, and none while that upload can't be repaired.  Three tables are released together:

* ``judged``: the newest upload of each match on each day that has one, and a digest of
  its corrected lines, null if it can't be repaired;
* ``lines``: the lines of every match's current file;
* ``corrected``: where that file was written.

A run repairs only uploads that ``judged`` doesn't know yet, whatever number of days they
span, so it can follow each day or catch up on a year.  Only files that are current at its
end are written.  A withdrawn match has no row in ``lines`` and ``corrected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rallylog.plans.uploads import repair_files
from rallylog.session import fresh_folder, materialize
from rallylog.sources import files as fs
from rallylog.sources import tables as tb
from rallylog.sources.releases import Releases


def _schema(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


TEXT, INT, LONG = T.StringType(), T.IntegerType(), T.LongType()
JUDGED = _schema(match_id=TEXT, day=T.DateType(), path=TEXT, modification_time=T.TimestampNTZType(), landing=INT,
                 digest=TEXT, n_lines=LONG)
LINES = _schema(match_id=TEXT, line_no=INT, line=TEXT)
CORRECTED = _schema(match_id=TEXT, file=TEXT)
UPLOAD = ["modification_time", "path", "landing"]


def newest_by_day(files: DataFrame) -> DataFrame:
    """The newest '.dvw' upload of each match on each day with any.  If time and path tie, the last landing wins."""
    newest = files.filter(fs.is_match_file()).groupBy(
        fs.match_id_of().alias("match_id"), F.to_date("modification_time").alias("day")).agg(
        F.max(F.struct(UPLOAD)).alias("upload"))
    return newest.select("match_id", "day", "upload.*")


def _repaired(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """``match_id``, ``day``, ``line_no`` and ``line`` of the corrected version of each upload."""
    # A match repairs only one file at a time, so each upload becomes a match of its own.
    named = uploads.withColumn("own", F.concat_ws("@", "match_id", "day"))
    own = files.join(named, UPLOAD).select(
        F.concat("own", F.lit(fs.EXTENSION)).alias("path"), "modification_time", "length", "content")
    lines = repair_files(own).lines.withColumnRenamed("match_id", "own")
    return lines.join(named.select("own", "match_id", "day"), "own").select("match_id", "day", "line_no", "line")


def publish_days(landings: list[DataFrame], published: Releases, folder: str) -> None:
    """Bring the published files up to date with all uploads; without new ones, nothing is published.

    ``folder`` is a new one for the text files that this run writes."""
    files = landings[0].withColumn("landing", F.lit(0))
    for number, more in enumerate(landings[1:], 1):
        files = files.unionByName(more.withColumn("landing", F.lit(number)))
    new = materialize(newest_by_day(files).join(
        published.rows("judged", JUDGED), ["match_id", "day", *UPLOAD], "left_anti"))
    if new.isEmpty():
        return
    lines = materialize(_repaired(files, new))
    # Two hashes of numbered lines, each in a number that doesn't depend on their order.
    digests = lines.groupBy("match_id", "day").agg(
        F.count("*").alias("n_lines"), F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64("line_no", "line")),
                                                   F.bit_xor(F.xxhash64("line", "line_no"))).alias("digest"))
    touched = new.select("match_id").distinct()
    judged = new.join(digests, ["match_id", "day"], "left").fillna(0, ["n_lines"]).select(JUDGED.fieldNames())
    judged = materialize(judged.unionByName(
        published.rows("judged", JUDGED, touched).join(new, ["match_id", "day"], "left_anti")))
    last = judged.groupBy("match_id").agg(F.max("day").alias("day"))
    current = lines.join(last, ["match_id", "day"], "left_semi").select(LINES.fieldNames())
    # Uploads that come late, for a day that isn't a match's last, leave its current file as it is.
    replaced = new.join(last, ["match_id", "day"], "left_semi")
    kept = lambda name, schema: published.rows(name, schema, touched).join(replaced, "match_id", "left_anti")
    published.publish(touched, {
        "judged": judged, "lines": current.unionByName(kept("lines", LINES)),
        "corrected": fs.write_match_files(current, folder).unionByName(kept("corrected", CORRECTED))})


def published_changes(judged: DataFrame) -> DataFrame:
    """The days on which a match's published file was ``added``, ``replaced`` or ``withdrawn``."""
    before = F.lag("digest").over(Window.partitionBy("match_id").orderBy("day"))
    changed = judged.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("digest")))
    action = F.when(F.col("before").isNull(), "added").when(F.col("digest").isNull(), "withdrawn").otherwise("replaced")
    return changed.select("day", "match_id", action.alias("action"), "path", "n_lines")


def corrected_file_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the corrected files of both landing folders, and tells which matches' files
    were added, replaced or withdrawn on each day."""
    root = fresh_folder(spark, "daily_files")
    published = Releases(spark, f"{root}/releases")
    publish_days([tb.scout_files(spark, tables_dir), tb.match_uploads(spark, tables_dir)], published, f"{root}/files")
    return published_changes(published.rows("judged", JUDGED))
