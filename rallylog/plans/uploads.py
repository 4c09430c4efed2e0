"""Jobs over uploaded scout files (a binary-file listing: path, time, length, content).

The same functions run on a landing folder read with
:func:`rallylog.sources.files.read_landing` or on a table with those columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallylog.operators import plan as pl
from rallylog.operators import similarity as sim
from rallylog.plans import repair as job
from rallylog.schemas import BODY_COLUMNS, BODY_FIELDS, ROSTER, ROSTER_COLUMNS
from rallylog.session import fresh_folder, materialize
from rallylog.sources import files as fs
from rallylog.sources import sinks
from rallylog.sources import tables as tb

PARSED = T.StructType(
    [T.StructField("match_id", T.StringType()), T.StructField("seq", T.IntegerType())]
    + [T.StructField(n, t) for n, t in BODY_FIELDS] + [T.StructField("bad_row", T.BooleanType())])


def scan_match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.scan_match_files(tb.scout_files(spark, tables_dir))


def split_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.split_sections(fs.chosen_files(tb.scout_files(spark, tables_dir), need_body=False))


def ingest_scout_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed body rows of every valid chosen file, written by match (skipped
    files are listed beside them)."""
    files = tb.scout_files(spark, tables_dir)
    root = fresh_folder(spark, "ingest")
    chosen = fs.chosen_files(files)
    sinks.write_by_match(fs.parse_body(chosen), f"{root}/events")
    sinks.write_table(fs.quarantine_reasons(files), f"{root}/skipped")
    return sinks.read_by_match(spark, f"{root}/events", PARSED)


def ingest_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both teams' roster lines of every valid chosen file, written by match."""
    path = fresh_folder(spark, "rosters")
    sinks.write_by_match(fs.parse_rosters(fs.chosen_files(tb.scout_files(spark, tables_dir))), path)
    return sinks.read_by_match(spark, path, ROSTER)


def write_match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized files: stripped header through the body marker, then body
    lines re-rendered from their fields; one text file per match is written."""
    chosen = materialize(fs.chosen_files(tb.scout_files(spark, tables_dir)))
    lines = fs.normalized_lines(chosen, fs.parse_body(chosen))
    fs.write_match_files(lines, fresh_folder(spark, "normalized_files"))
    return lines


def latest_match_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.latest_match_uploads(tb.scout_files(spark, tables_dir))


def quarantine(files: DataFrame, path: str) -> DataFrame:
    """Write the file rejects table and copy each quarantined file (its bytes,
    path and reason) into a quarantine table; returns the rejects."""
    reasons = fs.quarantine_reasons(files)
    sinks.write_table(reasons, f"{path}/rejects")
    sinks.write_table(files.join(reasons, "path"), f"{path}/files")
    return reasons


def quarantine_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_folder(spark, "quarantine")
    quarantine(tb.scout_files(spark, tables_dir), path)
    return spark.read.parquet(f"{path}/rejects").select("path", "match_id", "reason")


def duplicate_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.duplicate_file_contents(tb.scout_files(spark, tables_dir))


def body_line_sets(files: DataFrame) -> DataFrame:
    """(path, line): the distinct non-blank body lines of every valid '.dvw' file."""
    scanned = fs.scan_match_files(files).filter("valid")
    lines = scanned.select("path", fs.file_lines(F.col("text")).alias("lines"))
    lines = lines.withColumn("marker", F.array_position("lines", fs.BODY_MARKER).cast("int"))
    body = F.filter(F.slice("lines", F.col("marker") + 1, F.lit(1 << 30)), lambda x: x != "")
    return (lines.filter(F.col("marker") > 0).select("path", F.explode(body).alias("line")).distinct())


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files recording nearly the same body (estimated Jaccard of body lines)."""
    pairs = sim.near_duplicates(body_line_sets(tb.scout_files(spark, tables_dir)))
    return pairs.select(F.col("a").alias("path_a"), F.col("b").alias("path_b"), "similarity")


@dataclass
class FileRepair:
    lines: DataFrame     # corrected file lines (match_id, line_no, line)
    audit: DataFrame     # ordered change log of repaired matches
    rejects: DataFrame   # (match_id, reason) of matches that can't be repaired
    plan: DataFrame      # status of every team rally


def repair_files(files: DataFrame, replace_all: bool = False, encoding: str | None = None) -> FileRepair:
    """Repair every chosen file: parse, repair, re-render; unusable files and
    unrepairable matches are rejected with their reasons.  Files are UTF-8 unless
    another ``encoding`` is given."""
    if encoding:
        files = fs.as_utf8(files, encoding)
    chosen = materialize(fs.chosen_files(files))
    body = materialize(fs.parse_body(chosen))  # so that files are parsed only once
    stamped = chosen.select("match_id", F.col("modification_time").alias("loaded_at"))
    events = body.join(stamped, "match_id").select("match_id", "seq", *BODY_COLUMNS, "loaded_at")
    bad = body.filter("bad_row").select("match_id", F.lit("bad_row").alias("reason")).distinct()
    file_rejects = fs.file_rejects(files).unionByName(bad)
    result = job.repair_tables(events, fs.parse_rosters(chosen).select(*ROSTER_COLUMNS), file_rejects)
    repaired_body = result.events.select("match_id", "seq", *BODY_COLUMNS)
    kept = chosen.join(result.rejects.select("match_id").distinct(), "match_id", "left_anti")
    return FileRepair(fs.normalized_lines(kept, repaired_body), result.audit, result.rejects, result.plan)


# Why a file fails, the first that holds; errors of the repair plan count as one.
FAILURES = ["bad_encoding", "no_body", "bad_row", "unfillable", "bad_terminator", "bad_plan"]


def first_failure(rejects: DataFrame) -> DataFrame:
    """``match_id`` and the first ``reason`` of each rejected match."""
    reason = F.when(F.col("reason").startswith("err_"), "bad_plan").otherwise(F.col("reason"))
    place = F.array_position(F.lit(FAILURES), reason)
    return rejects.groupBy("match_id").agg(F.min_by(reason, place).alias("reason"))


def file_outcomes(files: DataFrame) -> DataFrame:
    """What becomes of each uploaded file, judged alone: ``path``, ``status``, ``reason``, ``n_repairs``.

    Files of another name are refused; the others are repaired, or fail for the
    first reason that holds."""
    # A name made from the whole path makes every upload a match of its own.
    own = files.filter(fs.is_match_file()).withColumn("path", F.concat(F.hex("path"), F.lit(fs.EXTENSION)))
    result = repair_files(own)
    failed = first_failure(result.rejects)
    counts = pl.repairs(result.plan).groupBy("match_id").agg(F.count("*").alias("n"))
    judged = files.select("path", fs.is_match_file().alias("named"), F.hex("path").alias("match_id")) \
        .join(failed, "match_id", "left").join(counts, "match_id", "left")
    status = F.when(~F.col("named"), "refused").when(F.col("reason").isNotNull(), "failed").otherwise("repaired")
    return judged.select("path", status.alias("status"), "reason",
                         F.when(status == "repaired", F.coalesce("n", F.lit(0))).cast("long").alias("n_repairs"))


def file_repair_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tells every club what became of its uploaded files, and why."""
    return file_outcomes(tb.match_uploads(spark, tables_dir))


def _publish(result: FileRepair, out: str) -> DataFrame:
    """Write corrected files, the change log and the failures; returns the lines."""
    lines = materialize(result.lines)
    fs.write_match_files(lines, f"{out}/files")
    sinks.write_table(result.audit, f"{out}/audit")
    sinks.write_table(result.rejects, f"{out}/rejects")
    return lines


def repair_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected file of every match whose newest club upload can be repaired."""
    return _publish(repair_files(tb.match_uploads(spark, tables_dir)), fresh_folder(spark, "club_files"))


def repair_latin1_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected files of matches whose newest club upload isn't UTF-8, read as ISO-8859-1."""
    newest = fs.newest_uploads(tb.match_uploads(spark, tables_dir))
    other = newest.filter(fs.decode("content").isNull())
    return _publish(repair_files(other, encoding="ISO-8859-1"), fresh_folder(spark, "latin1_files"))


def match_outcomes(files: DataFrame, result: FileRepair, lines: DataFrame) -> DataFrame:
    """What became of each match: ``match_id``, its newest upload's ``path``, ``status``,
    the first ``reason`` of a failure, and how many repairs and lines its corrected file has."""
    newest = files.filter(fs.is_match_file()).groupBy(fs.match_id_of().alias("match_id")).agg(
        F.max(F.struct("modification_time", "path"))["path"].alias("path"))
    repairs = pl.repairs(result.plan).groupBy("match_id").agg(F.count("*").alias("repairs"))
    sizes = lines.groupBy("match_id").agg(F.count("*").alias("size"))
    joined = newest.join(first_failure(result.rejects), "match_id", "left") \
        .join(repairs, "match_id", "left").join(sizes, "match_id", "left")
    failed = F.col("reason").isNotNull()
    count = lambda name: F.when(failed, 0).otherwise(F.coalesce(name, F.lit(0))).cast("long")
    return joined.select("match_id", "path", F.when(failed, "failed").otherwise("repaired").alias("status"), "reason",
                         count("repairs").alias("n_repairs"), count("size").alias("n_lines"))


def repair_match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch repair of uploaded files: corrected files, the change log and failures are
    written; the outcome of every match is returned."""
    files = tb.scout_files(spark, tables_dir)
    result = repair_files(files)
    return match_outcomes(files, result, _publish(result, fresh_folder(spark, "repaired_files")))


def upload_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-uploaded club file changed against the match's previous upload."""
    return fs.revision_changes(tb.match_uploads(spark, tables_dir))
