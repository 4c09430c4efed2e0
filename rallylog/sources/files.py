"""Scout files: landing-folder listing, decoding, section index, parsing, writing.

A scout file is text: header sections (``[3DATAVOLLEYSCOUT]``, ``[3MATCH]``,
``[ROSTER-HOME]``, ``[ROSTER-GUEST]``, ...), a ``[3SCOUT]`` marker, then one
body line per event with 27 ';'-separated fields.

A file arrives as one binary row (Spark's ``binaryFile`` source, or a table
with the same columns), so its lines are split inside one task; everything
after that - numbering, section tags, parsing - is ordinary DataFrame work
spread by match and block.  The binary-file source caps a file at 2 GB, which
bounds the work of that one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rallylog.functions import text
from rallylog.operators.ordered import ordered_scan
from rallylog.schemas import BODY_FIELDS

EXTENSION = ".dvw"
BODY_MARKER = "[3SCOUT]"
ROSTER_MARKERS = {"[ROSTER-HOME]": "home", "[ROSTER-GUEST]": "guest"}
ROSTER_FIELDS = ["jersey", "last_name", "first_name", "nickname", "role"]


def read_landing(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """List every file under a landing folder (recursively) with its bytes:
    ``path, modification_time, length, content``.  Empty files are skipped by
    Spark's binary-file source."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select("path", F.col("modificationTime").cast("timestamp_ntz")
                                    .alias("modification_time"), "length", "content")


def file_name(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"[^/]*$", 0)


def is_match_file(path: Column | str = "path") -> Column:
    return file_name(path).endswith(F.lit(EXTENSION))


def match_id_of(path: Column | str = "path") -> Column:
    """The file name without its '.dvw' extension."""
    name = file_name(path)
    return name.substr(F.lit(1), F.length(name) - F.lit(len(EXTENSION)))


def decode(content: Column | str = "content") -> Column:
    """Content as UTF-8 text, byte for byte; null when the bytes are not valid UTF-8."""
    c = F.col(content) if isinstance(content, str) else content
    return F.try_validate_utf8(c.cast("string"))


def scan_match_files(files: DataFrame) -> DataFrame:
    """Every '.dvw' file with its match id, validity and decoded text."""
    t = decode("content")
    return (files.filter(is_match_file())
                 .select("path", match_id_of().alias("match_id"), "modification_time", "length",
                         t.isNotNull().alias("valid"), t.alias("text")))


def file_lines(text_col: Column) -> Column:
    """Lines of a text split at '\\n' (a final empty piece after a closing '\\n'
    is not a line), each stripped of surrounding white space, '\\r' and a
    leading byte order mark."""
    pieces = F.split(text_col, "\n", -1)
    pieces = F.when(text_col.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return F.transform(pieces, lambda x: text.strip_line(x))


def newest_uploads(files: DataFrame) -> DataFrame:
    """The '.dvw' upload of each match id with the latest modification time (ties: greatest path).

    The choice is made on names and times alone; contents aren't grouped."""
    newest = files.filter(is_match_file()).groupBy(match_id_of().alias("_match")).agg(
        F.max(F.struct("modification_time", "path")).alias("_newest"))
    return files.join(newest.select(F.col("_newest.path").alias("path")), "path", "left_semi")


def as_utf8(files: DataFrame, encoding: str) -> DataFrame:
    """The same files with their contents read in another encoding, such as ISO-8859-1."""
    return files.withColumn("content", F.encode(F.decode("content", encoding), "UTF-8"))


def chosen_files(files: DataFrame, need_body: bool = True) -> DataFrame:
    """The file chosen for each match: newest upload, valid UTF-8 and (when
    ``need_body``) holding a '[3SCOUT]' line.  Adds ``lines`` (stripped) and
    ``marker`` (1-based position of the first '[3SCOUT]' line, 0 if none)."""
    chosen = scan_match_files(newest_uploads(files)).filter(F.col("valid"))
    chosen = chosen.withColumn("lines", file_lines(F.col("text")))
    chosen = chosen.withColumn("marker", F.array_position(F.col("lines"), BODY_MARKER).cast("int"))
    return chosen.filter(F.col("marker") > 0) if need_body else chosen


def split_sections(chosen: DataFrame) -> DataFrame:
    """One row per line: number, stripped text, marker flag and enclosing section."""
    rows = chosen.select("match_id", F.posexplode("lines").alias("line_no", "line"))
    rows = rows.withColumn("is_marker", F.col("line").startswith("[") & F.col("line").endswith("]"))
    rows = rows.withColumn("_m", F.when(F.col("is_marker"), F.col("line")))
    out = ordered_scan(rows, ["match_id"], "line_no", ffill={"section": "_m"})
    return out.select("match_id", F.col("line_no").cast("int"), "line", "is_marker", "section")


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.get(parts, i), F.lit(""))


def _int_field(raw: Column) -> Column:
    return F.when(raw.rlike(r"^-?\d+$"), raw.try_cast("int"))


def parse_body(chosen: DataFrame) -> DataFrame:
    """Typed event rows from the non-blank lines after each file's first
    '[3SCOUT]' line; ``seq`` numbers them from 0.  ``bad_row`` flags a missing
    code or rotation, or text in an integer field."""
    body = F.filter(F.slice(F.col("lines"), F.col("marker") + 1, F.lit(1 << 30)), lambda x: x != "")
    rows = chosen.select("match_id", F.posexplode(body).alias("seq", "line"))
    parts = F.split(F.col("line"), ";", -1)
    cols, bad = [], F.lit(False)
    for i, (name, typ) in enumerate(BODY_FIELDS):
        raw = _field(parts, i)
        if isinstance(typ, T.IntegerType):
            cols.append(_int_field(raw).alias(name))
            bad = bad | (raw.isNotNull() & ~raw.rlike(r"^-?\d+$"))
        else:
            cols.append(raw.alias(name))
    parsed = rows.select("match_id", F.col("seq").cast("int"), *cols, bad.alias("_bad_int"))
    bad_row = (F.col("code").isNull() | F.col("home_rot").isNull() | F.col("guest_rot").isNull()
               | F.col("_bad_int"))
    return parsed.withColumn("bad_row", bad_row).drop("_bad_int")


def parse_rosters(chosen: DataFrame, markers: dict[str, str] | None = None) -> DataFrame:
    """Roster lines of both teams: the non-blank lines after a roster marker and
    before the next line starting with '['.  ``line_no`` numbers them from 0."""
    markers = markers or ROSTER_MARKERS
    rows = chosen.select("match_id", F.posexplode("lines").alias("pos", "line"))
    rows = rows.withColumn("_b", F.when(F.col("line").startswith("["), F.col("line")))
    rows = ordered_scan(rows, ["match_id"], "pos", ffill={"_section": "_b"})
    team = F.lit(None).cast("string")
    for marker, name in markers.items():
        team = F.when(F.col("_section") == marker, F.lit(name)).otherwise(team)
    rows = rows.withColumn("team", team).withColumn(
        "_roster", F.col("team").isNotNull() & ~F.col("line").startswith("[") & (F.col("line") != ""))
    rows = ordered_scan(rows.filter(F.col("_roster")), ["match_id"], "pos", before={"line_no": "_roster"})
    parts = F.split(F.col("line"), ";", -1)
    jersey, last, first, nick, role = [_field(parts, i) for i in range(5)]
    digits = r"^\d+$"
    return rows.select("match_id", F.col("line_no").cast("int"), "team",
                       F.when(jersey.rlike(digits), jersey.try_cast("int")).alias("jersey"),
                       last.alias("last_name"), first.alias("first_name"), nick.alias("nickname"),
                       F.when(role.rlike(digits), role.try_cast("int")).alias("role"))


def normalized_lines(chosen: DataFrame, body: DataFrame) -> DataFrame:
    """Output lines of each chosen file: its stripped header through the body
    marker, then every body line re-rendered from its parsed fields."""
    header = chosen.select("match_id", F.posexplode(F.slice("lines", 1, F.col("marker")))
                           .alias("line_no", "line"))
    offsets = chosen.select("match_id", "marker")
    fields = [F.coalesce(F.col(n).cast("string"), F.lit("")) for n, _ in BODY_FIELDS]
    rendered = (body.join(offsets, "match_id")
                    .select("match_id", (F.col("marker") + F.col("seq")).alias("line_no"),
                            F.concat_ws(";", *fields).alias("line")))
    return header.unionByName(rendered).select("match_id", F.col("line_no").cast("int"), "line")


def write_match_files(lines: DataFrame, path: str) -> DataFrame:
    """Write one text file per match into a new folder, lines in order with '\\n' endings.

    Returns ``match_id`` and ``file``, the location of each file written."""
    (lines.repartition("match_id")
          .sortWithinPartitions("match_id", "line_no")
          .select("match_id", "line")
          .write.partitionBy("match_id").text(path))
    written = lines.sparkSession.read.schema("value string, match_id string").text(path)
    return written.select("match_id", F.input_file_name().alias("file")).distinct()


def quarantine_reasons(files: DataFrame) -> DataFrame:
    """(path, match_id, reason) for each file that will not be repaired: wrong
    name, bad encoding, no body marker, or superseded by a newer upload."""
    t = decode("content")
    f = files.select("path", "modification_time", is_match_file().alias("_dvw"),
                     match_id_of().alias("_mid"), t.isNotNull().alias("_valid"),
                     F.coalesce(F.array_contains(file_lines(t), BODY_MARKER), F.lit(False)).alias("_body"))
    newest = (f.filter("_dvw").groupBy("_mid")
               .agg(F.max(F.struct("modification_time", "path")).alias("_newest")))
    f = f.join(newest, "_mid", "left")
    superseded = F.struct("modification_time", "path") < F.col("_newest")
    reason = (F.when(~F.col("_dvw"), "wrong_name")
               .when(~F.col("_valid"), "bad_encoding")
               .when(~F.col("_body"), "no_body")
               .when(superseded, "superseded"))
    return (f.select("path", F.when(F.col("_dvw"), F.col("_mid")).alias("match_id"), reason.alias("reason"))
             .filter(F.col("reason").isNotNull()))


def file_rejects(files: DataFrame) -> DataFrame:
    """Match-level rejects from files: matches whose chosen upload is unusable."""
    return quarantine_reasons(newest_uploads(files)).select("match_id", "reason")


def latest_match_uploads(files: DataFrame) -> DataFrame:
    """Newest upload of each match id, and how often and in how many versions it came."""
    f = files.filter(is_match_file()).withColumn("match_id", match_id_of())
    newest = F.max_by(F.struct("path", "modification_time", "length"), F.struct("modification_time", "path"))
    return (f.groupBy("match_id")
             .agg(newest.alias("n"), F.count(F.lit(1)).alias("n_uploads"),
                  F.count_distinct(F.sha2("content", 256)).alias("n_versions"))
             .select("match_id", F.col("n.path").alias("latest_path"),
                     F.col("n.modification_time").alias("latest_time"),
                     F.col("n.length").alias("latest_length"), "n_uploads", "n_versions"))


def duplicate_file_contents(files: DataFrame) -> DataFrame:
    """Paths whose bytes equal another path's, with their group's smallest path and size."""
    f = files.filter(F.col("length") > 0).select("path", F.sha2("content", 256).alias("_h"))
    groups = (f.groupBy("_h").agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("group_size"))
               .filter(F.col("group_size") >= 2))
    return f.join(groups, "_h").select("path", "group_path", "group_size")


def revision_changes(files: DataFrame) -> DataFrame:
    """Lines that occur a different number of times in a match's upload and in the one before it.

    Only '.dvw' files in valid UTF-8 count; lines are stripped, and blank ones left out."""
    valid = files.filter(is_match_file() & decode("content").isNotNull())
    order = Window.partitionBy("match_id").orderBy("modification_time", "path")
    names = valid.select("path", "modification_time", match_id_of().alias("match_id")) \
        .withColumn("previous_path", F.lag("path").over(order)).where("previous_path is not null")
    pairs = names.select("match_id", F.col("path").alias("upload"), "previous_path", F.inline(F.array(
        F.struct(F.col("previous_path").alias("path"), F.lit(0).alias("newer")),
        F.struct(F.col("path").alias("path"), F.lit(1).alias("newer")))))
    lines = valid.select("path", F.explode(file_lines(decode("content"))).alias("line")).where("line != ''") \
        .groupBy("path", "line").agg(F.count("*").alias("n"))
    count = lambda newer: F.sum(F.when(F.col("newer") == newer, F.col("n")).otherwise(0))
    return (lines.join(pairs, "path").groupBy("match_id", F.col("upload").alias("path"), "previous_path", "line")
                 .agg(count(0).alias("n_before"), count(1).alias("n_after")).where("n_before != n_after"))
