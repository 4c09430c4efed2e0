"""Finding secrets in texts, with a random forest against false positives.

A wide pattern finds every long run of key-like characters, most of which are
harmless.  A random forest trained on labelled findings then judges each by its
length, how often its kind of character changes, how much of it common words
cover, where it comes from, and the words beside it.  What has the form of a secret
beyond doubt, such as a private key or a password in an address, needs no judgement.
Everything is DataFrame code; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm.corpus import table, written

# An equals sign only belongs to a candidate as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
# Key formats that services publish, so that leaked keys can be found.
KEY_FORMAT = (r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"
              r"|xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35}|[sr]k_live_[0-9A-Za-z]{24,})(?![0-9A-Za-z])")
# Forms that only secrets have; the first group is the secret.
FORMS = [
    rf"(?<![0-9A-Za-z])({KEY_FORMAT})",
    r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)",
    r"(?i)\bbearer\s+(?=[^\s\d]*\d)([A-Za-z0-9._~+/-]{16,}={0,2})",
    r"://[^\s/:@]{1,64}:([^\s/@]{3,256})@",
    r"""(?i)(?:passw(?:or)?d|pwd|secret|token|api.?key)[\w-]{0,32}["']?\s{0,8}[=:]\s{0,8}["'](?![a-z]+["'])([^"'\s]{8,})["']""",
]
# Names that announce a secret, at the end of what stands before it.
NAMED = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth)\w*\W*$"
ASSIGNED = r"[=:]\s*[\"'`]?$"
# A candidate with what stands before it.  Each place in a text is looked at once.
NEARBY = 40
PLACE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})"
         rf"(?<=(^[\s\S]{{0,{NEARBY - 1}}}|[\s\S]{{{NEARBY}}}))({CANDIDATE})")
# Sources that hold code or settings rather than prose.
CODE_SOURCE = r"(?i)code|config|env|git|log|repo|script|src"
# Common words whose letters count as covered.
WORDS = 300
# About so many labelled findings of each kind are learnt from at most.
MOST_LABELLED = 20_000
TREES, DEPTH = 20, 6
FEATURES = ["length", "transitions", "digits", "covered", "path", "named", "assigned", "quoted"]
MASK = "[secret]"


def common_words(docs: DataFrame, count: int = WORDS) -> list[str]:
    """The most frequent words of two letters or more in all texts, counted by a sketch of fixed size."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") > 1)
    found = words.agg(F.expr(f"approx_top_k(word, {count}, {100 * count})").alias("top")).first().top
    return [item.item for item in found or ()]


def candidates(docs: DataFrame, words: list[str]) -> DataFrame:
    """One row for each distinct candidate of a document, with its features.

    Reads ``doc_id``, ``text`` and ``source``; a null text has no candidates.  Of a
    candidate that occurs several times, in one row or in several with the same id, the
    place that most looks like a secret's counts."""
    group = lambda number: F.regexp_extract_all("text", F.lit(PLACE), F.lit(number))
    places = docs.select("doc_id", "source", F.explode(F.arrays_zip(group(1).alias("before"), group(2).alias("candidate")))) \
        .select("doc_id", "source", "col.*")
    matches = lambda pattern: F.col("before").rlike(pattern).cast("double")
    named, assigned = matches(NAMED), matches(ASSIGNED)
    near = places.groupBy("doc_id", "candidate").agg(F.max(F.struct(
        (named + assigned).alias("signs"), named.alias("named"), assigned.alias("assigned"),
        matches("[\"'`]$").alias("quoted"),
        F.coalesce(F.col("source").rlike(CODE_SOURCE), F.lit(False)).cast("double").alias("path"))).alias("place"))
    length = F.length("candidate")
    runs = F.col("candidate")
    for kind in ("[a-z]+", "[A-Z]+", "[0-9]+"):
        runs = F.regexp_replace(runs, kind, {"[a-z]+": "a", "[A-Z]+": "A", "[0-9]+": "0"}[kind])
    covering = "(?i)" + "|".join(sorted(words, key=lambda w: (-len(w), w))) if words else "(?!)"
    return near.select(
        "doc_id", "candidate",
        length.cast("double").alias("length"),
        ((F.length(runs) - 1) / length).alias("transitions"),
        (1 - F.length(F.regexp_replace("candidate", "[0-9]", "")) / length).alias("digits"),
        (1 - F.length(F.regexp_replace("candidate", covering, "")) / length).alias("covered"),
        "place.path", "place.named", "place.assigned", "place.quoted")


def plain_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``candidate`` of all texts that only secrets have the form of."""
    found = F.concat(*(F.regexp_extract_all("text", F.lit(form), F.lit(1)) for form in FORMS))
    return docs.select("doc_id", F.explode(found).alias("candidate")).distinct()


def label_by_name(found: DataFrame) -> DataFrame:
    """Findings with a ``label``, for corpora without reviewed ones.

    A value with digits that is assigned to a name for secrets is one, and so is a key in
    a published format, wherever it stands; what neither has such a name nor is assigned
    is none.  Others stay without a label."""
    secret = (F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0) \
        | F.col("candidate").rlike(f"^{KEY_FORMAT}$")
    harmless = (F.col("named") == 0) & (F.col("assigned") == 0)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def train(labelled: DataFrame, most: int = MOST_LABELLED) -> RandomForestClassificationModel | None:
    """A forest trained on labelled findings; None unless both labels occur.

    Of each label, about ``most`` findings are used, chosen by their text."""
    counts = dict(labelled.groupBy("label").count().collect())
    place = F.pmod(F.xxhash64("candidate", "doc_id"), F.lit(1 << 20))
    share = {label: int(min(1.0, most / count) * (1 << 20)) for label, count in counts.items()}
    chosen = written(labelled.where(
        place < F.when(F.col("label") == 1, share.get(1.0, 0)).otherwise(share.get(0.0, 0))), "labelled")
    counts = dict(chosen.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    # Both labels weigh the same, however rare secrets are.
    weight = F.when(F.col("label") == 1, counts[0.0] / counts[1.0]).otherwise(1.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight")
    return forest.fit(_vectors(chosen.withColumn("weight", weight)))


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``candidate`` and ``probability`` of the findings that are taken for secrets.

    ``labelled`` holds findings with features and a ``label``; by default they are
    labelled by the names beside them and by known formats.  Rows that share an id count
    as one document, and repeated rows change nothing."""
    found = written(candidates(docs, common_words(docs)), "candidates")
    model = train(label_by_name(found) if labelled is None else labelled)
    if model is None:
        judged = label_by_name(found).where("label = 1").select("doc_id", "candidate", F.lit(1.0).alias("probability"))
    else:
        judged = model.transform(_vectors(found)).select(
            "doc_id", "candidate", vector_to_array("probability")[1].alias("probability")).where("probability > 0.5")
    return judged.union(plain_secrets(docs).withColumn("probability", F.lit(1.0))) \
        .groupBy("doc_id", "candidate").agg(F.max("probability").alias("probability"))


def masked(text: Column, secrets: Column) -> Column:
    """The text with every listed secret replaced by a mask."""
    return F.aggregate(secrets, text, lambda rest, secret: F.replace(rest, secret, F.lit(MASK)))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with their secrets masked."""
    # Written first, so that Spark knows how few they are before it moves any text.
    secrets = written(scan(docs).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        # Longer ones first, as one may hold another.
        F.transform(F.sort_array(F.collect_set(F.struct(F.length("candidate"), "candidate")), asc=False),
                    lambda secret: secret["candidate"]).alias("_secrets")), "secrets")
    joined = docs.join(secrets, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    text = F.when(F.col("_secrets").isNull() | F.col("text").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_secrets")))
    return joined.withColumn("text", text).drop("_doc_id", "_secrets")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets found in all documents."""
    return scan(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
