"""Scoring texts by the likelihood of all their segmentations into subwords.

An existing subword vocabulary says which pieces there are and how likely each is.
A text's probability is the sum over all ways to segment it, found by a forward
recursion in log space.  Pieces never cross white space, so a document's
probability is the product of its words' and of the probability that it ends.
Each distinct word is therefore scored once for the whole corpus.

The vocabulary's scores are adapted to training documents: every distinct word is
shared among its segmentations, by their likelihood, and the pieces' shares become
their new probabilities.  A word that was seen in training is a piece as well, so
the others spell new words, and frequent words have no greater say in them.  All
this is done for each language, and a document's probability is summed over the
languages that it may be in.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rallylog.llm.corpus import small_batches, table, written

ROUNDS = 5
# Counted words that a task keeps before it passes them on.
COUNTED = 1 << 18
# Most words whose scores go to every task; the others are joined.
FREQUENT = 1 << 17
# Words of one length that are scored together.
TOGETHER = 1 << 12
# Words that a task gathers before it groups them by length.
WAITING = 1 << 16
# Weight of the vocabulary's own scores, in pieces.
PRIOR = 1e3
# Languages with scores of their own; all others share one set.
LANGUAGES = 7
# What a word seen in training gives up of its count to words never seen.
DISCOUNT = 0.75


class Lattice:
    """All segmentations of words into the pieces of a vocabulary.

    A word begins with a space, as do the pieces that begin one.  Every single byte
    is a piece, so every word has a segmentation."""

    def __init__(self, pieces: Iterable[bytes]):
        children: dict[tuple[int, int], int] = {}
        ends = [-1]
        for number, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = children.setdefault((state, byte), len(ends))
                if state == len(ends):
                    ends.append(-1)
            ends[state] = number
        self.ends = np.array(ends, np.int32)
        # The first byte always leads on; for later ones, a row for each state has
        # a place for each byte that occurs there, and one for all others.
        self.first = np.array([children[0, byte] for byte in range(256)], np.int32)
        later = sorted({byte for state, byte in children if state})
        self.places = np.full(256, len(later), np.int32)
        self.places[later] = np.arange(len(later))
        self.later = np.zeros((len(ends), len(later) + 1), np.int32)
        states, used = np.array([key for key in children if key[0]], np.int64).reshape(-1, 2).T
        self.later[states, self.places[used]] = [child for key, child in children.items() if key[0]]

    def edges(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, rows and pieces of all places where pieces stand in words of one length."""
        found, places = [], self.places[words]
        for start in range(words.shape[1]):
            rows, state = np.arange(len(words)), self.first[words[:, start]]
            for end in range(start + 1, words.shape[1] + 1):
                piece = self.ends[state]
                whole = piece >= 0
                found.append((start, end, rows[whole], piece[whole]))
                if end == words.shape[1]:
                    break
                state = self.later[state, places[rows, end]]
                rows, state = rows[state > 0], state[state > 0]
                if not len(rows):
                    break
        return found

    def forward(self, words: np.ndarray, scores: np.ndarray, edges: list | None = None) -> np.ndarray:
        """Log probability of every prefix of each word, by length, word and set of scores."""
        total = np.full((words.shape[1] + 1, len(words), scores.shape[1]), -np.inf)
        total[0] = 0
        for start, end, rows, piece in self.edges(words) if edges is None else edges:
            total[end, rows] = np.logaddexp(total[end, rows], total[start, rows] + scores[piece])
        return total

    def shares(self, words: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in these words, by one set of scores."""
        edges = self.edges(words)
        before = self.forward(words, scores[:, None], edges)[..., 0]
        after = np.full_like(before, -np.inf)
        after[-1] = 0
        pieces, expected = [np.empty(0, np.int32)], [np.empty(0)]
        for start, end, rows, piece in reversed(edges):
            rest = scores[piece] + after[end, rows]
            after[start, rows] = np.logaddexp(after[start, rows], rest)
            pieces.append(piece)
            expected.append(np.exp(before[start, rows] + rest - before[-1, rows]))
        return np.bincount(np.concatenate(pieces), np.concatenate(expected), len(scores))


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and bytes of words of one length, each with a space before it."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else ():
        for start in range(0, len(same), TOGETHER):
            some = same[start:start + TOGETHER]
            joined = b"".join(b" " + words[i] for i in some)
            yield some, np.frombuffer(joined, np.uint8).reshape(len(some), -1)


def read_vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces in lower case and their log probabilities, from a sentencepiece model.

    The scores of a merge-based vocabulary are negative ranks; by Zipf's law, a
    piece's probability falls with its rank."""
    model = SentencePieceProcessor(model_file=path)
    ranks: dict[bytes, float] = {}
    for number in range(model.get_piece_size()):
        if model.is_control(number) or model.is_unknown(number):
            continue
        text = model.id_to_piece(number)
        piece = bytes([int(text[3:5], 16)]) if model.is_byte(number) else text.replace("▁", " ").encode()
        if piece == piece.lower():
            rank = len(ranks) if model.is_byte(number) else -model.get_score(number)
            ranks[piece] = min(rank, ranks.get(piece, math.inf))
    for byte in range(256):
        ranks.setdefault(bytes([byte]), model.get_piece_size())
    weights = 1 / (np.array(list(ranks.values())) + 2)
    return list(ranks), np.log(weights / weights.sum())


@lru_cache(2)
def _lattice(pieces: tuple[bytes, ...]) -> Lattice:
    """One lattice for each Python worker and vocabulary."""
    return Lattice(pieces)


def count_words(docs: DataFrame, languages: int) -> DataFrame:
    """``word``, how often it occurs at ``all``, and in training documents of each language.

    Reads ``text`` and ``language``, a number, or null outside training; the counts by
    language are the columns ``count_0`` and so on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int | None, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"].to_pylist()):
                counts[language].update((text.as_py() or "").encode().lower().split())
                if sum(map(len, counts.values())) > COUNTED:
                    yield from passed_on(counts)
        yield from passed_on(counts)

    def passed_on(counts: dict[int | None, Counter]) -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()).cast(pa.string()), pa.array([language] * len(found), pa.int32()),
                 pa.array(found.values(), pa.int64())], ["word", "language", "n"])
        counts.clear()

    rows = docs.select("text", "language").mapInArrow(run, "word string, language int, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("all"), *(
        F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"count_{i}") for i in range(languages)))


def adapt(words: DataFrame, languages: int, pieces: list[bytes], start: np.ndarray,
          rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces (columns) in each language (rows), after training.

    What comes back to the driver is one number for each piece and language."""
    names, scores = tuple(pieces), np.tile(start, (languages, 1))

    def expected(scores: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(scores)
            waiting: list[list[bytes]] = [[] for _ in scores]
            for batch in chain(batches, [None]):
                for language, own in enumerate(scores):
                    if batch is not None:
                        used = batch["word"].filter(pc.greater(batch[f"count_{language}"], 0))
                        waiting[language] += used.cast(pa.binary()).to_pylist()
                    if batch is None or len(waiting[language]) > WAITING:
                        for _, same in by_length(waiting[language]):
                            total[language] += _lattice(names).shares(same, own)
                        waiting[language].clear()
            language, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(language), pa.array(piece), pa.array(total[language, piece])], ["language", "piece", "n"])
        return run

    for _ in range(rounds):
        found = words.drop("all").mapInArrow(expected(scores), "language long, piece long, n double") \
            .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.tile(PRIOR * np.exp(start), (languages, 1))
        counts[found["language"], found["piece"]] += found["n"]
        scores = np.log(counts / counts.sum(axis=1, keepdims=True))
    return scores


def score_words(words: DataFrame, pieces: list[bytes], scores: np.ndarray, totals: np.ndarray,
                distinct: np.ndarray) -> DataFrame:
    """Add ``scores``, the log10 probability of each word in each language.

    ``totals`` and ``distinct`` count a language's training tokens and their kinds."""
    names, languages = tuple(pieces), range(len(scores))
    rest = (DISCOUNT * distinct + 1) / (totals + 1)

    @F.arrow_udf("array<double>")
    def run(column: pa.Array, *counts: pa.Array) -> pa.Array:
        found = np.zeros((len(column), len(scores)))
        seen = np.stack([count.to_numpy() for count in counts], axis=1)
        for rows, same in by_length(column.cast(pa.binary()).to_pylist()):
            spelt = _lattice(names).forward(same, scores.T)[-1]
            with np.errstate(divide="ignore"):
                known = np.log(np.maximum(seen[rows] - DISCOUNT, 0) / (totals + 1))
            found[rows] = np.logaddexp(known, np.log(rest) + spelt)
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(scores)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel() / math.log(10)))

    return words.withColumn("scores", run("word", *(f"count_{i}" for i in languages)))


def frequent(words: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The most frequent words, as many as fit: all that occur at least so often."""
    step = F.floor(8 * F.log2("all"))
    kept, least = 0, None
    for level, count in sorted(words.groupBy(step).count().collect(), reverse=True):
        kept += count
        if kept > most:
            break
        least = level
    return words.where(F.lit(False) if least is None else step >= least)


def score_documents(docs: DataFrame, training: Column, vocabulary: str, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, token counts and log10 probabilities of every whole text.

    A text's tokens are its words in lower case (A-Z) and one end.  ``score`` is the
    subword model's log10 probability; ``base_score`` is that of single words with
    one added to each count.  Both learn from documents where ``training`` holds.  A
    null text is empty, and a null ``lang`` is one of the rare languages.  ``doc_id``
    is taken to name one row.
    """
    learnt = docs.where(training)
    common = learnt.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    names = [r.lang for r in common.collect()]
    language = F.coalesce(F.array_position(F.lit(names).cast("array<string>"), F.col("lang")), F.lit(0)).cast("int")
    languages = range(len(names) + 1)
    sizes = dict(learnt.groupBy(language).count().collect())
    documents = np.array([sizes.get(i, 0) for i in languages])
    counts = written(count_words(docs.select("text", F.when(training, language).alias("language")), len(languages)),
                     "counts")
    known = sum(F.col(f"count_{i}") for i in languages)
    columns = [*(F.col(f"count_{i}") for i in languages), known]
    found = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in columns), *(F.count_if(c > 0) for c in columns)).first()
    # A document's end is a token too.
    totals, distinct = np.array(found).reshape(2, -1) + [[*documents, documents.sum()], [*(documents > 0), documents.any()]]
    tokens, kinds = int(totals[-1]), int(distinct[-1])

    pieces, start = read_vocabulary(vocabulary)
    scores = adapt(counts, len(languages), pieces, start, rounds)
    base = F.log10((known + 1) / F.lit(float(tokens + kinds + 1)))
    words = written(score_words(counts, pieces, scores, totals[:-1], distinct[:-1]).select(
        "word", "all", F.array_append(F.array_append("scores", base), (known > 0).cast("double")).alias("values")),
        "words")
    parts = _document_parts(docs, frequent(words).select("word", "values"), len(languages) + 2)
    whole = F.startswith("word", F.lit(" "))
    sums = parts.join(words.select("word", "values"), "word", "left").groupBy("doc_id").agg(
        (F.sum(F.when(whole, F.col("n")).otherwise(0)) + 1).alias("n_tokens"),
        *(F.sum(F.col("sums")[i] + F.coalesce(F.col("n") * F.col("values")[i], F.lit(0.0))).alias(f"sum_{i}")
          for i in range(len(languages) + 2)))

    # Each language's probability of the text, its end and the language itself.
    ends = np.log10((documents + 1) / (totals[:-1] + 1)) + np.log10((documents + 1) / (documents + 1).sum())
    likely = F.array(*(F.col(f"sum_{i}") + float(ends[i]) for i in languages))
    best = F.array_max(likely)
    score = best + F.log10(F.aggregate(likely, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best)))
    return sums.select(
        "doc_id", "n_tokens",
        F.round(F.col(f"sum_{len(languages) + 1}") + int(documents.any())).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col(f"sum_{len(languages)}") + math.log10((int(documents.sum()) + 1) / (tokens + kinds + 1)))
        .alias("base_score"), score.alias("score"))


def _document_parts(docs: DataFrame, common: DataFrame, width: int) -> DataFrame:
    """Words to be joined with their values, and what each document's common words sum up to.

    Columns ``word``, ``doc_id``, ``n`` and ``sums``.  A document's own row has its sums and
    its number of words; the key of that row holds a space, so it meets no word."""
    rows = common.toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (rows["word"].tolist(), np.array(rows["values"].tolist(), np.float64).reshape(-1, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = shared.value
        places = {name.encode(): place for place, name in enumerate(names)}
        none = np.zeros((1, width))
        values = np.vstack([values, none])
        for batch in batches:
            keys, ids, numbers, sums = [], [], [], [none[:0]]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = (text.as_py() or "").encode().lower().split()
                place = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                rare = Counter([found[i] for i in np.flatnonzero(place < 0)])
                keys += [b" %d" % doc_id, *rare]
                ids += [doc_id] * (len(rare) + 1)
                numbers += [len(found), *rare.values()]
                sums += [values[place].sum(axis=0, keepdims=True), np.repeat(none, len(rare), axis=0)]
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()).cast(pa.string()), pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sums).ravel()))],
                ["word", "doc_id", "n", "sums"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "word string, doc_id long, n long, sums array<double>")


def document_likelihood(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score every document, learning from six sevenths of them.

    The fold that a document belongs to follows from its ``doc_id``.  ``vocabulary``
    is a sentencepiece model, by default that in the folder that TOKENIZER_DIR names.
    """
    small_batches(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_documents(docs, ~held_out, path)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
