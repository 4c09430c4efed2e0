"""Benchmark decontamination with a generalised suffix automaton.

All test items go into one automaton over words.  A document's words stream
through it once; the automaton keeps the longest stretch that ends at the
current word and also stands in some item.  Words of stretches at least one
window long are hits.  Hit words are cut out of a document, or the document
goes as a whole when too much of it is hit.
"""

from __future__ import annotations

import pickle
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm.corpus import table

WINDOW = 10
# Most bytes of item text in one automaton; a larger benchmark takes several.
BLOCK_BYTES = 8 << 20
FOUND = "struct<n_words:int,hits:array<int>,items:array<string>,rest:string>"

# Words are runs of ASCII digits and letters, in lower case, and of all other
# characters beyond ASCII.
SIGNS = "\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f"
WORD = re.compile(f"[^{SIGNS}]+".encode())
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
                 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text; none for null."""
    return (text or "").encode().translate(TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton over the words of (item id, text) pairs.

    An item's windows are its runs of ``window`` words; an item of fewer words
    is one window, and one without words has none.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.codes.setdefault(w, len(self.codes)) for w in words(text)])
                 for item, text in items]
        for _, item_words in coded:
            last = 0
            for word in item_words:
                last = self._extend(last, word)
        # By state: items that own the window ending there, and its length.
        self.owners: list[set[str]] = [set() for _ in self.next]
        self.shorter: list[dict[int, set[str]]] = [{} for _ in self.next]
        for item, item_words in coded:
            state = 0
            for position, word in enumerate(item_words, 1):
                state = self.next[state][word]
                if position >= window:
                    self.owners[self._window_state(state)].add(item)
            if 0 < len(item_words) < window:
                self.shorter[state].setdefault(len(item_words), set()).add(item)
        self.least = min([window, *(n for found in self.shorter for n in found)])

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the state ``last``; the state of the longer prefix."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, word, known)
        return state

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the shorter stretches of ``known`` from its longer ones."""
        state = self._add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer stretch."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Word count, positions of hit words, and the items whose windows occur."""
        coded = list(map(self.codes.get, words(text)))
        following, link, length = self.next, self.link, self.length
        hits: set[int] = set()
        items: set[str] = set()
        state = matched = 0
        for position, word in enumerate(coded, 1):
            if word is None:
                state = matched = 0
                continue
            while word not in following[state] and state:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.least:
                self._report(state, matched, position, hits, items)
        return len(coded), sorted(hits), sorted(items)

    def _report(self, state: int, matched: int, position: int, hits: set[int], items: set[str]) -> None:
        if matched >= self.window:
            hits.update(range(position - self.window, position))
            items |= self.owners[self._window_state(state)]
        while state > 0:
            for n, owners in self.shorter[state].items():
                if n <= matched:
                    hits.update(range(position - n, position))
                    items |= owners
            state = self.link[state]


@lru_cache(4)
def _automaton(packed: bytes, window: int) -> ItemAutomaton:
    """One automaton for each Python worker and block of items."""
    return ItemAutomaton(pickle.loads(packed), window)


def _scan(text: Column, blocks: list[bytes], window: int) -> Column:
    @F.arrow_udf(FOUND)
    def run(texts: pa.Array) -> pa.Array:
        counts = [0] * len(texts)
        hits: list[set[int]] = [set() for _ in counts]
        items: list[set[str]] = [set() for _ in counts]
        for packed in blocks:
            automaton = _automaton(packed, window)
            for place, text in enumerate(texts):
                counts[place], positions, names = automaton.scan(text.as_py())
                hits[place].update(positions)
                items[place].update(names)
        rest = [without_words(text.as_py(), found) if found else None for text, found in zip(texts, hits)]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int32()), pa.array(map(sorted, hits), pa.list_(pa.int32())),
             pa.array(map(sorted, items), pa.list_(pa.string())), pa.array(rest, pa.string())],
            ["n_words", "hits", "items", "rest"])

    # Taken for non-deterministic, it runs once even where a filter and a column use it.
    return run.asNondeterministic()(text)


def without_words(text: str, positions: set[int]) -> str:
    """The text without the words at the given positions."""
    raw, kept, start = text.encode(), [], 0
    for position, word in enumerate(WORD.finditer(raw)):
        if position in positions:
            kept.append(raw[start:word.start()])
            start = word.end()
    return b"".join([*kept, raw[start:]]).decode()


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document a column ``leak``: its word count, the positions of hit words, the
    items that they come from, and the ``rest`` of the text without them (null if none is hit).

    Reads ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``; null
    texts have no words.  The items are cut into blocks of about ``block_bytes``, each
    with an automaton of its own, and a task keeps few automata at a time.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    blocks = []
    for number in range(count):
        rows = benchmark.where(block == number).select(F.col("item_id").cast("string"), "text").distinct()
        blocks.append(pickle.dumps([(r[0] or "", r[1]) for r in rows.collect()]))
    return docs.withColumn("leak", _scan(F.col("text"), blocks, window))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  most_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of documents; drop those of which more than
    ``most_coverage`` is hit.  Clean documents stay as they are, null and empty texts and
    repeated rows included, and so do all other columns."""
    # Packed, so that a column of the documents may be named like one of the findings.
    found = find_leaks(docs.select(F.struct("*").alias("doc"), "text"), benchmark, window)
    kept = found.where(F.size("leak.hits") <= most_coverage * F.col("leak.n_words"))
    return kept.select(*(F.coalesce("leak.rest", "text").alias(name) if name == "text" else F.col("doc")[name].alias(name)
                         for name in docs.columns))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    leak = find_leaks(table(spark, tables_dir, "documents").select("doc_id", "text"),
                      table(spark, tables_dir, "benchmark"))
    return leak.select(
        "doc_id",
        F.col("leak.n_words").cast("long").alias("n_words"),
        F.size("leak.hits").cast("long").alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.size("leak.hits") > 0).alias("contaminated"),
    )
