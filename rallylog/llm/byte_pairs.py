"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

In byte-pair encoding every prefix of a piece of text has exactly one encoding,
and a token sequence is an encoding exactly when each pair of neighbours is what
BPE makes of their joint bytes.  So it is enough to keep, for every prefix, the
last token of its encoding: the token that ends there and fits the last token
of the prefix before it.  Appending bytes only adds entries, and after an edit
everything before it still holds.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm.corpus import small_batches, table

# The split pattern that belongs to the rank files: contractions, words,
# numbers, other signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
CACHED_PIECES = 150_000
CACHED_PAIRS = 400_000
TOGETHER = 1 << 20
NEVER = 1 << 31


class Vocabulary:
    """Tokens by rank, and which tokens may stand next to each other."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = list(map(len, self.tokens))
        # Every ending of a token, with the token's rank where it is complete.
        self.endings = {token[start:]: -1 for token in self.ranks for start in range(1, len(token))}
        self.endings.update(self.ranks)
        # Whether two tokens may stand side by side, by the number that both make.
        self.known_pairs: dict[int, bool] = {}
        self.coded: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Plain BPE of a few bytes: join the neighbours of lowest rank, leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE makes just these two tokens of their joint bytes; left -1: the start."""
        pair = [left, right] if left >= 0 else [right]
        if len(self.known_pairs) > CACHED_PAIRS:
            self.known_pairs.clear()
        known = self.known_pairs[left * len(self.tokens) + right] = self.merge(self.decode(pair)) == pair
        return known

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces in sorted order, so that each keeps the prefix it shares with the last."""
        prefix, ranks, coded = PrefixEncoding(self), self.ranks.get, self.coded
        for text in sorted(pieces):
            piece = text.encode()
            whole = ranks(piece)
            if whole is None:
                prefix.follow(piece)
            coded[text] = array("i", prefix.ids() if whole is None else (whole,)).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of whole texts, each as packed 32-bit integers."""
        for some in by_size(texts):
            divided = list(map(split, some))
            if len(self.coded) > CACHED_PIECES:
                self.coded.clear()
            found = set(chain.from_iterable(divided))
            self.learn(found.difference(self.coded))
            coded = {piece: self.coded[piece] for piece in found}
            for pieces in divided:
                yield b"".join(map(coded.__getitem__, pieces))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.sizes = vocabulary, vocabulary.sizes
        self.piece = b""
        self.last: list[int] = []
        self.follow(piece)

    def follow(self, piece: bytes) -> None:
        """Encode another piece; the entries of the prefix that both share still hold."""
        vocabulary, last, shared = self.vocabulary, self.last, 0
        endings, known, count = vocabulary.endings.get, vocabulary.known_pairs.get, len(self.sizes)
        for old, new in zip(self.piece, piece):
            if old != new:
                break
            shared += 1
        del last[shared:]
        for end in range(shared + 1, len(piece) + 1):
            start = end - 1
            while True:
                token = endings(piece[start:end])
                if token >= 0:
                    left = last[start - 1] if start else -1
                    fits = known(left * count + token)
                    if fits or fits is None and vocabulary.fits(left, token):
                        last.append(token)
                        break
                start -= 1
        self.piece = piece

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no earlier entry changes."""
        self.follow(self.piece + more)

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Put new bytes for those from start to end; entries before start stay."""
        self.follow(self.piece[:start] + new + self.piece[end:])

    def ids(self) -> list[int]:
        """The encoding, read backwards from the last prefix."""
        last, sizes, found, end = self.last, self.sizes, [], len(self.last)
        while end:
            token = last[end - 1]
            found.append(token)
            end -= sizes[token]
        found.reverse()
        return found


SPLITTER = regex.compile(SPLIT_PATTERN)
# The same pattern for texts in Latin letters, with its classes spelled out for
# the faster standard module.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")


def _latin_splitter() -> re.Pattern:
    kinds = {kind: "".join(re.escape(c) for c in map(chr, range(0x250)) if regex.match(kind, c))
             for kind in (r"\p{L}", r"\p{N}", r"\s")}
    pattern = SPLIT_PATTERN.replace(r"\S", "[^" + kinds[r"\s"] + "]")
    pattern = pattern.replace(r"[^\s\p{L}\p{N}]", "[^" + "".join(kinds.values()) + "]")
    for kind, signs in kinds.items():
        pattern = pattern.replace(kind, f"[{signs}]")
    return re.compile(pattern)


LATIN_SPLITTER = _latin_splitter()


def split(text: str) -> list[str]:
    """The pieces that are encoded separately."""
    return (SPLITTER if BEYOND_LATIN.search(text) else LATIN_SPLITTER).findall(text)


def by_size(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of neighbouring texts of about a million characters, or one longer text."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield some
            some, size = [], 0
    yield some


@lru_cache(4)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary, with its caches, for each Python worker."""
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """A rank file, read where the job starts; it goes to the tasks with the code."""
    with open(path, "rb") as file:
        return file.read()


def _ids(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    packed, offsets = bytearray(), [0]
    for ids in vocabulary.encode(text.as_py() or "" for text in texts):
        packed += ids
        offsets.append(len(packed) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(packed)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _bytes(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    tokens = pa.array(vocabulary.tokens, pa.binary()).take(ids.flatten())
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0), dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(np.append(np.int32(0), ends), tokens), b"")


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of each whole text; null counts as empty and gives no tokens.

    Special tokens are never produced: their text is encoded like any other."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _ids(texts, _vocabulary(rank_file))

    return run(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that each list of token ids stands for; null gives none."""
    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        return _bytes(lists, _vocabulary(rank_file))

    return run(ids)


def encode_and_decode(text: Column, rank_file: bytes) -> Column:
    """Token ids of each whole text, as :func:`encode` gives them, and the ``bytes`` that they decode to.

    Both in one column keep the ids in one Python worker, and its caches too."""
    @F.arrow_udf("struct<ids:array<int>,bytes:binary>")
    def run(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(rank_file)
        ids = _ids(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _bytes(ids, vocabulary)], ["ids", "bytes"])

    return run(text)


def encode_documents(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    ``rank_path`` names a tiktoken rank file; by default the multilingual one in
    the folder that TOKENIZER_DIR names.  The ids digest covers the decimal ids
    joined by commas, the other one the decoded bytes.
    """
    small_batches(spark)
    ranks = read_ranks(rank_path or default_ranks())
    coded = table(spark, tables_dir, "documents").select(
        "doc_id", encode_and_decode(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The multilingual rank file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
