"""Token ids equal those of the reference tokenizer library, and decode to the text."""

from __future__ import annotations

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rallylog.llm import byte_pairs as bp


@pytest.fixture(scope="module")
def vocabulary():
    return bp.Vocabulary(bp.read_ranks(bp.default_ranks()))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                             special_tokens={})


def ids(packed: bytes) -> list[int]:
    return list(memoryview(packed).cast("i"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("theinrosa THE'19\n\t!é漢🙂\x1c\x85\xa0²ª\u0301"), max_size=40), max_size=4))
def test_same_ids_as_library(vocabulary, library, texts):
    assert [ids(x) for x in vocabulary.encode(texts)] == [library.encode_ordinary(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24f), max_size=40))
def test_latin_texts(vocabulary, library, text):
    assert ids(next(iter(vocabulary.encode([text])))) == library.encode_ordinary(text)
    assert bp.split(text) == bp.SPLITTER.findall(text)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("abeinrst"), max_size=30), st.text(st.sampled_from("abeinrst"), max_size=9),
       st.integers(0, 30), st.integers(0, 30))
def test_appends_and_edits_are_exact(vocabulary, text, new, start, length):
    piece, more = text.encode(), new.encode()
    prefix = bp.PrefixEncoding(vocabulary, piece)
    prefix.edit(start, start + length, more)
    prefix.append(b"tion")
    whole = piece[:start] + more + piece[start + length:] + b"tion"
    assert prefix.ids() == bp.PrefixEncoding(vocabulary, whole).ids() == vocabulary.merge(whole)


def test_documents_with_odd_rows(spark, tmp_path, library):
    texts = [None, "", "a" * 3000, "<|endoftext|> is plain text", "same", "same"]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in bp.encode_documents(spark, str(tmp_path)).collect()}
    assert [rows[i].n_tokens for i in range(6)] == [len(library.encode_ordinary(t or "")) for t in texts]


def test_columns_agree(spark):
    ranks = bp.read_ranks(bp.default_ranks())
    texts = spark.createDataFrame([("Some text, été 漢字\n",), (None,), ("",)], "text string")
    ids = texts.select("text", bp.encode(F.col("text"), ranks).alias("ids"),
                       bp.encode_and_decode(F.col("text"), ranks).alias("both"))
    for r in ids.select("*", bp.decode(F.col("ids"), ranks).alias("bytes")).collect():
        assert r.ids == r.both.ids and bytes(r.bytes) == bytes(r.both.bytes) == (r.text or "").encode()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert bp.encode_documents(spark, str(tmp_path)).count() == 0


def test_vocabulary_comes_from_the_tokenizer_folder():
    assert os.path.isfile(bp.default_ranks())
