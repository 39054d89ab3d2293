"""Token counts against the tokenizer library, and chunks against whole texts."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudlens.llm.token_counts import TOKENIZER_FILE, TokenCounter, document_token_counts, read_tokenizer, token_counts

# Pieces that words, white space and special tokens meet at.
PIECES = ["a", "e", "th", "ing", " the", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "'s", "'", "12", "²", ".", "!?", "é", "ß", "中文", "😀", "_", "\x00", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.load(read_tokenizer())


def test_counts_equal_the_library_and_chunks_the_whole(library, counter):
    @settings(max_examples=500, deadline=None)
    @given(st.one_of(st.lists(st.sampled_from(PIECES)).map("".join), st.text()), st.integers(1, 9))
    def check(text, size):
        text = text.encode("utf-8", "replace").decode()
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == expected
        chunks = [counter.summary(text[i : i + size]) for i in range(0, len(text), size)]
        assert not chunks or counter.total(reduce(counter.join, chunks)) == expected
        assert len(chunks) < 3 or counter.total(counter.join(chunks[0], reduce(counter.join, chunks[1:]))) == expected

    check()


def test_a_long_word_without_borders(library, counter):
    word = "".join(chr(97 + i * i * 7 % 26) for i in range(20_000))
    assert counter.count(word) == len(library.encode(word).ids)


def test_rows_with_odd_texts(spark, library):
    giant = "many words, " * 40 + "x" * 150 + " 's end"
    texts = {1: None, 2: "", 3: "one two", 4: giant, 5: " " * 300}
    rows = [*texts.items(), (3, "one two"), (4, giant), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n_tokens int, hash string")
    got = token_counts(docs, read_tokenizer(), limit=2, chunk_chars=100).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(((*r, r[2] > 2) for r in expected), key=str)
    assert token_counts(docs.limit(0), read_tokenizer()).count() == 0


def test_every_document_is_counted(spark, tiny, library):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, tiny).collect()}
    sizes = {d.doc_id: len(library.encode(d.text or "", add_special_tokens=False).ids) for d in docs}
    assert got == {d.doc_id: (len((d.text or "").encode()), sizes[d.doc_id], sizes[d.doc_id] > 1024) for d in docs}
