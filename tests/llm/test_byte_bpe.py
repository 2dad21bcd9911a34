"""Merge replay against the tiktoken library, and the round trip."""

from __future__ import annotations

import random
import sys

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gamelake.llm.byte_bpe import SPLIT, MergeReplay, decode_ids, encode_texts, read_ranks, text_encoder
from gamelake.llm.texts import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents

VOCABULARY = tokenizer_file("byte_bpe_50k.tiktoken")
RANKS = read_ranks(VOCABULARY)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})
ENCODE = text_encoder(RANKS)


def ids(content: bytes) -> list[int]:
    return np.frombuffer(content, dtype="<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "in", "the", " ", "  ", "\n", "'s", "é", "中", "12", "!!", "\xa0", "😀"]), max_size=30))
def test_same_ids_as_the_library(parts):
    text = "".join(parts)
    assert ids(ENCODE([text])[0]) == LIBRARY.encode_ordinary(text)


def test_a_lower_rank_that_becomes_possible_is_merged_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257, b"cab": 258}
    own = tiktoken.Encoding("made up", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = [b"abcab", b"ababc", b"cabab", b"ab" * 9 + b"c"]
    assert [ids(x) for x in MergeReplay(ranks).encode(words)] == [own.encode_ordinary(w.decode()) for w in words]


def test_words_of_all_lengths():
    draw = random.Random(3)
    words = ["".join(draw.choices(["th", "e", "in", "q", "é", "中", "ing", "s"], k=k % 90)) for k in range(20_000)]
    found = MergeReplay(RANKS).encode([w.encode() for w in words])
    assert [ids(x) for x in found] == [LIBRARY.encode_ordinary(w) for w in words]


def test_merges_need_few_calls_for_each_word():
    draw = random.Random(5)
    words = list({"".join(draw.choices("aeinrst", k=10)).encode() for _ in range(5000)})
    replay, calls = MergeReplay(RANKS), 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        replay.encode(words)
    finally:
        sys.setprofile(None)
    assert calls < 2 * len(words)


def test_odd_documents_round_trip(spark):
    texts = [*ODD_TEXTS, "<|endoftext|> is text"]
    rows = decode_ids(encode_texts(documents(spark, texts), VOCABULARY), VOCABULARY).collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts):
        assert r.decoded.decode() == (text or "")
        assert ids(r.token_ids) == LIBRARY.encode_ordinary(text or "")


def test_no_documents(spark):
    assert encode_texts(documents(spark, []), VOCABULARY).collect() == []
