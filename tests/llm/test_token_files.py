"""Token files against the tokenizers library, and the codec's round trip."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelake.llm.simple8b import pack, unpack
from gamelake.llm.texts import tokenizer_file
from gamelake.llm.token_files import read_token_files, word_encoder, write_token_files
from tests.llm.rows import ODD_TEXTS, documents

CONTENT = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_str(CONTENT.decode())
ENCODE = word_encoder(LIBRARY)


def library(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 60_000), st.integers(0, 2**64 - 1), st.just(0)), max_size=400))
def test_packed_integers_come_back(values):
    values = np.array(values, dtype=np.uint64)
    assert (unpack(*pack(values), len(values)) == values).all()


@settings(deadline=None)
@given(st.lists(st.sampled_from([*"aBcÉßİ'., \n\x1ć", "ing", "The", "'s", "中", "!!", "12", "\xa0", "<|ENDOFTEXT|>", "<|endoftext|>"]), max_size=25))
def test_same_ids_as_the_library(parts):
    text = "".join(parts)
    assert ENCODE(pa.array([text, text]))[0].tolist() == library(text) * 2


def test_files_hold_documents_in_order(spark, scratch):
    texts = [*ODD_TEXTS, "Words, and more words."]
    docs = documents(spark, texts, first=5).union(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None)))
    write_token_files(docs.repartition(4), CONTENT, 1, f"{scratch}/tokens")
    rows = read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(5, 5 + len(texts))]
    start = 0
    for r, text in zip(rows, ["no id", *texts]):
        assert (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, [*library(text or ""), 1])
        start += r.n_tokens


def test_no_documents(spark, scratch):
    write_token_files(documents(spark, []), CONTENT, 1, f"{scratch}/tokens")
    assert read_token_files(spark, f"{scratch}/tokens").collect() == []
