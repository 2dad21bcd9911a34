"""Suffix order and removal of repeats against brute force."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gamelake.llm import repeated_text
from gamelake.llm.repeated_text import LENGTH, compare_strings, deal_strings, remove_repeats
from gamelake.llm.suffix_order import suffix_order
from tests.llm.rows import ODD_TEXTS, documents


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 97, 98]), max_size=40))
def test_suffixes_in_order(letters):
    text = bytes(letters)
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts):
    seen, out = set(), []
    for text in texts:
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            string = text[i : i + LENGTH]
            if string in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        out.append((len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def removed(spark, texts):
    rows = remove_repeats(documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    return [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows]


def test_passages_copies_and_near_copies(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK", 1_000)  # some grams are frequent
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choices("abcdé \n", k=n))
    line, text = prose(150), prose(900)
    texts = [text, text]
    texts += [prose(draw.randint(0, 90)) + line + prose(draw.randint(0, 90)) for _ in range(40)]
    texts += [text[:i] + draw.choice(["", "x"]) + text[i + 1 :] for i in draw.choices(range(900), k=20)]
    texts += ["ab" * 200, "ab" * 150, text[:99], text[3:102], "\0" * 300]
    assert removed(spark, texts) == expected(texts)


def test_strings_of_a_frequent_gram_are_dealt_out(spark):
    draw = random.Random(7)
    prose = lambda n: "".join(draw.choices("abcdefgh ", k=n)).encode()
    line = prose(100)
    rows = [(1, i, 0, 69, prose(68) + line, True) for i in range(400)]
    runs = spark.createDataFrame(rows, "gram long, doc long, place long, n long, content binary, frequent boolean")
    dealt = deal_strings(runs.coalesce(1)).groupBy("gram").count()
    assert dealt.agg({"count": "max"}).first()[0] < 10
    seen, expected = set(), set()
    for _, doc, _, n, content, _ in rows:
        strings = [content[i : i + LENGTH] for i in range(n)]
        expected |= {(doc, i) for i, string in enumerate(strings) if string in seen}
        seen.update(strings)
    gone = compare_strings(runs.repartition(3)).collect()
    assert sorted((r.doc, r.place + i) for r in gone for i in range(r.n)) == sorted(expected)


def test_odd_documents(spark):
    texts = [t if t is None or len(t) < 9_000 else t[:2_000] for t in ODD_TEXTS]
    assert removed(spark, texts) == expected(texts)
    assert removed(spark, []) == []


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, ["x" * 50 + "y" * 60])
    assert [r.n_removed for r in remove_repeats(docs.union(docs)).collect()] == [0, 0]


def test_many_repeated_rows_lose_no_text(spark):
    draw = random.Random(3)
    prose = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line = prose(120)
    texts = [prose(90) + line + prose(90), prose(90) + line + prose(90)]
    docs = documents(spark, texts)
    copies = docs.filter("doc_id = 0").crossJoin(spark.range(40)).drop("id")
    rows = remove_repeats(copies.union(docs)).select("doc_id", "n_removed").collect()
    least = expected(texts)[1][1]
    assert sorted(map(tuple, rows)) == [(0, 0)] * 41 + [(1, least)]
