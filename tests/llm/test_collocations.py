"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from gamelake.llm import collocations
from gamelake.llm.pair_filter import CELLS
from tests.llm.rows import ODD_TEXTS


def made_docs(draw: random.Random) -> list[tuple[str | None, str | None, int]]:
    """Texts in two languages and without one, with set phrases and odd texts."""
    words = [*"abcdefgh", "É", "new york", "once upon a time", "The cat", "once upon a"]
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for _ in range(60))
        rows.append((draw.choice(["en", "en", "de", None]), text, i))
    return [*rows, *[("en", t, 0) for t in ODD_TEXTS], rows[0], rows[0]]


def expected(rows: list, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                found.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        ranked = []
        for p, a in candidates.items():
            if any(
                len(q) > len(p) and 100 * b >= 80 * a and p in {q[i : i + len(p)] for i in range(len(q) - len(p) + 1)}
                for q, b in candidates.items()
            ):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(result)


def test_ranks_and_counts_are_exact(spark):
    rows = made_docs(random.Random(4))
    docs = spark.createDataFrame(rows, "lang string, text string, a long").repartition(5)
    for most in (5, 2000):
        found = sorted(tuple(r) for r in collocations.collocations(docs, most).collect())
        assert found == expected(rows, most)
    assert len(found) > 15


def counted(texts: pa.RecordBatch, pairs: np.ndarray | None = None) -> Counter:
    found = Counter()
    for lang, chunk in collocations.text_chunks([texts]):
        for n, phrases, counts in collocations.phrases_of(chunk, range(1, 5), pairs, lang):
            assert all(len(p.split(" ")) == n for p in phrases.to_pylist())
            found.update(dict(zip(phrases.to_pylist(), counts.tolist(), strict=True)))
    return found


def test_small_chunks_and_a_full_filter_change_no_count(monkeypatch):
    texts = pa.table({"text": [t for _, t, _ in made_docs(random.Random(6))]}).append_column("lang", pa.array(["en"] * 132))
    batch = texts.to_batches()[0]
    whole = counted(batch)
    full = np.full(CELLS // 64, 2**64 - 1, dtype=np.uint64)
    assert counted(batch, full) == whole
    assert all(" " not in p for p in counted(batch, full * np.uint64(0)))
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 700)
    assert counted(batch) == whole


def test_a_table_without_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, 10).collect() == []
