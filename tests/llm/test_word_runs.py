"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np

from gamelake.llm.word_runs import collapse_runs, find_runs
from tests.llm.rows import ODD_TEXTS, documents


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    """Every period from the shortest one on, word by word."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        for i in range(n - period + 1):
            if i < n - period and words[i] == words[i + period]:
                continue
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            start = i + 1
    return sorted((s, length, period) for (s, length), period in found.items())


def made_words(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(80))]
    if words:
        start, period = draw.randrange(len(words)), draw.randrange(1, 12)
        for i in range(start + period, draw.randrange(start, len(words)) + 1):
            words[i] = words[i - period]
    return words


def test_all_runs_of_short_texts_are_found():
    draw, n_runs = random.Random(5), 0
    for _ in range(4000):
        words = made_words(draw)
        expected = runs_by_trial(words)
        n_runs += len(expected)
        assert find_runs(np.array(words, dtype=np.int32)) == expected
    assert n_runs > 1000


def test_long_periods_and_nested_runs():
    verse = [*range(300), 7, 7, 7, 7, 7, 7, 7]
    expected = [(300, 7, 1), (607, 7, 1), (914, 7, 1), (1221, 7, 1), (1528, 7, 1)]
    assert find_runs(np.array(verse * 5)) == sorted([(0, 1535, 307), *expected])


def test_texts_keep_one_period_of_each_run(spark):
    texts = ["so la la la la la la end", "a b a b\ta b\na b a c", "a b a b a b", *ODD_TEXTS]
    rows = {r.doc_id: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].collapsed == "so la end" and [tuple(r) for r in rows[0].runs] == [(1, 6, 1)]
    assert rows[1].collapsed == "a b c" and [tuple(r) for r in rows[1].runs] == [(0, 9, 2)]
    assert rows[2].collapsed == "a b a b a b" and rows[2].runs == []
    for i, text in enumerate(ODD_TEXTS, 3):
        words = (text or "").encode().split()
        left = [b"word"] if len(words) > 10 else words
        assert (rows[i].n_words, rows[i].collapsed) == (len(words), b" ".join(left).decode())


def test_a_table_without_rows(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
