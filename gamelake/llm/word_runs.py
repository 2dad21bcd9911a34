"""Stretches of a text that repeat the same words over and over.

A run is a stretch with period q, in which words q apart are equal, that covers
its period at least LEAST_ROUNDS times and can't be made longer. Words come in
one after the other. For each power of two, 2**j, the last completed block of
2**j words but one is watched for: it is the catcher of every period from 2**j
to 2**(j+1)-1. Each new word ends a window of 2**j words, and if that window
equals the catcher's block, words agree at the distance between the two. How far
they agree before and behind gives a square, and squares that meet are one run.

A new word meets one catcher for each j, so all words of a text are compared
with the catchers of one level in a single step of numpy. Windows are compared
by a hash, which can't miss equal ones; words themselves decide what is a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamelake.llm.texts import keyed_texts, map_pieces

#: A run holds this many of its periods, and this many words.
LEAST_ROUNDS, LEAST_WORDS = 4, 6

_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal elements that two arrays begin with."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        end = min(n, at + step)
        differs = a[at:end] != b[at:end]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, step * 2
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in an array of word numbers, by
    start and period."""
    n, size = len(words), 1
    windows = words.astype(np.uint64) * _FACTOR
    found: dict[tuple[int, int], int] = {}
    #: Behind each word, how far the longest known run over that word reaches.
    reach = np.zeros(n, dtype=np.int64)
    while LEAST_ROUNDS * size <= n:
        catchers = np.repeat(windows[::size], size)[: len(windows) - size]
        later = np.flatnonzero(windows[size:] == catchers) + size
        if len(later):
            block = (later // size - 1) * size
            new = reach[block] < later + size  # within a known run, windows agree at multiples of its period
            later, block = later[new], block[new]
            square_end: dict[int, int] = {}
            for b, i in zip(block.tolist(), later.tolist(), strict=True):
                period = i - b
                if i < square_end.get(period, 0):
                    continue
                start = b - agreement(words[:b][::-1], words[:i][::-1])
                end = i + agreement(words[b:], words[i:])
                square_end[period] = end
                if end - start >= max(LEAST_WORDS, LEAST_ROUNDS * period):
                    found[start, end] = min(period, found.get((start, end), period))
                    reach[start:end] = np.maximum(reach[start:end], end)
        # Windows of twice the size: each followed by the one that starts behind it.
        ahead = windows[size:]
        windows = windows[: len(ahead)]
        windows = (windows ^ (windows >> _SHIFT)) * _FACTOR + ahead
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeats(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of n words a run holds behind its first period."""
    edges = np.zeros(n + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return edges[:-1].cumsum() > 0


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with each run cut down to one period.

    Returns doc_id, n_words, runs (start, length and period in words, by start
    and period) and collapsed (the words that are left, a space between them).
    Words are what white space of ASCII separates. A null or empty text has no
    words and no runs, and its collapsed text is empty. Repeated rows are
    treated alike, one row out for each row in; other columns are left behind.
    """

    def start():
        def call(texts: list[str]) -> dict[str, list | pa.Array]:
            counts, runs, left = [], [], []
            for text in texts:
                words = text.encode().split()
                numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
                found = find_runs(numbers)
                if found:
                    words = [w for w, again in zip(words, repeats(len(words), found).tolist(), strict=True) if not again]
                counts.append(len(numbers))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                left.append(b" ".join(words).decode())
            return {"n_words": counts, "runs": pa.array(runs, _RUN_TYPE), "collapsed": pa.array(left, pa.string())}

        return call

    added = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_pieces(keyed_texts(docs, id_col, text_col), "text", start, added)
