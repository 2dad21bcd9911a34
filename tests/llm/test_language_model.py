"""The character model: probabilities, and verdicts on held-out texts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from gamelake.llm import language_model
from gamelake.llm.language_model import CHARACTERS, ORDER, classify, count_ngrams, kneser_ney, score
from tests.llm.rows import ODD_TEXTS, documents

WORDS = "the of and a harbour boat sails evening wind quiet water morning stone bridge river light".split()


def log_probability(weights: dict, context: str, character: str) -> float:
    """By the definition: the gains of what the character ends, and the back-offs of what ends before it."""
    whole = context + character
    gains = sum(weights.get(whole[i:], (0, 0))[0] for i in range(len(whole)))
    return gains + sum(weights.get(context[i:], (0, 0))[1] for i in range(len(whole))) - math.log(CHARACTERS)


def reference(counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities from a dense table with one dimension for each character of an n-gram."""
    lower = reference((counts > 0).sum(axis=0)) if counts.ndim > 1 else np.full(len(counts), 1 / CHARACTERS)
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    amounts = np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1, k - 0.1) for k in (1, 2, 3))])
    discount = amounts[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    known = np.maximum(total, 1)
    found = (counts - discount) / known + discount.sum(axis=-1, keepdims=True) / known * lower
    return np.where(total > 0, found, lower)


def test_probabilities_add_up_and_follow_the_counts(spark, scratch):
    counts = np.random.default_rng(1).poisson(0.5, (6, 6, 6))
    counts[2, 3] = 0
    letters = "ab \né中"
    rows = [("".join(letters[i] for i in at), int(n)) for at, n in np.ndenumerate(counts) if n]
    model = kneser_ney(spark.createDataFrame(rows, "ngram string, n long"), 3, scratch)
    weights = {r.ngram: (r.gain, r.back_off) for r in model.collect()}
    p = lambda context, character: math.exp(log_probability(weights, context, character))
    found = np.array([[[p(a + b, c) for c in letters] for b in letters] for a in letters])
    unseen = np.array([[p(a + b, "?") for b in letters] for a in letters]) * (CHARACTERS - len(letters))
    assert np.allclose(found.sum(axis=-1) + unseen, 1) and (found > 0).all()
    assert np.allclose(found, reference(counts))
    assert np.allclose(found[2, 3], reference((counts > 0).sum(axis=0))[3])


def test_surprise_follows_every_character_over_all_shards(spark, scratch, monkeypatch):
    texts = ["the boat sails", "the bridge", "вечер у моря", "вечер", "晚上的港口", "", "the bridge"]
    frame = spark.createDataFrame([(t, t) for t in [*texts, "new 海 text"]], "text_id string, text string")
    trusted = frame.filter("text != 'new 海 text'")
    counts = Counter()
    for text in texts:
        padded = "\n" * (ORDER - 1) + text
        counts.update(padded[i : i + ORDER] for i in range(len(text)))
    assert {r.ngram: r.n for r in count_ngrams(trusted).collect()} == counts
    model = kneser_ney(count_ngrams(trusted), ORDER, f"{scratch}/a")
    weights = {r.ngram: (r.gain, r.back_off) for r in model.collect()}
    monkeypatch.setattr(language_model, "SHARD_ROWS", 60)
    trained = language_model.train(trusted, f"{scratch}/b")
    assert trained.count() > 120
    found = {r.text_id: r.surprise for r in language_model.score(frame, trained, f"{scratch}/b").collect()}
    assert found.keys() == {*texts, "new 海 text"}
    for text, surprise in found.items():
        padded = "\n" * (ORDER - 1) + text
        logs = [log_probability(weights, padded[i : i + ORDER - 1], c) for i, c in enumerate(text)]
        assert math.isclose(surprise, -sum(logs) / max(1, len(text)), rel_tol=1e-5)


def test_letters_of_any_script_are_told_apart(spark):
    draw = random.Random(4)
    words = "вечер море лодка мост река свет камень утро ветер вода".split()
    prose = [" ".join(draw.choices(words, k=120)) for _ in range(60)]
    # Words of the same lengths from other letters, made up for the test.
    junk = ["".join(c if c == " " else draw.choice("щъыэюжфцчш") for c in text) for text in prose[:10]]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify(documents(spark, [*prose, *junk]), labels).collect()}
    assert all(kept[i] for i in range(40, 60)) and not any(kept[i] for i in range(60, 70))


def test_new_texts_stay_where_few_are_trusted(spark):
    draw = random.Random(5)
    syllables = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er", "is")]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    prose = [" ".join(word() for _ in range(200)) for _ in range(90)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify(documents(spark, prose), labels).collect()}
    assert sum(kept[i] for i in range(40, 90)) >= 48


def test_held_out_prose_stays_and_junk_goes(spark):
    draw = random.Random(3)
    prose = [" ".join(draw.choices(WORDS, k=120)) for _ in range(300)]
    junk = ["".join(draw.choices("xqzjk$%&|#", k=500)) for _ in range(20)]
    docs = documents(spark, [*prose, *junk, *ODD_TEXTS[:6]])
    labels = spark.createDataFrame([(i, 1, 0 if i else None) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify(docs, labels).collect()}
    assert len(kept) == 326
    assert sum(kept[i] for i in range(200, 300)) >= 98
    assert not any(kept[i] for i in range(300, 320))
    assert kept[320] and kept[321]  # nothing to hold against a text without characters


def test_without_trusted_texts_everything_stays(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert all(r.kept for r in classify(documents(spark, ODD_TEXTS), labels).collect())
    assert classify(documents(spark, []), labels).collect() == []


def test_workers_need_little_memory(spark, scratch, monkeypatch):
    functions, frame = [], type(spark.range(1))
    call = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, f, *rest: (functions.append(f), call(df, f, *rest))[1])
    texts = spark.createDataFrame([("a", "some text")], "text_id string, text string")
    count_ngrams(texts)
    score(texts, spark.createDataFrame([(1, 0.5, 0.5)], "key long, gain float, back_off float"), scratch)
    many = ["".join(random.Random(k).choices("abcdefgh ", k=4000)) for k in range(1000)]
    batch = pa.RecordBatch.from_pydict({"text_id": many, "text": many})
    for f in functions:
        tracemalloc.start()
        try:
            for _ in f(iter([batch])):
                pass
            assert tracemalloc.get_traced_memory()[1] < 100e6
        finally:
            tracemalloc.stop()
    assert len(functions) == 2
