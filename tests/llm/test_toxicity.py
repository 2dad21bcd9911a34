"""Toxicity scores: the two word models, and verdicts on held-out texts. All
texts are made up for the tests."""

from __future__ import annotations

import math
import random

from gamelake.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents

ENDS = "nd rt st lm ck".split()
PLAIN = [a + b + c for a in "bakelomitusareno" for b in "aeiou" for c in ENDS]
RUDE = ["grumph", "zorkish"]


def made_texts(draw: random.Random, n: int) -> tuple[list[str], list[int]]:
    """Texts of plain words, of which every third one has rude words in it."""
    texts, toxic = [], []
    for i in range(n):
        words = draw.choices(PLAIN, k=draw.randrange(20, 120))
        if i % 3 == 0:
            words[:: 1 + len(words) // 4] = draw.choices(RUDE, k=len(words[:: 1 + len(words) // 4]))
        texts.append(" ".join(words).capitalize() + ".")
        toxic.append(int(i % 3 == 0))
    return texts, toxic


def test_held_out_texts_are_told_apart(spark):
    texts, toxic = made_texts(random.Random(1), 300)
    labels = spark.createDataFrame(list(enumerate(toxic[:240])), "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, [*texts, *ODD_TEXTS]), labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    right = [(rows[i].score >= 0.5) == bool(toxic[i]) for i in range(240, 300)]
    assert sum(right) >= 58
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert rows[300].n_words == rows[301].n_words == 0 and rows[300].score == rows[301].score < 0.5


def test_evidence_is_the_sum_of_weights(spark):
    weights = [(None, "mean", 2.0), (None, "you", 0.5), ("mean", "you", -1.0), ("", "you", 0.25), ("are", "mean", 4.0)]
    table = spark.createDataFrame(weights, "before string, word string, weight double")
    texts = ["You are MEAN, you!", "nothing here", "mean"]
    docs = documents(spark, texts).select("doc_id", "text")
    found = {r.doc_id: r for r in toxicity.evidence(docs, table).collect()}
    assert [found[i].n_words for i in range(3)] == [4, 2, 1]
    total = 2 * 0.5 + 2.0 + 0.25 + 4.0 - 1.0
    assert math.isclose(found[0].evidence, total / (4 + toxicity.PADDING))
    assert found[1].evidence == 0 and math.isclose(found[2].evidence, 2.0 / (1 + toxicity.PADDING))


def test_word_probabilities_leave_room_for_new_words(spark):
    texts, toxic = made_texts(random.Random(2), 90)
    rows = spark.createDataFrame([(t, bool(y)) for t, y in zip(texts, toxic, strict=True)], "text string, is_toxic boolean")
    pairs = toxicity.count_pairs(rows)
    model = {r.word: r for r in toxicity.word_model(pairs).collect()}
    assert set(RUDE) < set(model) <= {*PLAIN, *RUDE}
    assert all(0 < r.p_toxic < 1 and 0 < r.p_other < 1 for r in model.values())
    for kind in ("p_toxic", "p_other"):
        assert 0.8 < sum(r[kind] for r in model.values()) < 1.2  # words that say nothing share one probability
    assert all(model[w].p_toxic > 5 * model[w].p_other for w in RUDE)


def test_without_one_kind_or_without_rows(spark):
    docs = documents(spark, ["one text", "another text"])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, none).collect()] == [0, 0]
    only = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, only).collect()] == [0, 0]
    assert toxicity.score_toxicity(documents(spark, []), only).collect() == []
