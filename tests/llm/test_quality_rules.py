"""Counts of the quality rules against plain ones, and verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from gamelake.llm.quality_rules import judge, measure
from gamelake.llm.texts import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents

MODEL = tokenizer_file("piece_bpe_32k.model")
WORDS = "the quick harbour boats sail into evening wind while quiet water moves along stone bridges".split()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    texts = [*ODD_TEXTS, "a b c d a b c\na b\n\x1ca b\na b\n a b", "x\xa0y | <b> $1"]
    rows = measure(documents(spark, texts), MODEL).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text or "")
        assert (r.chars_per_token is None) == (r.n_words == 0)


def test_prose_stays_and_odd_tokens_go(spark):
    draw = random.Random(8)
    prose = [" ".join(draw.choices(WORDS, k=150)) for _ in range(100)]
    bytes_only = "".join(chr(draw.randrange(0x1300, 0x1350)) + " " for _ in range(150))
    rows = judge(measure(documents(spark, [*prose, bytes_only, "too short", None]), MODEL)).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:100])
    assert [(r.base_failed, r.kept) for r in rows[100:]] == [(False, False), (True, False), (True, False)]
    assert judge(measure(documents(spark, []), MODEL)).collect() == []
