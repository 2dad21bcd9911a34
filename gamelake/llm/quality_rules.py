"""Rules that tell usable prose from junk by counts and tokeniser fertility.

Besides plain counts of words, symbols and repeats, each text is measured with
a public vocabulary: characters per token, the share of tokens that stand for
single bytes, and the entropy of the tokens. What is usual differs by
language, so the bands outside which a text is rejected are set for each
language from the quartiles of the whole corpus.
"""

from __future__ import annotations

import gc
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gamelake.llm.texts import keyed_texts, map_pieces
from gamelake.sources.tables import shared_dir

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
KEPT_WORDS = 400_000

#: Texts with fewer words are rejected and tell nothing about a language.
MIN_WORDS = 50
#: A text is rejected if more of its words, in percent, stand in repeated windows.
MAX_REPEAT_PERCENT = 50
#: Quartile distances that a band reaches beyond the quartiles.
FENCE = 3.0
#: The least a band reaches from the median, as languages of few texts or
#: without byte tokens have quartiles that lie close together.
LEAST_REACH = {"chars_per_token": 0.2, "byte_share": 0.05, "token_entropy": 1.0}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: list) -> int:
    """Words that stand in a 3-word window found twice or more in the list."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return covered.count(1)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def entropy(ids: np.ndarray) -> float:
    """Bits per token of the tokens' own distribution."""
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(share * np.log2(share)).sum()) + 0.0


def measure(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and fertility of every text, one row for each row of `docs`:
    doc_id, lang and the columns of MEASURES.

    Words are runs without ASCII white space. `model` is the content of a
    sentencepiece model with byte fallback; words are encoded one by one. A
    text without words has counts of 0 and null fertility.
    """

    def start():
        tokenizer = SentencePieceProcessor(model_proto=model)
        single = np.array([tokenizer.is_byte(i) for i in range(tokenizer.vocab_size())])
        encoded: dict[bytes, bytes] = {}
        gc.disable()  # millions of short-lived tuples and no cycles

        def fertility(words: list[bytes], chars: int) -> tuple:
            ids = np.frombuffer(b"".join(map(encoded.__getitem__, words)), dtype=np.uint32)
            return (chars / len(ids), float(single[ids].mean()), entropy(ids)) if len(ids) else (None, None, None)

        def call(texts: list[str]) -> dict[str, list]:
            if len(encoded) > KEPT_WORDS:
                encoded.clear()
            words_of = [t.encode().split() for t in texts]
            new = list({w for words in words_of for w in words}.difference(encoded))
            ids_of = tokenizer.encode([w.decode() for w in new], num_threads=1)
            encoded.update((w, np.array(ids, dtype=np.uint32).tobytes()) for w, ids in zip(new, ids_of))
            rows = []
            for text, words in zip(texts, words_of):
                chars = len(text) - sum(map(text.count, SPACES))
                counts = (len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words))
                rows.append((*counts, *fertility(words, chars)))
            return dict(zip((c.split()[0] for c in MEASURES.split(", ")), map(list, zip(*rows))))

        return call

    keyed = keyed_texts(docs, id_col, text_col, F.col(lang_col).alias("lang"))
    return map_pieces(keyed, "text", start, MEASURES)


def language_bands(measured: DataFrame) -> DataFrame:
    """For each language the lowest and highest usual value of each fertility
    measure: lang, <measure>_low and <measure>_high."""
    quartiles = {m: F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in LEAST_REACH}
    found = measured.filter(F.col("n_words") >= MIN_WORDS).groupBy("lang").agg(*quartiles.values())
    bands: list[Column] = []
    for m, reach in LEAST_REACH.items():
        low, mid, high = (F.col(m)[i] for i in range(3))
        bands.append(F.least(low - FENCE * (high - low), mid - reach).alias(f"{m}_low"))
        bands.append(F.greatest(high + FENCE * (high - low), mid + reach).alias(f"{m}_high"))
    return found.select("lang", *bands)


def judge(measured: DataFrame) -> DataFrame:
    """Adds base_failed (too short or mostly repeats) and kept.

    A text is kept if it did not fail and its characters per token, share of
    byte tokens and token entropy lie within the bands of its language. High
    entropy alone rejects nothing, as it rises with the length of a text.
    Null languages count as one language.
    """
    shared_dir(measured.sparkSession)
    measured = measured.checkpoint()  # read for the bands and for the verdicts
    bands = language_bands(measured).withColumnRenamed("lang", "band_lang")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = (
        F.col("chars_per_token").between(F.col("chars_per_token_low"), F.col("chars_per_token_high"))
        & (F.col("byte_share") <= F.col("byte_share_high"))
        & (F.col("token_entropy") >= F.col("token_entropy_low"))
    )
    return (
        measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(usual, F.lit(False)))
        .select(*measured.columns, "base_failed", "kept")
    )
