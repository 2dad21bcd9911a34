"""Phrases whose words stand together far more often than apart.

Counts are kept as sorted streams, as external language-model estimation does. A
phrase is cut in two at each place; the counts of the first parts come from the
stream in prefix order and those of the rest from the stream in suffix order, both
by merge joins, so nothing is looked up in hash tables. The count of a longer
phrase reaches the phrases within it in the same way.

A phrase can only be frequent if the pairs of words in it are. Pairs are counted
first, and the longer phrases made of frequent pairs alone then.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.pair_filter import filter_of, hashes, holds
from gamelake.sources.tables import output_root, write_table

#: Words in the longest phrase, and occurrences that make a phrase a candidate.
LONGEST, LEAST_COUNT = 4, 30
#: A phrase is part of a longer one that has this share (in percent) of its places.
WITHIN_LONGER = 80

#: Text that is counted at once in a task.
CHUNK_BYTES = 3_000_000

#: Marks the end of a piece; no such byte stands in UTF-8.
_END = b"\xff"
_TO_ENDS = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and text of about CHUNK_BYTES, small letters and with a line end
    behind each piece. Texts longer than that are cut between pieces."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, value in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            text = (value.as_py() or "").encode().lower().translate(_TO_ENDS) + b"\n"
            at = 0
            while at < len(text):
                end = len(text) if len(text) - at <= CHUNK_BYTES else text.find(b"\n", at + CHUNK_BYTES) + 1
                held.setdefault(lang, []).append(text[at:end])
                sizes[lang] = sizes.get(lang, 0) + end - at
                at = end
                if sum(sizes.values()) >= CHUNK_BYTES:
                    largest = max(sizes, key=sizes.get)
                    yield largest, b"".join(held.pop(largest))
                    del sizes[largest]
    for lang, texts in held.items():
        yield lang, b"".join(texts)


def word_numbers(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a chunk, the number of each word in it, and which
    numbers are words at all and not the end of a piece."""
    found = pa.array(text.replace(b"\n", b" " + _END + b" ").split(), pa.binary()).dictionary_encode()
    numbers, is_end = found.indices.to_numpy().astype(np.int64), pc.equal(found.dictionary, _END)
    return pc.if_else(is_end, b"", found.dictionary).cast(pa.string()), numbers, ~np.asarray(is_end)[numbers]


def phrases_of(text: bytes, lengths: range, pairs: np.ndarray | None, lang: str) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Number of words, phrases and their counts in a chunk, for each length."""
    words, numbers, is_word = word_numbers(text)
    joins = is_word[1:].copy()  # whether a phrase may go on from a word to the next one
    if pairs is not None:
        known = hashes(words.to_pylist(), lang)
        joins &= holds(pairs, known[numbers[:-1]], known[numbers[1:]])
    # Where phrases start, the number of the phrase there, and the words of each number.
    starts, phrase, parts = np.flatnonzero(is_word), numbers[is_word], [np.arange(len(words))]
    for n in range(1, lengths.stop):
        if n > 1:
            more = starts + n - 1 < len(numbers)
            more[more] = joins[starts[more] + n - 2]
            starts, phrase = starts[more], phrase[more]
            joined, phrase = np.unique(phrase * len(words) + numbers[starts + n - 1], return_inverse=True)
            parts = [*(p[joined // len(words)] for p in parts), joined % len(words)]
        if n in lengths:
            counts = np.bincount(phrase, minlength=len(parts[0]))
            seen = np.flatnonzero(counts)
            yield n, pc.binary_join_element_wise(*(words.take(pa.array(p[seen])) for p in parts), " "), counts[seen]


def count_phrases(docs: DataFrame, lengths: range, pairs: np.ndarray | None = None) -> DataFrame:
    """lang, phrase, f: the occurrences of every phrase of the given lengths in
    `docs` (lang, text); with a filter of pairs, of phrases whose pairs it holds.
    Along with single words comes the phrase '', which counts all words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in text_chunks(batches):
            for n, phrases, counts in phrases_of(text, lengths, pairs, lang):
                if n == 1:
                    phrases, counts = pa.concat_arrays([phrases, pa.array([""])]), np.append(counts, counts.sum())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts)], ["lang", "phrase", "f"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """lang, phrase, f of all phrases up to LONGEST words that stand LEAST_COUNT
    times in the texts of a language, and its number of words as phrase ''."""
    folder = output_root(docs.sparkSession, "phrases")
    often = F.col("f") >= LEAST_COUNT
    short = write_table(count_phrases(docs, range(1, 3)).filter(often | (F.col("phrase") == "")), f"{folder}/short")
    half = lambda at, name: F.substring_index("phrase", " ", at).alias(name)
    pairs = filter_of(short.filter("instr(phrase, ' ') > 0").select(F.col("lang").alias("scope"), half(1, "first"), half(-1, "second")))
    long = write_table(count_phrases(docs, range(3, LONGEST + 1), pairs).filter(often), f"{folder}/long")
    return short.union(long)


def merged(phrases: DataFrame, counts: DataFrame, part: str, count: str) -> DataFrame:
    """Adds to each phrase the count of one of its parts: both streams are put in
    the order of that part and read side by side."""
    stream = counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
    return phrases.join(stream.hint("merge"), ["lang", part])


def collocations(docs: DataFrame, most: int) -> DataFrame:
    """The `most` strongest phrases of every language in `docs` (lang, text):
    lang, rank (from 1), phrase, a, l, r, n, score.

    Phrases have 2 to LONGEST words, stand within a piece of text (up to one of
    .,;:!? or a line end) and count a >= LEAST_COUNT times, whether or not they
    overlap. The score of a cut is 2,000,000 * a / (l + r), rounded down, with
    the counts l and r of the two parts; the weakest cut counts, of equal ones
    the first. Phrases that mostly stand within a longer one are left out. Equal
    scores are ranked by count and then by phrase, byte by byte. n is the number
    of words in the language; a null language is called und. Null and empty texts
    have no phrases; repeated rows count each time.
    """
    counts = frequent_phrases(docs)
    sized = counts.withColumn("n_words", F.size(F.split("phrase", " ")))
    candidates = sized.filter("n_words > 1").withColumnRenamed("f", "a")

    cuts = candidates.withColumn("k", F.expr("explode(sequence(1, n_words - 1))"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("tail", F.expr("substring_index(phrase, ' ', k - n_words)"))
    cuts = merged(merged(cuts, counts, "head", "l"), counts, "tail", "r")
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Each longer phrase sends its count to the phrases within it.
    inner = F.expr(
        "flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    longer = candidates.filter("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(100 as decimal(3, 0)) * longer >= cast({WITHIN_LONGER} as decimal(3, 0)) * a")
    alone = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    totals = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
