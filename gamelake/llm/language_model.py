"""Quality of texts by a character n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over all characters as
they are. Its counts and weights are tables with a row for each n-gram, so they
grow with the trusted text. Texts are scored shard by shard of the weights: each
shard goes to the texts, and a partial sum for each text comes back. A text is
rejected if it is more surprising than nearly all trusted text of its language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.texts import SMALL_PIECE_BYTES, by_possible_match, map_pieces, piece_bounds
from gamelake.sources.tables import output_root, write_table

#: Characters in the longest n-grams, and how many characters there can be.
ORDER, CHARACTERS = 5, 0x110000
#: What every text begins behind.
BEFORE = "\n" * (ORDER - 1)
#: Rows of the weights that go to the texts at a time (16 bytes each).
SHARD_ROWS = 2_000_000

#: Share of each language's trusted texts that is no more surprising than the
#: limit, and by how much short texts may exceed it: nats for one character,
#: divided by the root of the characters.
QUANTILE, SHORT_TEXT = 0.995, 3.0


def ngram_keys(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the n-gram in each row of code points."""
    keys = np.zeros(len(points), dtype=np.uint64)
    for i in range(points.shape[1]):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += points[:, i]
        keys += np.uint64(1)
    return keys.view(np.int64)


def distinct_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ORDER characters as rows of code points, and for
    each character of the texts in turn the row of the n-gram that it ends."""
    whole = "".join([BEFORE + (t or "") for t in texts]) + "\n"
    points = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    sizes = [len(t or "") for t in texts]
    windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
    starts = np.arange(sum(sizes)) + np.repeat(np.arange(len(texts)) * len(BEFORE), sizes)
    encoded = pa.array(ngram_keys(windows)[starts]).dictionary_encode()
    rows = encoded.indices.to_numpy()
    seen_at = np.zeros(len(encoded.dictionary), dtype=np.int64)
    seen_at[rows] = starts
    return windows[seen_at], rows


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram of ORDER characters stands in column text: ngram, n."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for at, n in piece_bounds(column, SMALL_PIECE_BYTES):
                ngrams, rows = distinct_ngrams(column.slice(at, n).to_pylist())
                letters = ngrams.tobytes().decode("utf-32-le")
                names = [letters[i : i + ORDER] for i in range(0, len(letters), ORDER)]
                counts = np.bincount(rows, minlength=len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts)], ["ngram", "n"])

    return texts.select("text").mapInArrow(run, "ngram string, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more."""
    found = counts.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    n = [max(1, x) for x in found]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def kneser_ney(counts: DataFrame, order: int, folder: str) -> DataFrame:
    """The model for `counts` (ngram, n) of n-grams with `order` characters:
    ngram, gain and back_off, for n-grams of all lengths up to `order`.

    Counts of 1, 2 and more are discounted by their own amounts. What that
    frees goes to the model of the next lower order, which counts in how many
    contexts an n-gram stands instead of how often. The logarithm of a
    character's probability is the sum of the gains of all n-grams that it ends
    and of the back-offs of all that end before it, less that of CHARACTERS.
    N-grams without a row add nothing. Tables on the way are written to `folder`.
    """
    levels = [write_table(counts, f"{folder}/counts-{order}")]
    for k in range(order - 1, 0, -1):
        shorter = levels[-1].groupBy(F.expr("substring(ngram, 2)").alias("ngram")).agg(F.count("*").alias("n"))
        levels.append(write_table(shorter, f"{folder}/counts-{k}"))
    lower = counts.sparkSession.range(1).select(F.lit("").alias("rest"), F.lit(1 / CHARACTERS).alias("lower"))
    weights = []
    for k, level in enumerate(reversed(levels), 1):
        one, two, more = discounts(level)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context, rest = F.expr(f"substring(ngram, 1, {k - 1})"), F.expr("substring(ngram, 2)")
        parts = level.select("ngram", "n", discount.alias("discount"), context.alias("context"), rest.alias("rest"))
        total = F.sum("n").alias("total")
        contexts = parts.groupBy("context").agg(total, (F.sum("discount") / F.sum("n")).alias("freed"))
        passed_on = F.col("freed") * F.col("lower")
        p = (F.col("n") - F.col("discount")) / F.col("total") + passed_on
        joined = parts.join(contexts, "context").join(lower, "rest")
        found = joined.select("ngram", "context", "freed", p.alias("p"), F.log(p / passed_on).alias("gain"))
        found = write_table(found, f"{folder}/probabilities-{k}")
        lower = found.select(F.col("ngram").alias("rest"), F.col("p").alias("lower"))
        weights.append(found.select("ngram", "gain", F.lit(0.0).alias("back_off")))
        back_off = F.log(F.max("freed")).alias("back_off")
        weights.append(found.groupBy(F.col("context").alias("ngram")).agg(F.lit(0.0).alias("gain"), back_off))
    sums = [F.sum(name).alias(name) for name in ("gain", "back_off")]
    return reduce(DataFrame.unionByName, weights).groupBy("ngram").agg(*sums)


def with_keys(weights: DataFrame) -> DataFrame:
    """The weights by the key of their n-gram: key, gain, back_off."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("ngram")
            sizes = pc.utf8_length(names).to_numpy()
            keys = np.zeros(len(names), dtype=np.int64)
            for size in np.unique(sizes[sizes > 0]).tolist():
                letters = "".join(names.filter(pa.array(sizes == size)).to_pylist())
                points = np.frombuffer(letters.encode("utf-32-le"), dtype=np.uint32)
                keys[sizes == size] = ngram_keys(points.reshape(-1, size))
            weighed = [batch.column(name).cast(pa.float32()) for name in ("gain", "back_off")]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *weighed], ["key", "gain", "back_off"])

    return weights.select("ngram", "gain", "back_off").mapInArrow(run, "key long, gain float, back_off float")


def train(texts: DataFrame, folder: str) -> DataFrame:
    """The weights of all n-grams, from all texts of the column text."""
    return write_table(with_keys(kneser_ney(count_ngrams(texts), ORDER, folder)), f"{folder}/weights")


def score(texts: DataFrame, model: DataFrame, folder: str) -> DataFrame:
    """The surprise of every text in nats for each character, whose exponential
    is the perplexity; 0 for an empty text. `texts` has the columns text_id and
    text, and equal texts have equal ids; the result has a row for each id."""
    shards = 1 + model.count() // SHARD_ROWS
    parts = []
    for k in range(shards):
        shard = model.filter(F.pmod("key", F.lit(shards)) == k).toArrow().sort_by("key")
        # The row at the end is found for keys behind all others.
        keys = np.append(shard["key"].to_numpy(), np.iinfo(np.int64).max)
        gain, back_off = (np.append(shard[name].to_numpy(), np.float32(0)) for name in ("gain", "back_off"))

        def start(keys=keys, gain=gain, back_off=back_off):
            def look_up(ngrams: np.ndarray, values: np.ndarray) -> np.ndarray:
                wanted = ngram_keys(ngrams)
                at = np.searchsorted(keys, wanted)
                return np.where(keys[at] == wanted, values[at], 0.0)

            def call(texts: list[str | None]) -> dict[str, pa.Array]:
                ngrams, rows = distinct_ngrams(texts)
                logs = np.zeros(len(ngrams))
                for i in range(ORDER):
                    logs += look_up(ngrams[:, i:], gain) + look_up(ngrams[:, i:-1], back_off)
                sizes = np.array([len(t or "") for t in texts])
                sums = np.bincount(np.repeat(np.arange(len(texts)), sizes), logs[rows], minlength=len(texts))
                return {"part": pa.array(-sums / np.maximum(sizes, 1), mask=sizes == 0)}

            return call

        part = map_pieces(texts.select("text_id", "text"), "text", start, "part double", SMALL_PIECE_BYTES)
        parts.append(write_table(part, f"{folder}/parts-{k}"))
    # Copies of a text have a row each in every shard, and empty texts have nulls.
    surprise = F.coalesce(F.avg("part") * shards + float(np.log(CHARACTERS)), F.lit(0.0)).alias("surprise")
    return write_table(reduce(DataFrame.unionAll, parts).groupBy("text_id").agg(surprise), f"{folder}/surprise")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds n_scored (characters), surprise, surprise_limit and kept to `docs`
    (doc_id, text, lang and any others).

    Trusted texts are those that `labels` (doc_id, quality, toxic) calls good
    and not toxic; all of them train the model and set the limits. For the limits
    each half of them is judged by a model of the other half, since a model finds
    the texts that it was trained on less surprising than new ones. A language
    without trusted texts has no limit, and its texts are kept. Columns of
    `docs` that have the names of the new ones are replaced.
    """
    folder = output_root(docs.sparkSession, "language-model")
    docs = docs.drop("n_scored", "surprise", "surprise_limit", "kept")
    text = F.coalesce("text", F.lit(""))
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    keyed = docs.select("doc_id", "lang", text.alias("text"), F.md5(text).alias("text_id"))
    likely, _ = by_possible_match(keyed, good, "doc_id")
    # Ids that only seemed to match are few, so texts need no shuffle to leave them out.
    others = write_table(likely.select("doc_id").join(good, "doc_id", "left_anti").distinct(), f"{folder}/others")
    trusted = likely.join(others, "doc_id", "left_anti")
    surprises = score(keyed, train(trusted, folder), folder)
    judged, half = [], F.pmod(F.xxhash64("text_id"), F.lit(2))
    for k in range(2):
        new, at = trusted.filter(half == k), f"{folder}/half-{k}"
        found = score(new, train(trusted.filter(half != k), at), at)
        judged.append(new.select("lang", "text_id").join(found, "text_id"))
    limit = F.percentile_approx("surprise", QUANTILE, 10_000).alias("surprise_limit")
    limits = judged[0].union(judged[1]).groupBy("lang").agg(limit)
    limits = write_table(limits, f"{folder}/limits")  # as a table its size is known, so it is broadcast only if small
    # Longer than the name of any column, so they can't clash with one.
    text_id, limit_lang = (name + "_" * max(map(len, docs.columns)) for name in ("text_id", "limit_lang"))
    allowed = F.col("surprise_limit") + SHORT_TEXT / F.sqrt(F.greatest("n_scored", F.lit(1)))
    return (
        docs.withColumns({text_id: F.md5(text), "n_scored": F.length(text).cast("long")})
        .join(surprises.withColumnRenamed("text_id", text_id), text_id)
        .join(limits.withColumnRenamed("lang", limit_lang), F.col("lang").eqNullSafe(F.col(limit_lang)), "left")
        .drop(text_id, limit_lang)
        .withColumn("kept", F.coalesce(F.col("surprise") <= allowed, F.lit(True)))
    )
