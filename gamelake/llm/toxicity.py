"""Toxicity of texts by two word models, one of toxic and one of ordinary text.

Both are interpolated Kneser-Ney models over pairs of words. A pair falls back
on its second word, which counts by the number of words it has stood behind,
and a word on what both kinds of text say about it together. An expression whose
counts in the two kinds differ by no more than chance has that shared
probability in both models, so rare words say nothing. A text's evidence is the
difference of its two log-likelihoods for one word.

The difference is a sum over the words and pairs of a text, so the models become
one table of weights, which is joined with the expressions of all texts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.pair_filter import filter_of, hashes, holds
from gamelake.llm.texts import by_possible_match, keyed_texts, piece_bounds
from gamelake.sources.tables import output_root, write_table

#: An expression tells the kinds apart if it is this many times as common in one
#: as in the other, and if the two counts differ by this many standard errors.
LEAST_RATIO, CERTAIN = 2.0, 3.5
#: Words without evidence that are added to every text, as a few words alone
#: don't say much.
PADDING = 10
#: One labelled text in this many is kept from the models and sets the scale of
#: the scores.
HELD_BACK = 4

#: Words are letters, digits and all signs beyond ASCII.
_SPACED = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
KINDS = ("toxic", "other")


class Piece:
    """The words of some texts: `words` has each one once and '' at its end.
    `number` and `before` tell for each place which word stands there and which
    one before it, and `text` the text that the place is in."""

    def __init__(self, texts: list[str | None]):
        split = [(t or "").lower().encode().translate(_SPACED).split() for t in texts]
        self.lengths = np.fromiter(map(len, split), np.int64, len(split))
        found = pa.array(itertools.chain.from_iterable(split), pa.binary()).dictionary_encode()
        self.words = pa.concat_arrays([found.dictionary.cast(pa.string()), pa.array([""])])
        self.number = found.indices.to_numpy().astype(np.int64)
        self.text = np.repeat(np.arange(len(split)), self.lengths)
        self.before = np.roll(self.number, 1)
        starts = np.cumsum(self.lengths) - self.lengths
        self.before[starts[self.lengths > 0]] = len(self.words) - 1


def discounts(table: DataFrame, counts: list[str]) -> dict[str, Column]:
    """For each column of counts, the amount to take off a count: one amount
    each for 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    seen = table.agg(*[F.count_if(F.col(c) == k).alias(f"{c}{k}") for c in counts for k in range(1, 5)]).first()
    found = {}
    for c in counts:
        n = [max(1, seen[f"{c}{k}"]) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        one, two, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))
        found[c] = F.when(F.col(c) == 0, 0.0).when(F.col(c) == 1, one).when(F.col(c) == 2, two).otherwise(more)
    return found


def beyond_chance(a: Column, all_a: Column, b: Column, all_b: Column) -> Column:
    """Whether a of all_a and b of all_b are clearly different shares."""
    ratio = F.log((a + 0.5) * (all_b + 1) / ((b + 0.5) * (all_a + 1)))
    error = F.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
    return F.abs(ratio) > F.greatest(F.lit(math.log(LEAST_RATIO)), CERTAIN * error)


def count_pairs(texts: DataFrame) -> DataFrame:
    """before, word, toxic, other: how many of `texts` (text, is_toxic) of either
    kind have each pair of words. A text that repeats itself counts once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in piece_bounds(batch.column("text")):
                rows = batch.slice(at, n)
                piece = Piece(rows.column("text").to_pylist())
                toxic = rows.column("is_toxic").to_numpy(zero_copy_only=False).astype(bool)
                pairs, pair = np.unique(piece.before * len(piece.words) + piece.number, return_inverse=True)
                once = np.unique(pair * n + piece.text)
                pair, is_toxic = once // n, toxic[once % n]
                halves = [piece.words.take(pa.array(half)) for half in np.divmod(pairs, len(piece.words))]
                joined = pc.binary_join_element_wise(*halves, " ")
                counts = [pa.array(np.bincount(pair[kind], minlength=len(pairs)), pa.int32()) for kind in (is_toxic, ~is_toxic)]
                yield pa.RecordBatch.from_arrays([joined, *counts], ["pair", *KINDS])

    rows = texts.select("text", "is_toxic").mapInArrow(run, "pair string, toxic int, other int")
    counts = rows.groupBy("pair").agg(*[F.sum(k).alias(k) for k in KINDS])
    half = lambda at, name: F.substring_index("pair", " ", at).alias(name)
    return counts.select(half(1, "before"), half(-1, "word"), *KINDS)


def word_model(pairs: DataFrame) -> DataFrame:
    """word, p_toxic, p_other: the probability of every word in either model,
    whatever stands before it. Each column adds up to less than 1 by what is
    left for unknown words."""
    words = pairs.groupBy("word").agg(
        *[F.count_if(F.col(k) > 0).alias(k) for k in KINDS], F.count("*").alias("both")
    )
    off = discounts(words, [*KINDS, "both"])
    sums = words.agg(F.count("*").alias("words"), *[F.sum(c).alias(c) for c in off], *[F.sum(off[c]).alias(f"free_{c}") for c in off])
    total = {name: value or 0 for name, value in sums.first().asDict().items()}
    part = lambda c: (F.col(c) - off[c]) / max(1, total[c])
    free = {c: total[f"free_{c}"] / max(1, total[c]) if total[c] else 1.0 for c in off}
    shared = part("both") + free["both"] / (total["words"] + 1)
    told_apart = beyond_chance(F.col("toxic"), F.lit(total["toxic"]), F.col("other"), F.lit(total["other"]))
    own = lambda k: F.when(told_apart, part(k) + free[k] * shared).otherwise(shared)
    return words.select("word", own("toxic").alias("p_toxic"), own("other").alias("p_other"))


def expression_weights(pairs: DataFrame) -> DataFrame:
    """before, word, weight: what each word adds to the evidence of a text (with
    a null before it), and what a pair of words adds to that of its second one.
    Expressions without weight are left out."""
    words = word_model(pairs)
    off = discounts(pairs, list(KINDS))
    behind = pairs.groupBy("before").agg(
        *[F.sum(k).alias(f"all_{k}") for k in KINDS], *[F.sum(off[k]).alias(f"free_{k}") for k in KINDS]
    )
    known = pairs.filter("toxic + other > 1").join(behind, "before")
    known = known.filter(beyond_chance(F.col("toxic"), F.col("all_toxic"), F.col("other"), F.col("all_other")))

    def log_probability(k: str) -> Column:
        found = (F.col(k) - off[k] + F.col(f"free_{k}") * F.col(f"p_{k}")) / F.greatest(f"all_{k}", F.lit(1))
        return F.log(F.when(F.col(f"all_{k}") > 0, found).otherwise(F.col(f"p_{k}")))

    of_word = F.log(F.col("p_toxic") / F.col("p_other"))
    of_pair = log_probability("toxic") - log_probability("other") - of_word
    single = words.select(F.lit(None).cast("string").alias("before"), "word", of_word.alias("weight"))
    double = known.join(words, "word").select("before", "word", of_pair.alias("weight"))
    return single.union(double).filter("weight != 0")


def evidence(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """doc_id, n_words and evidence (difference of the log-likelihoods for one
    word) of `docs` (doc_id, text). Tasks pick the expressions that may have a
    weight, so few are shuffled; each text sends its number of words along."""
    scoped = lambda first, scope: (F.lit(scope).alias("scope"), first.alias("first"), F.col("word").alias("second"))
    single = weights.filter("before is null").select(*scoped(F.lit(""), "word"))
    wanted = filter_of(single.union(weights.filter("before is not null").select(*scoped(F.col("before"), "pair"))))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in piece_bounds(batch.column("text")):
                ids = batch.column("doc_id").slice(at, n)
                piece = Piece(batch.column("text").slice(at, n).to_pylist())
                words = piece.words.to_pylist()
                known = hashes(words, "word")
                of_word = np.flatnonzero(holds(wanted, known[-1:], known)[piece.number])
                known = hashes(words, "pair")
                of_pair = np.flatnonzero(holds(wanted, known[piece.before], known[piece.number]))
                places = np.concatenate([of_word, of_pair])
                before = pa.array(piece.before[places], mask=np.arange(len(places)) < len(of_word))
                none = pa.nulls(n, pa.string())
                columns = [
                    pa.concat_arrays([ids, ids.take(pa.array(piece.text[places]))]),
                    pa.concat_arrays([none, piece.words.take(before)]),
                    pa.concat_arrays([none, piece.words.take(pa.array(piece.number[places]))]),
                    pa.array(np.concatenate([piece.lengths, np.zeros(len(places), np.int64)])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "before", "word", "n"])

    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, before string, word string, n long")
    # A text's own row matches nothing; a word of its own keeps these rows apart.
    own = F.concat(F.lit(" "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    found = found.withColumn("word", F.coalesce("word", own)).alias("found")
    same = F.col("found.before").eqNullSafe(F.col("weights.before")) & (F.col("found.word") == F.col("weights.word"))
    weighed = found.join(weights.alias("weights"), same, "left")
    total = F.coalesce(F.sum("weight"), F.lit(0.0))
    return weighed.groupBy("doc_id").agg(F.sum("n").alias("n_words"), (total / (F.sum("n") + PADDING)).alias("evidence"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, n_words, evidence and score (0 to 1; higher where a text is more
    likely toxic) of every document in `docs` (doc_id, text).

    The models learn from the documents that `labels` (doc_id, toxic) marks 1 or
    0. Three in four are counted, and a logistic curve over the evidence of the
    rest turns evidence into scores. A null or empty text has no evidence and
    scores what that curve says. If either kind is missing in `labels`, every
    score is the share of toxic ones. Rows that share an id are scored as one
    text. Other columns are left behind.
    """
    folder = output_root(docs.sparkSession, "toxicity")
    texts = keyed_texts(docs)
    known = labels.filter("toxic in (0, 1)").select("doc_id", (F.col("toxic") == 1).alias("is_toxic"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    counted = known.filter(~aside)
    labelled = by_possible_match(texts, counted, "doc_id")[0].join(counted, "doc_id")
    pairs = write_table(count_pairs(labelled), f"{folder}/pairs")
    weights = write_table(expression_weights(pairs), f"{folder}/weights")
    found = write_table(evidence(texts, weights), f"{folder}/evidence")
    return found.withColumn("score", scale(found.join(known.filter(aside), "doc_id")))


def scale(labelled: DataFrame) -> Column:
    """Score by evidence, from texts with evidence and is_toxic."""
    seen = labelled.agg(F.count("*").alias("n"), F.count_if("is_toxic").alias("toxic")).first()
    if seen.toxic in (0, seen.n):
        return F.lit(1.0 if seen.toxic else 0.0)
    rows = labelled.select(array_to_vector(F.array("evidence")).alias("features"), F.col("is_toxic").cast("double").alias("label"))
    curve = LogisticRegression(maxIter=100, tol=1e-9).fit(rows)
    return 1 / (1 + F.exp(-(curve.coefficients[0] * F.col("evidence") + curve.intercept)))
