"""Near-duplicate documents by SimHash and a binary trie self-join.

Fingerprints that differ in at most a few bits agree in at least one of a few
blocks of bits. The distinct fingerprints are therefore dealt out once for each
block by that block's value. Within a part they form a binary trie, held as a
sorted array, that is joined with itself: pairs of nodes are followed down
together, their differing bits add up, and a pair beyond the error budget is
dropped with all that lies below it. Pairs of nodes that are already linked as
a whole are dropped as well, so thousands of close copies cost no square.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gamelake.llm.components import smallest_reachable
from gamelake.llm.texts import by_possible_match, keyed_texts, map_pieces
from gamelake.sources.tables import shared_dir

SEED = 42
#: Node pairs followed at once; bounds the memory of a task.
FRONTIER = 1 << 20


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """Bits that over half of the shingles' hashes have set, as a signed
    64-bit integer; 0 without words."""
    if not words:
        return 0
    text, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    stops = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = [0, *(stops[: n - 1] + 1).tolist()]
    hashes = [xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts, stops[-n:].tolist())]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(n, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every row of `docs`.

    Words are runs without ASCII white space, with A-Z lowered; shingles are
    counted as often as they occur, and a text with fewer words is one shingle.
    """

    def start():
        gc.disable()  # many short-lived objects and no cycles
        return lambda texts: {"fingerprint": [fingerprint(t.encode().lower().split(), shingle_words) for t in texts]}

    return map_pieces(keyed_texts(docs, id_col, text_col), "text", start, "fingerprint long")


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking the places `left` with `right`; each label is the
    smallest place in its group."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_self_join(values: np.ndarray, key_bits: int, budget: int) -> np.ndarray:
    """For each of the sorted distinct 64-bit values the first place in its
    group. Groups link values that share their first `key_bits` bits and differ
    in at most `budget` others, directly or through further values."""
    labels = np.arange(len(values))
    keys = values >> np.uint64(64 - key_bits)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(values) else labels
    last = np.append(first[1:], len(values))
    for errors in range(1, budget + 1):  # close links first: they let later passes skip whole nodes
        ends = np.flatnonzero(np.append(labels[1:] != labels[:-1], True)) + 1
        same_until = ends[np.searchsorted(ends, np.arange(len(values)), side="right")] if len(values) else ends
        many = last - first > 1
        root = (first[many], last[many], first[many], last[many], np.zeros(many.sum(), dtype=np.int64))
        waiting = [(63 - key_bits, root)]
        while waiting:
            bit, pairs = waiting.pop()
            if len(pairs[0]) > FRONTIER:
                half = len(pairs[0]) // 2
                waiting += [(bit, tuple(x[:half] for x in pairs)), (bit, tuple(x[half:] for x in pairs))]
                continue
            a, a_end, b, b_end, differ = pairs
            linked = (labels[a] == labels[b]) & (same_until[a] >= a_end) & (same_until[b] >= b_end)
            single = (a_end - a == 1) & (b_end - b == 1) & ~linked
            x, y = a[single], b[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= errors
            if near.any():
                labels = join_labels(labels, x[near], y[near])
            go = ~linked & ~single
            if bit < 0 or not go.any():
                continue
            a, a_end, b, b_end, differ = (v[go] for v in pairs)
            mask = np.uint64(1 << bit)
            below = ~np.uint64((1 << bit) - 1)
            a_mid = np.clip(np.searchsorted(values, values[a] & below | mask), a, a_end)
            b_mid = np.clip(np.searchsorted(values, values[b] & below | mask), b, b_end)
            other = a != b
            children = [
                (a, a_mid, b, b_mid, differ),
                (a_mid, a_end, b_mid, b_end, differ),
                (a, a_mid, b_mid, b_end, differ + 1),
                (a_mid[other], a_end[other], b[other], b_mid[other], differ[other] + 1),
            ]
            below_pairs = tuple(np.concatenate(x) for x in zip(*children))
            a, a_end, b, b_end, differ = below_pairs
            keep = (a < a_end) & (b < b_end) & (differ <= errors) & ~((a == b) & (a_end - a == 1))
            waiting.append((bit - 1, tuple(x[keep] for x in below_pairs)))
    return labels


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that lead from each to every
    other one within reach of steps of at most `max_bits` differing bits. At
    most one link for each fingerprint and block."""
    blocks = max_bits + 1
    width = 64 // blocks

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("block").to_numpy(), b.column("turned").to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        block, turned = (np.concatenate(x) for x in zip(*parts))
        for k in np.unique(block):
            values = np.sort(turned[block == k].view(np.uint64))
            labels = trie_self_join(values, width, max_bits)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            right, left = np.uint64(k * width), np.uint64((64 - k * width) % 64)
            back = (values >> right | values << left) if k else values
            back = back.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back[linked]), pa.array(back[labels[linked]])], ["a", "b"])

    turn = F.expr("shiftleft(fingerprint, cast(block * {0} as int)) | shiftrightunsigned(fingerprint, cast(64 - block * {0} as int))".format(width))
    dealt = (
        distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        .select("block", F.when(F.col("block") == 0, F.col("fingerprint")).otherwise(turn).alias("turned"))
        .repartition("block", F.shiftrightunsigned("turned", 64 - width))
    )
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_bits`
    bits. component_id is the smallest document id that links lead to, the
    document's own included; it is null only where all of those are null.
    Texts without words share fingerprint 0 and are linked like any other.
    """
    shared_dir(docs.sparkSession)
    found = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    reached = smallest_reachable(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(reached, distinct.fingerprint == reached.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    component = grouped.join(least, "root").select("fingerprint", "component_id")
    return found.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text_col: str = "text") -> DataFrame:
    """`docs` (doc_id, a text and any others) with one document of each group
    of near duplicates: the one with the smallest id. Of repeated rows one
    stays; different texts of one id are documents of their own."""
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash")))
    found = near_duplicates(keyed, shingle_words, max_bits, "_key", text_col).select("doc_id", "component_id").checkpoint()
    copies = found.groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("n"), F.first("component_id").alias("first"))
    # Only rows that may have to go are shuffled; all others stay in place.
    doubtful, clear = by_possible_match(keyed, copies.filter("_key != first OR n > 1"), "_key")
    first = copies.filter("_key = first").select("_key")
    return doubtful.join(first, "_key", "left_semi").dropDuplicates(["_key"]).unionByName(clear).select(*docs.columns)
