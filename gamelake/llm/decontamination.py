"""Benchmark passages in documents, also with small changes.

Item-sized windows are tried where a text shares several runs of GRAM bytes with
an item, in about the same order. The CGK embedding walks through window and item
with the same random steps, so that strings with few edits mostly agree place by
place. Bit-sampling LSH compares a few places at a time, repeatedly, and windows
that agree in any of the samples are compared with the item by exact edit
distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gamelake.llm.texts import keyed_texts, map_pieces

#: Edits, as a share of the item's length, up to which a passage is a leak.
MOST_EDITS = 0.2
#: Bytes in a run, and the share of an item's runs that a window has. With edits
#: spread evenly up to MOST_EDITS, a sixth of the runs is left on average.
GRAM, SHARED = 8, 0.1
#: Places in a sample, and the share of places that agree at MOST_EDITS.
SAMPLE, AGREEING, RECALL = 4, 0.35, 0.99
#: Samples that together reach RECALL, spread over WALKS embeddings.
WALKS = 4
SAMPLES = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEING**SAMPLE))
#: Bytes of items that are compared with all documents at a time.
BLOCK_BYTES = 1_000_000
#: Bytes of text in which windows are looked for at a time, and windows that are
#: embedded at a time. They bound the memory, whatever the texts are like.
STRIDE, WINDOWS = 1 << 19, 4096
LEAKS = "array<struct<item_id:{0},place:bigint,edits:bigint>>"


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the GRAM bytes from each place on, by doubling."""
    hashes, size = text.astype(np.uint32) + np.uint32(1), 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint32(0x9E3779B1 + 2 * size) + (hashes[size:] ^ (hashes[size:] >> np.uint32(15)))
        size *= 2
    return hashes ^ (hashes >> np.uint32(16))


def embed(strings: list[bytes], steps: int, walk: int) -> np.ndarray:
    """CGK embedding of each string: in every step its current byte is put out,
    and a random bit, drawn for the step and the byte, says whether to go on to
    the next byte. Beyond a string's end there are zeros."""
    go_on = np.random.default_rng(walk).integers(0, 2, (steps, 256), dtype=np.int64)
    sizes = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    grid = np.zeros((len(strings), sizes.max(initial=0) + 1), dtype=np.uint8)
    for row, string in zip(grid, strings):
        row[: len(string)] = np.frombuffer(string, dtype=np.uint8)
    out, flat = np.empty((steps, len(strings)), dtype=np.uint8), grid.ravel()
    at = np.arange(len(strings), dtype=np.int64) * grid.shape[1]
    ends = at + sizes
    for step in range(steps):
        now = flat.take(at, out=out[step])
        at += go_on[step].take(now)
        np.minimum(at, ends, out=at)
    return out


@lru_cache(maxsize=4096)
def byte_places(item: bytes) -> dict[int, int]:
    """For each byte of the item a number whose bits say where it stands."""
    masks: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        masks[byte] |= 1 << i
    return dict(masks)


def fewest_edits(item: bytes, text: bytes) -> int:
    """Edit distance between the item and the part of the text closest to it,
    by Myers' bit vectors."""
    masks = byte_places(item)
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, edits = full, 0, len(item)
    least = edits
    for byte in text:
        same = masks.get(byte, 0)
        zero = (((same & plus) + plus) ^ plus) | same | minus
        more, less = minus | ~(zero | plus) & full, plus & zero
        if more & top:
            edits += 1
        elif less & top:
            edits -= 1
            if edits < least:
                least = edits
        more <<= 1
        plus, minus = (less << 1 | ~(zero | more)) & full, more & zero & full
    return least


def leak_finder(items: list[tuple[object, str]]) -> Callable[[list[str]], list[list[dict]]]:
    """A function from texts to the leaks in each. ASCII letters count as the
    same in either case."""
    names = [name for name, _ in items]
    strings = [text.encode().lower() for _, text in items]
    sizes = np.array([len(s) for s in strings], dtype=np.int64)
    most, longest = (MOST_EDITS * sizes).astype(np.int64), int(sizes.max(initial=0))
    found = [np.unique(gram_hashes(np.frombuffer(s, dtype=np.uint8)), return_index=True) for s in strings]
    needed = np.array([max(1, int(SHARED * len(grams))) for grams, _ in found], dtype=np.int64)
    # The runs of all items, ordered by hash: which item has it, and where first.
    hashes = np.concatenate([np.empty(0, np.uint32), *(grams for grams, _ in found)])
    by_hash = np.argsort(hashes, kind="stable")
    owner = np.repeat(np.arange(len(strings)), [len(grams) for grams, _ in found])[by_hash]
    offset = np.concatenate([np.empty(0, np.int64), *(at for _, at in found)])[by_hash]
    known, first, copies = np.unique(hashes[by_hash], return_index=True, return_counts=True)
    listed = np.zeros(1 << 24, dtype=bool)
    listed[known >> np.uint32(8)] = True
    steps = 3 * longest // 2 + 1
    embedded = [embed(strings, steps, walk) for walk in range(WALKS)]
    draw = np.random.default_rng(WALKS)
    # Samples from the part of the embedding that even the item's own length fills.
    samples = [(i % WALKS, draw.random(SAMPLE)) for i in range(SAMPLES)]

    def shared_runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start of the window and place of the runs that a text shares with
        an item, as far as enough of them suggest about the same window."""
        grams = gram_hashes(text)
        hits = np.flatnonzero(listed[grams >> np.uint32(8)])
        # In a row of equal bytes, all runs but the first tell nothing new.
        hits = hits[(hits == 0) | (grams[hits] != grams[hits - 1])]
        at = np.minimum(np.searchsorted(known, grams[hits]), len(known) - 1)
        hits, at = hits[known[at] == grams[hits]], at[known[at] == grams[hits]]
        times = copies[at]
        pair = np.arange(times.sum()) + np.repeat(first[at] - np.cumsum(times) + times, times)
        places, items = np.repeat(hits, times), owner[pair]
        starts = places - offset[pair]
        # Edits move a run by at most as many bytes against the item's start.
        keys = items * (len(text) + 2 * longest) + starts + longest
        order = np.argsort(keys)
        keys, items = keys[order], items[order]
        ends = np.searchsorted(keys, keys + most[items], side="right")
        enough = ends - np.arange(len(keys)) >= needed[items]
        covered = np.zeros(len(keys) + 1, dtype=np.int64)
        np.add.at(covered, np.flatnonzero(enough), 1)
        np.add.at(covered, ends[enough], -1)
        chosen = np.cumsum(covered[:-1]) > 0
        return items[chosen], starts[order][chosen], places[order][chosen]

    def agree(windows: list[bytes], of: np.ndarray) -> np.ndarray:
        """Whether any sample of a window agrees with that of its item."""
        alike, columns = np.zeros(len(windows), dtype=bool), np.arange(len(windows))
        walked = [embed(windows, steps, walk) for walk in range(WALKS)]
        for walk, shares in samples:
            left = columns
            for share in shares:  # most windows differ at the first place
                places = (share * 1.5 * sizes[of[left]]).astype(np.int64)
                left = left[walked[walk][places, left] == embedded[walk][places, of[left]]]
            alike[left] = True
        return alike

    def find(texts: list[str]) -> list[list[dict]]:
        contents = [(t or "").encode().lower() for t in texts]
        stops = np.cumsum([len(c) + GRAM for c in contents])
        whole = (b"\0" * GRAM).join(contents) + b"\0" * GRAM
        text, windows = np.frombuffer(whole, dtype=np.uint8), set()
        for low in range(0, len(text) if strings else 0, STRIDE):
            item, start, place = shared_runs(text[low : low + STRIDE + 2 * longest + GRAM])
            doc = np.searchsorted(stops, place + low, side="right")
            start = start + low - stops[doc] + GRAM + np.array([len(contents[d]) for d in doc.tolist()], dtype=np.int64)
            windows.update(zip(doc.tolist(), item.tolist(), start.tolist()))
        leaks: list[list[dict]] = [[] for _ in texts]
        ordered = sorted(windows)
        if not ordered:
            return leaks
        similar: list[bool] = []
        for k in range(0, len(ordered), WINDOWS):
            some = ordered[k : k + WINDOWS]
            cut = [contents[doc][max(0, start) : max(0, start + len(strings[item]))] for doc, item, start in some]
            similar += agree(cut, np.array([item for _, item, _ in some])).tolist()
        # Windows that start close to each other are settled by one comparison.
        doc, item, start = -1, -1, 0
        for (d, k, at), alike in zip(ordered, similar, strict=True):
            if not alike or ((d, k) == (doc, item) and at <= start):
                continue
            size, allowed = int(sizes[k]), int(most[k])
            doc, item, start = d, k, at + allowed
            edits = fewest_edits(strings[k], contents[d][max(0, at - allowed) : at + size + 2 * allowed])
            if edits <= allowed:
                leaks[d].append({"item_id": names[k], "place": max(0, at), "edits": edits})
                start = at + max(allowed, size // 2)
        return leaks

    return find


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds leaks to `docs`: an array of (item_id, place, edits) for every
    place, counted in bytes, where an item of `benchmark` (item_id, text) stands
    with edits of at most MOST_EDITS of its length.

    The benchmark is the query set. It is compared in blocks of bounded size,
    each with all documents. Items shorter than GRAM bytes, null or empty items
    and null texts have no leaks. A column leaks in `docs` is replaced.
    """
    items = benchmark.select("item_id", "text").filter(F.octet_length("text") >= GRAM)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind = LEAKS.format(items.schema["item_id"].dataType.simpleString())
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(kind))
    # Longer than the name of any column, so they can't clash with one.
    scanned, found = (name + "_" * max(map(len, out.columns)) for name in ("scanned", "found"))
    for k in range(blocks):
        block = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]

        def start(block=block):
            find = leak_finder(block)
            fields = [("item_id", item_type), ("place", pa.int64()), ("edits", pa.int64())]
            return lambda texts: {found: pa.array(find(texts), type=pa.list_(pa.struct(fields)))}

        searched = map_pieces(out.withColumn(scanned, F.col(text_col)), scanned, start, f"{found} {kind}")
        out = searched.withColumn("leaks", F.concat("leaks", F.coalesce(found, F.array().cast(kind)))).drop(found)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each leak: doc_id, item_id, place and edits."""
    found = with_leaks(keyed_texts(docs, id_col, text_col), benchmark)
    return found.select("doc_id", F.inline("leaks"))
