"""Byte-level BPE encoding and decoding of a corpus by merge replay.

The merges are replayed over the distinct words of a piece of the corpus, all
words at once. In each step every word takes the merge of lowest rank that it
still holds, and only the neighbours of the merged places are looked up again.
The few very long words are laid out in one sequence instead, with an inverted
index from the rank of each token pair to the places where it stands, so that
their time does not grow with the square of their length. Documents are looked
up from the encoded words.
"""

from __future__ import annotations

import base64
import gc
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame

from gamelake.llm.texts import SMALL_PIECE_BYTES, keyed_texts, map_pieces

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of the longest words that take their merges step by step, and how many
#: of them do so together.
LONGEST, TOGETHER = 64, 1 << 14

SEPARATOR, MERGED = -1, -2
#: Stands for the rank of a pair that no token is made of.
NO_MERGE = np.iinfo(np.int32).max


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class PairRanks:
    """The rank of the token that each pair of tokens merges into, as a hash table
    for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
        found = np.array([x for x in splits if x[0] is not None and x[1] is not None], dtype=np.int64).reshape(-1, 3)
        size = 1 << max(4, (4 * len(found)).bit_length())
        self.shift, self.last = np.uint64(65 - size.bit_length()), size - 1
        self.keys = np.full(size, -1, dtype=np.int64)
        self.ranks = np.full(size, NO_MERGE, dtype=np.int32)
        keys, values = found[:, 0] << 32 | found[:, 1], found[:, 2]
        at = self._home(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & self.last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank for each pair; NO_MERGE if there is none or a side is negative."""
        keys = left.astype(np.int64) << 32 | right
        at = self._home(keys)
        held = self.keys[at]
        found = self.ranks[at]
        other = np.flatnonzero(held != keys)
        found[other] = NO_MERGE
        other = other[held[other] != -1]
        while len(other):  # the place is taken by another pair, so look at the next
            at[other] = (at[other] + 1) & self.last
            held = self.keys[at[other]]
            same = held == keys[other]
            found[other[same]] = self.ranks[at[other[same]]]
            other = other[~same & (held != -1)]
        return found


class MergeReplay:
    """Encodes many words at once by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs: dict[int, int] = {}
        start = np.full((256, 256), -1, dtype=np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                start[token[0], token[1]] = rank
        self.start = start
        self.pair_ranks = PairRanks(ranks)

    def rank_of(self, left: int, right: int) -> int:
        """Rank of the token that a pair merges into; -1 if there is none."""
        key = left << 32 | right
        rank = self.pairs.get(key)
        if rank is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            rank = self.pairs[key] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(sizes, kind="stable")  # words that are merged together have about the same length
        n_short = int(np.searchsorted(sizes[order], LONGEST, side="right"))
        order = order.tolist()
        out = [b""] * len(words)
        for at in range(0, n_short, TOGETHER):
            some = order[at : min(at + TOGETHER, n_short)]
            for i, ids in zip(some, self._encode_short([words[i] for i in some])):
                out[i] = ids
        for i, ids in zip(order[n_short:], self._encode_long([words[i] for i in order[n_short:]])):
            out[i] = ids
        return out

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        """Each step takes one merge in every word: the leftmost of lowest rank."""
        n, width = len(words), len(words[-1])
        if not width:
            return [b""] * n
        text = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), dtype=np.uint8).reshape(n, width).T
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=n)
        # A row for each place in the words, and one that stands for both their ends.
        place = np.arange(width + 1)[:, None]
        token = np.full((width + 1, n), SEPARATOR, dtype=np.int32)
        token[:-1] = np.where(place[:-1] < sizes, self.first[text], SEPARATOR)
        # The rank of the pair that begins at each place, and behind it the place.
        merges = np.full((width + 1, n), NO_MERGE, dtype=np.int64)
        ranks = self.start[text[:-1], text[1:]]
        merges[: width - 1] = np.where((ranks >= 0) & (place[1:-1] < sizes), ranks * LONGEST + place[: width - 1], NO_MERGE * LONGEST)
        merges[width - 1 :] = NO_MERGE * LONGEST
        cells = np.arange((width + 1) * n).reshape(width + 1, n)
        after, before = np.roll(cells, -1, axis=0).ravel(), np.roll(cells, 1, axis=0).ravel()
        tokens, pairs = token.ravel(), merges.ravel()
        while True:
            lowest = merges[:-1].min(axis=0)
            word = np.flatnonzero(lowest < NO_MERGE * LONGEST)
            if not len(word):
                break
            rank, at = np.divmod(lowest[word], LONGEST)
            i = at * n + word
            j = after[i]
            k, h = after[j], before[i]
            tokens[i], tokens[j] = rank, MERGED
            after[i], before[k] = k, i
            pairs[j] = NO_MERGE * LONGEST
            pairs[i] = self.pair_ranks.of(rank, tokens[k]).astype(np.int64) * LONGEST + at
            pairs[h] = self.pair_ranks.of(tokens[h], rank).astype(np.int64) * LONGEST + h // n
        by_word = token[:-1].T
        alive = by_word >= 0
        return self._cut(by_word[alive], np.cumsum(alive.sum(axis=1)))

    @staticmethod
    def _cut(ids: np.ndarray, stops: np.ndarray) -> list[bytes]:
        out, stops = ids.astype("<u4").tobytes(), (stops * 4).tolist()
        return [out[a:b] for a, b in zip([0, *stops[:-1]], stops)]

    def _encode_long(self, words: list[bytes]) -> list[bytes]:
        """Takes the merges in the order of their ranks, each at all its places."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes + 1) - 1
        text = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)
        token = self.first[text]
        token[ends] = SEPARATOR
        ranks = self.start[text[:-1], text[1:]]
        ranks[(token[:-1] < 0) | (token[1:] < 0)] = -1
        places = np.flatnonzero(ranks >= 0)
        places = places[np.argsort(ranks[places], kind="stable")]
        found, starts = np.unique(ranks[places], return_index=True)
        index = {r: p.tolist() for r, p in zip(found.tolist(), np.split(places, starts[1:]))}
        token = self._replay(token.tolist(), index)
        ids = np.array(token, dtype=np.int64)
        alive = ids >= 0
        return self._cut(ids[alive], np.cumsum(alive)[ends])

    def _replay(self, token: list[int], index: dict[int, list[int]]) -> list[int]:
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        waiting = list(index)
        heapify(waiting)
        rank_of, known = self.rank_of, self.pairs.get

        while waiting:
            rank = heappop(waiting)
            places = index.pop(rank)
            places.sort()
            for k, i in enumerate(places):
                if token[i] < 0:
                    continue
                j = after[i]
                if token[j] < 0:
                    continue
                r = known(token[i] << 32 | token[j])
                if (rank_of(token[i], token[j]) if r is None else r) != rank:
                    continue
                token[i], token[j] = rank, MERGED
                n = after[i] = after[j]
                p, lowest = before[i], rank
                if n < len(token):
                    before[n] = i
                    if token[n] >= 0 and (r := rank_of(rank, token[n])) >= 0:
                        if r in index:
                            index[r].append(i)
                        else:
                            index[r] = [i]
                            heappush(waiting, r)
                        lowest = min(lowest, r)
                if p >= 0 and token[p] >= 0 and (r := rank_of(token[p], rank)) >= 0:
                    if r in index:
                        index[r].append(p)
                    else:
                        index[r] = [p]
                        heappush(waiting, r)
                    lowest = min(lowest, r)
                if lowest < rank:  # a merge of a lower rank became possible and comes first
                    if rest := places[k + 1 :]:
                        index[rank] = index.get(rank, []) + rest
                        if rank not in waiting:
                            heappush(waiting, rank)
                    break
        return token


def text_encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids (little-endian 32-bit)."""
    replay = MergeReplay(ranks)
    split = regex.compile(SPLIT).findall

    def known(words: set[str]) -> dict[str, bytes]:
        found = {w: ranks.get(w.encode()) for w in words}
        rest = [w for w, r in found.items() if r is None]
        ids = {w: r.to_bytes(4, "little") for w, r in found.items() if r is not None}
        ids.update(zip(rest, replay.encode([w.encode() for w in rest])))
        return ids

    def encode(texts: list[str]) -> list[bytes]:
        # A single space between two other characters always starts a word, so
        # texts without further white space beside a space are cut there first.
        cut = [t.split(" ") for t in texts]
        parts = set().union(*cut)
        odd = {x for x in parts if not x or x[0].isspace() or x[-1].isspace()}
        cut = [None if not odd.isdisjoint(x) else x for x in cut]
        # Letters alone are one word.
        parts_of = {x: (" " + x,) if x.isalpha() else split(" " + x) for x in parts - odd}
        whole = [split(x[0] if x else t) for t, x in zip(texts, cut)]
        get = known(set(chain.from_iterable(chain(parts_of.values(), whole)))).__getitem__
        tail = {x: get(ws[0]) if len(ws) == 1 else b"".join(map(get, ws)) for x, ws in parts_of.items()}.__getitem__
        return [b"".join((*map(get, ws), *map(tail, x[1:] if x else ()))) for ws, x in zip(whole, cut)]

    return encode


@lru_cache(maxsize=1)
def encoder_from(vocabulary: bytes) -> Callable[[list[str]], list[bytes]]:
    """The encoder for a rank file; a Python worker keeps it from task to task."""
    return text_encoder(read_ranks(vocabulary))


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: doc_id and token_ids (binary, little-endian
    unsigned 32-bit integers), one row for each row of `docs`.

    `vocabulary` is the content of a .tiktoken rank file. A null or empty text
    has no ids. Special tokens in a text are ordinary text. Repeated rows and
    ids are encoded each for itself.
    """

    def start():
        gc.disable()  # many short-lived objects and no cycles
        encode = encoder_from(vocabulary)
        return lambda texts: {"token_ids": encode(texts)}

    return map_pieces(keyed_texts(docs, id_col, text_col), "text", start, "token_ids binary", SMALL_PIECE_BYTES)


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Adds the bytes that token_ids stand for as column decoded; null ids
    decode to no bytes. An id outside the vocabulary is an error."""

    def start():
        tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}

        def decode(values: list[bytes | None]) -> dict[str, list]:
            ids = (np.frombuffer(v or b"", dtype="<u4").tolist() for v in values)
            return {"token_ids": values, "decoded": [b"".join(map(tokens.__getitem__, x)) for x in ids]}

        return decode

    return map_pieces(encoded, "token_ids", start, "token_ids binary, decoded binary", SMALL_PIECE_BYTES)
