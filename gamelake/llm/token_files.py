"""Files of token ids for training: written in document order, read in blocks.

A file set is a Parquet folder. Each row is a segment: consecutive documents,
their token counts, and their ids packed by Simple-8b with the place of every
block. `part` and `first` order the segments, so ids can be addressed by their
place in the whole corpus. Spark's writer commits the files, so lost or
repeated tasks leave no traces.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from gamelake.llm.simple8b import pack, unpack
from gamelake.llm.texts import keyed_texts, piece_bounds

#: Words, and words with their capitals and signs, that a Python worker keeps
#: with their ids (about 80 MB each).
KEPT_WORDS = 400_000

#: A Latin word and the ASCII signs behind it. The tokenizer lowers words and
#: parts them from signs, so both can be looked up alone. An apostrophe can
#: bind to the letters behind it and is left to the tokenizer.
WORD_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-@\[-`{-~]*)")


def word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the token ids of all and their number in each,
    for tokenizers that drop white space, lower all letters and mark the end of
    each word by </w>. Every distinct word is encoded by the library once."""
    ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    known: dict[str, bytes] = {}
    words: dict[str, bytes] = {}
    plain: dict[str, bytes] = {}

    # Lowered Latin words need no normalising, and only white space parts them.
    words_only = Tokenizer.from_str(tokenizer.to_str())
    words_only.normalizer = normalizers.Sequence([])
    bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    words_only.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytewise])

    def ids_of(text: str, by: Tokenizer = tokenizer) -> np.ndarray:
        return np.array(by.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def learn(new: set[str]) -> None:
        parts = []
        for x in new:
            if match := WORD_AND_SIGNS.fullmatch(x):
                parts.append((x, match[1].lower(), match[2]))
            else:
                parts.append((x, "", x))
        if len(words) > KEPT_WORDS:
            words.clear()
        missing = list({word for _, word, _ in parts if word and word not in words})
        if missing:
            ids = ids_of(" ".join(missing), words_only)
            stops = (np.flatnonzero(ends[ids]) + 1) * 4
            content = ids.tobytes()
            words.update((w, content[a:b]) for w, a, b in zip(missing, [0, *stops[:-1].tolist()], stops.tolist(), strict=True))
        if len(plain) > KEPT_WORDS // 4:
            plain.clear()
        for x, word, signs in parts:
            tail = plain.get(signs)
            if tail is None:
                tail = plain[signs] = ids_of(signs).tobytes() if signs else b""
            known[x] = words[word] + tail if word else tail

    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    as_written = r"[\x{300}-\x{36F}]" + (f"|(?i:{special})" if special else "")

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(known) > KEPT_WORDS:
            known.clear()
        # With A-Z lowered fewer words differ. Where accents stand apart from
        # their letters, some merge with one in one case only, and special tokens
        # are special in their own case only.
        if not pc.any(pc.match_substring_regex(texts, as_written)).as_py():
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        offsets = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        distinct, index = words.dictionary.to_pylist(), words.indices.to_numpy()
        learn(set(distinct).difference(known))

        contents = [known[w] for w in distinct]
        ids = np.frombuffer(b"".join(contents), dtype=np.uint32)
        sizes = np.fromiter(map(len, contents), dtype=np.int64, count=len(contents)) // 4
        size = sizes[index]
        stops = np.append(0, np.cumsum(size))
        source = np.repeat((np.cumsum(sizes) - sizes)[index] - stops[:-1], size) + np.arange(stops[-1])
        return ids[source], stops[offsets[1:]] - stops[offsets[:-1]]

    return encode


@lru_cache(maxsize=1)
def encoder_from(content: bytes) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """The encoder for a tokenizers JSON file; a Python worker keeps it, and the
    words that it has seen, from task to task."""
    return word_encoder(Tokenizer.from_str(content.decode()))


def write_token_files(
    docs: DataFrame, tokenizer: bytes, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append `end_id` to each, and write the ids under
    `path` in ascending order of the document ids.

    `tokenizer` is the content of a tokenizers JSON file. A null or empty text
    has the end id alone. Null document ids come first; rows that share an id
    are ordered by their text.
    """
    keyed = keyed_texts(docs, id_col, text_col)
    id_type = keyed.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        gc.disable()  # many short-lived objects and no cycles
        encode = encoder_from(tokenizer)
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, n in piece_bounds(batch.column("text")):
                ids, sizes = encode(batch.column("text").slice(at, n))
                stream = np.full(len(ids) + n, end_id, dtype=np.uint32)
                stream[np.arange(len(ids)) + np.repeat(np.arange(n), sizes)] = ids
                words, offsets = pack(stream)
                columns = {
                    "part": [part],
                    "first": [first],
                    "n_ids": [len(stream)],
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("doc_id").slice(at, n)),
                    "sizes": [(sizes + 1).astype(np.int32).tobytes()],
                    "offsets": [offsets.tobytes()],
                    "words": [words.tobytes()],
                }
                arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()]
                yield pa.RecordBatch.from_arrays(arrays, list(columns))
                first += len(stream)

    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = (
        f"part long, first long, n_ids long, doc_ids array<{id_type}>, sizes binary, offsets binary, words binary"
    )
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids of all documents before
    it), n_tokens and token_ids (binary, little-endian unsigned 32-bit)."""
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = np.frombuffer(get["sizes"].as_py(), dtype=np.int32).astype(np.int64)
                stops = np.cumsum(sizes)
                words, offsets = get["words"].as_py(), get["offsets"].as_py()
                ids = unpack(np.frombuffer(words, np.uint64), np.frombuffer(offsets, np.uint32), int(stops[-1]))
                content = ids.astype("<u4").tobytes()
                columns = {
                    "part": pa.array(np.full(len(sizes), get["part"].as_py())),
                    "doc_id": get["doc_ids"].values,
                    "first": pa.array(get["first"].as_py() + stops - sizes),
                    "n_tokens": pa.array(sizes),
                    "token_ids": pa.array([content[4 * (b - a) : 4 * b] for a, b in zip(sizes.tolist(), stops.tolist())]),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    decoded = segments.mapInArrow(run, f"part long, doc_id {id_type}, first long, n_tokens long, token_ids binary")
    # One row for each task that wrote: a few bytes for every part of the input.
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = sizes.select("part", before.alias("before"))
    return decoded.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "token_ids"
    )
