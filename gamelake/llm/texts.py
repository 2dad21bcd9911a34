"""Feeding documents to Python code in pieces of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that one call of a piece function gets, unless one value is longer.
PIECE_BYTES = 4_000_000
#: The same for functions that need many times the memory of what they get. A
#: worker keeps most of that memory for as long as it lives.
SMALL_PIECE_BYTES = 1_000_000

#: Numbers that keys are hashed to before a join.
CELLS = 1 << 22

#: Takes the values of a piece, returns the result columns, one value for each.
PieceFunction = Callable[[list], dict[str, list | pa.Array]]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file (1-2 MB), read where the job is planned and
    sent to the executors from there. The folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *keep: str) -> DataFrame:
    """The id and text columns alone, named doc_id and text; a null text is
    the empty text. Other columns, but for those in `keep`, are left behind,
    so their names can't clash with what an operator adds."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *keep)


def by_possible_match(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Splits `rows` by whether their `key` may be one of `wanted`.

    The first part holds all rows with such a key and few others, the second
    one the rest. A join over the first part alone therefore shuffles little
    more than what it finds, and long texts of other rows stay where they are.
    Keys are told apart by CELLS numbers at most, which are broadcast. Null
    keys match nothing.
    """
    kind = rows.schema[key].dataType
    if wanted.schema[key].dataType.simpleString() != kind.simpleString():
        wanted = wanted.withColumn(key, F.col(key).cast(kind))
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("_cell")
    cells = F.broadcast(wanted.filter(F.col(key).isNotNull()).select(cell).distinct())
    match = F.when(F.col(key).isNotNull(), cell) == F.col("_cell")
    return rows.join(cells, match, "left_semi"), rows.join(cells, match, "left_anti")


def piece_bounds(values: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive runs of at most `piece_bytes`, or of one
    value that is longer."""
    lengths, at = pc.fill_null(pc.binary_length(values), 0).to_pylist(), 0
    while at < len(lengths):
        n, size = 1, lengths[at]
        while at + n < len(lengths) and size + lengths[at + n] <= piece_bytes:
            size += lengths[at + n]
            n += 1
        yield at, n
        at += n


def map_pieces(
    df: DataFrame, column: str, start: Callable[[], PieceFunction], schema: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Apply a function to every value of a text or binary column.

    `start` runs once in each task and returns the function that is then
    called piece by piece. `schema` describes the columns it returns. All
    other columns of `df` come first; the column itself is dropped. One row
    out for each row in, in the same order.
    """
    keys = [c for c in df.columns if c != column]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = start()
        for batch in batches:
            values = batch.column(column)
            for at, n in piece_bounds(values, piece_bytes):
                made = call(values.slice(at, n).to_pylist())
                arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(at, n) for k in keys), *arrays], [*keys, *made])

    return df.select(*keys, column).mapInArrow(run, f"{fields}, {schema}")
