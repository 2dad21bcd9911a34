"""Removal of long strings that stand earlier in the corpus.

A byte goes if any string of LENGTH bytes over it also starts earlier. Equal
strings have the same smallest gram within them, so strings are dealt out by it
and equal ones meet. Neighbouring strings with the same smallest gram form a
run. Runs that are equal as a whole, as in copies, are settled by a hash: all
but the earliest go. Only runs that share a gram but differ are compared string
by string: in the order of their suffixes, or, where a gram is so frequent that one
task can't hold its runs, dealt out once more by a hash of each string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.suffix_order import suffix_order
from gamelake.llm.texts import piece_bounds
from gamelake.sources.tables import output_root, write_table

LENGTH, GRAM = 100, 32
#: Bytes of differing runs with the same gram whose suffixes are put in order;
#: the strings of more frequent grams are dealt out each by itself.
CHUNK = 100_000
#: Strings of frequent grams that a task compares before it sends them on.
STRINGS = 200_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A place is a start plus, above these bits, a mark of the text it is in.
START_BITS = 40
START = (1 << START_BITS) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def find_runs(contents: list[bytes]) -> dict[str, np.ndarray]:
    """All strings of LENGTH bytes in some texts, as runs: the text's number,
    the first start, how many strings, and hashes of their smallest gram and
    of all their bytes."""
    sizes = np.fromiter(map(len, contents), dtype=np.int64, count=len(contents))
    text = np.frombuffer(b"".join(contents), dtype=np.uint8)
    if len(text) < LENGTH:
        return {k: np.zeros(0, dtype=np.int64) for k in ("doc", "start", "n", "gram", "run")}
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[text]
    sums = np.append(np.uint64(0), np.cumsum(values * powers(BASE, len(text))))
    back = powers(INVERSE, len(text))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[: len(text) - GRAM + 1])
    # The hash above the place: the smallest is the leftmost smallest gram.
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    width = LENGTH - GRAM + 1
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(text) - LENGTH + 1], least[width - size :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    stops = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    inside = doc[: len(at)] == doc[LENGTH - 1 :]
    first = inside & np.append(True, (at[1:] != at[:-1]) | ~inside[:-1])
    last = inside & np.append((at[1:] != at[:-1]) | ~inside[1:], True)
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    run = (sums[b + LENGTH] - sums[a]) * back[a]
    run = mix(run + mix(((b - a) << 8 | (at[a] - a)).astype(np.uint64)))
    return {
        "doc": doc[a],
        "start": a - (stops - sizes)[doc[a]],
        "n": b - a + 1,
        # All 64 bits: the upper half of a smallest hash is small, so many would meet by chance.
        "gram": grams[at[a]].view(np.int64),
        "run": run.view(np.int64),
    }


def text_mark(text: Column) -> Column:
    """Tells texts apart that share a document id."""
    return F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << 20)), START_BITS)


def settle_copies(texts: DataFrame) -> DataFrame:
    """Runs that must go, and runs still to be compared: doc, place, n, gram,
    gone, and frequent if the runs of the gram exceed CHUNK.

    Copies of a run within a piece of the corpus are told there and not sent to
    where the runs of a gram meet, so a gram gets one copy for each piece.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(k).to_numpy() for k in ("doc", "mark"))
            for at, n in piece_bounds(batch.column("text")):
                found = find_runs([t.encode() for t in batch.column("text").slice(at, n).to_pylist()])
                doc, place = ids[at:][found["doc"]], marks[at:][found["doc"]] + found["start"]
                order = np.lexsort((place, doc, found["run"]))
                gram, run, doc, place, n_strings = (x[order] for x in (found["gram"], found["run"], doc, place, found["n"]))
                new = np.append(True, run[1:] != run[:-1])[: len(run)]
                head = np.flatnonzero(new)[np.cumsum(new) - 1]
                gone = (doc != doc[head]) | (place != place[head])
                columns = {
                    "deal": np.where(gone, place * 31 + doc, gram),
                    "gram": gram,
                    "run": run,
                    "doc": doc,
                    "place": place,
                    "n": n_strings,
                    "told": gone,
                }
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns.values())), list(columns))

    found = texts.mapInArrow(runs, "deal long, gram long, run long, doc long, place long, n long, told boolean")
    copies = Window.partitionBy("deal", "run").orderBy("doc", "place").rowsBetween(Window.unboundedPreceding, 0)
    same_gram = Window.partitionBy("deal")
    later = (F.first("doc").over(copies) != F.col("doc")) | (F.first("place").over(copies) != F.col("place"))
    differ = F.min("run").over(same_gram) != F.max("run").over(same_gram)
    settled = found.withColumns({"gone": F.col("told") | later, "differ": differ})
    size = F.sum(F.when(~F.col("gone"), F.col("n") + LENGTH - 1)).over(same_gram)
    settled = settled.withColumn("frequent", F.coalesce(size > CHUNK, F.lit(False)))
    return settled.filter("gone or differ").select("doc", "place", "n", "gram", "gone", "frequent")


DEALT = "gram long, doc long, place long, n long, content binary, single boolean"


def deal_strings(runs: DataFrame) -> DataFrame:
    """`runs` (gram, doc, place, n, content, frequent) with those of frequent
    grams taken apart into strings, each with a hash of its own as gram.

    Of equal strings in a task only the first is sent on. The others are known
    to go; they have no content.
    """
    keys = ["gram", "doc", "place", "n", "content"]

    def apart(rows: list[tuple]) -> pa.RecordBatch:
        first: dict[bytes, tuple[int, int]] = {}
        out: list[tuple] = []
        for doc, place, content in sorted(rows):
            gone = None
            for i in range(len(content) - LENGTH + 1):
                string = content[i : i + LENGTH]
                if first.setdefault(string, (doc, place + i)) == (doc, place + i):
                    digest = int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)
                    out.append((digest, doc, place + i, 1, string, True))
                    gone = None
                elif gone is None:
                    gone = len(out)
                    out.append((place + i ^ doc, doc, place + i, 1, None, True))
                else:
                    out[gone] = (*out[gone][:3], out[gone][3] + 1, None, True)
        types = [pa.int64()] * 4 + [pa.binary(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], [*keys, "single"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n = [], 0
        for batch in batches:
            frequent = batch.column("frequent")
            rest = batch.filter(pc.invert(frequent)).select(keys)
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.repeat(False, len(rest))], [*keys, "single"])
            batch = batch.filter(frequent)
            for row in zip(*(batch.column(k).to_pylist() for k in ("doc", "place", "content"))):
                rows.append(row)
                n += len(row[2]) - LENGTH + 1
                if n >= STRINGS:
                    yield apart(rows)
                    rows, n = [], 0
        if rows:
            yield apart(rows)

    return runs.select(*keys, "frequent").mapInArrow(run, DEALT)


def compare_strings(runs: DataFrame) -> DataFrame:
    """Strings of `runs` (gram, doc, place, n, content, frequent) that equal one
    with an earlier place: doc, place and n, a row for each stretch of starts."""

    def solve(rows: list[tuple]) -> list[tuple[int, int, int]]:
        text = b"\0".join(content for *_, content in rows)
        at, owner, starts = 0, {}, []
        for k, (*_, content) in enumerate(rows):
            for i in range(len(content) - LENGTH + 1):
                owner[at + i] = (k, i)
            at += len(content) + 1
        gone, group, last = [], [], None
        for i in [*(i for i in suffix_order(text) if i in owner), None]:
            string = None if i is None else text[i : i + LENGTH]
            if string != last and group:
                group.sort()  # rows come by place
                least = group[0]
                gone += [(k, i) for k, i in group if place_of(rows[k], i) != place_of(rows[least[0]], least[1])]
                group = []
            last = string
            if i is not None:
                group.append(owner[i])
        gone.sort()
        for k, i in gone:
            if starts and starts[-1][0] == k and starts[-1][1] + starts[-1][2] == i:
                starts[-1][2] += 1
            else:
                starts.append([k, i, 1])
        return [(rows[k][1], rows[k][2] + i, n) for k, i, n in starts]

    def place_of(row: tuple, i: int) -> tuple[int, int]:
        return row[1], row[2] + i

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = [], []
        gram, first = None, {}  # of single strings: nearly always one for each gram
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in ("gram", "doc", "place", "content", "n", "single"))):
                if row[5]:
                    if row[0] != gram:
                        gram, first = row[0], {}
                    if row[3] is None or first.setdefault(row[3], row[1:3]) != row[1:3]:
                        out.append((row[1], row[2], row[4]))
                    continue
                if rows and rows[0][0] != row[0]:
                    out += solve(rows)
                    rows = []
                rows.append(row[:4])
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["doc", "place", "n"])
                out = []
        out += solve(rows) if rows else []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["doc", "place", "n"])

    dealt = deal_strings(runs).repartition("gram").sortWithinPartitions("gram", "doc", "place")
    return dealt.mapInArrow(run, "doc long, place long, n long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the strings of LENGTH bytes that also start earlier,
    in a document with a smaller id or further ahead in the same one: doc_id,
    n_bytes, n_removed, n_spans and kept (binary), one row for each row of `docs`.

    Strings are judged on the texts as given. Ids are whole numbers; a null id
    comes before all others. Repeated rows are one document; different texts of
    the same id follow each other in an order of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.col(id_col).alias("doc_id"), doc.alias("doc"), text_mark(text).alias("mark"), text.alias("text"))
    long_enough = texts.filter(F.octet_length("text") >= LENGTH)
    settled = write_table(settle_copies(long_enough.select("doc", "mark", "text")), f"{output_root(spark, 'repeats')}/runs")

    mark = F.col("place").bitwiseAND(F.lit(~START)).alias("mark")
    start = F.col("place").bitwiseAND(F.lit(START)).cast("int").alias("start")

    def by_text(rows: DataFrame, *columns: str) -> DataFrame:
        rows = rows.select("doc", mark, start, *columns)
        return rows.groupBy("doc", "mark").agg(F.collect_set(F.struct("start", *columns)).alias("found"))

    # Rows that repeat a document name the same runs, which by_text makes one.
    opened = long_enough.select("doc", "mark", "text").join(by_text(settled.filter("not gone"), "n", "gram", "frequent"), ["doc", "mark"])
    cut = F.expr(
        f"transform(found, r -> struct(r.gram, r.n, r.frequent, mark + r.start as place, substring(content, r.start + 1, cast(r.n as int) + {LENGTH - 1}) as content))"
    )
    opened = opened.select("doc", "mark", F.col("text").cast("binary").alias("content"), "found")
    different = compare_strings(opened.select("doc", F.inline(cut)))
    removed = by_text(settled.filter("gone").select("doc", "place", "n").union(different), "n")

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content, found in zip(batch.column("content"), batch.column("found")):
                content, end, kept, spans, gone = content.as_py(), 0, [], 0, 0
                for r in sorted(found.as_py() or [], key=lambda r: r["start"]):
                    a, b = r["start"], r["start"] + r["n"] + LENGTH - 1
                    if a > end or not spans:
                        kept.append(content[end:a])
                        spans += 1
                        end = a
                    gone += max(0, b - end)
                    end = max(end, b)
                rows.append((len(content), gone, spans, b"".join([*kept, content[end:]])))
            columns = [pa.array(x) for x in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.binary(),)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    joined = texts.join(removed, ["doc", "mark"], "left").select("doc_id", F.col("text").cast("binary").alias("content"), "found")
    return joined.mapInArrow(strip, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
