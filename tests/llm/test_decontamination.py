"""Leaks of benchmark items against edit distances by the plain table."""

from __future__ import annotations

import random

from gamelake.llm.decontamination import MOST_EDITS, fewest_edits, find_leaks, leak_finder, with_leaks
from tests.llm.rows import ODD_TEXTS, documents


def plain_fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b))
    return min(row)


def test_edit_distance():
    draw = random.Random(1)
    for _ in range(300):
        item, text = (bytes(draw.choices(b"abc", k=draw.randint(1, n))) for n in (12, 30))
        assert fewest_edits(item, text) == plain_fewest_edits(item, text)


def test_leaks_with_few_edits_are_found(spark):
    draw = random.Random(2)
    prose = lambda n: " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(n))
    items = [prose(40) for _ in range(30)]
    texts, planted = [prose(300) for _ in range(50)], set()
    for k, item in enumerate(items):
        changed = item.split()
        for _ in range(k % 5):  # up to four words of forty are lost or new
            changed[draw.randrange(len(changed))] = draw.choice(["", "new"])
        texts.append(f"{prose(100)} {' '.join(changed).upper()} {prose(50)}")
        planted.add((len(texts) - 1, k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert found <= planted and len(found) >= 29
    assert len(rows) == len(found)
    assert all(r.edits <= MOST_EDITS * len(items[r.item_id]) for r in rows)


def edited(item: str, edits: int, draw: random.Random) -> str:
    """The item with this many bytes replaced, lost or new, anywhere."""
    text = list(item)
    for _ in range(edits):
        at, new = draw.randrange(len(text)), draw.choice("etaoinshrdlu ")
        lost, put = draw.choice([(0, [new]), (1, [new]), (1, [])])
        text[at : at + lost] = put
    return "".join(text)


def test_most_passages_at_the_edit_limit_are_found():
    draw = random.Random(3)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    items = [prose(draw.randint(15, 60)) for _ in range(100)]
    texts = [f"{prose(80)} {edited(item, int(MOST_EDITS * len(item)), draw)} {prose(80)}" for item in items]
    leaks = leak_finder(list(enumerate(items)))(texts + [prose(3000) for _ in range(20)])
    assert sum(k in {leak["item_id"] for leak in leaks[k]} for k in range(100)) >= 90
    assert all(leak["item_id"] == k for k, found in enumerate(leaks) for leak in found)


def test_uniform_texts_take_little_time_and_memory():
    item = "answer: " + "-" * 60 + " forty-two"
    leaks = leak_finder([(1, item), (2, "-" * 40), (3, "a short one")])(["-" * 3_000_000 + item, "this is a short one."])
    assert {leak["item_id"] for leak in leaks[0]} == {1, 2}
    assert [(leak["item_id"], leak["place"], leak["edits"]) for leak in leaks[1]] == [(3, 8, 0)]


def test_odd_texts_and_items(spark):
    item = "a passage that is long enough"
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "short"), (None, item), (5, item)], "item_id int, text string")
    rows = find_leaks(documents(spark, [*ODD_TEXTS, item * 2]), benchmark).collect()
    place = len(item)
    assert {(r.doc_id, r.item_id, r.place) for r in rows} == {(len(ODD_TEXTS), k, p) for k in (None, 5) for p in (0, place)}
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert find_leaks(documents(spark, [item]), benchmark.limit(0)).collect() == []


def test_other_columns_stay(spark):
    docs = documents(spark, ["a passage that is long enough", None]).selectExpr("*", "1 as found", "2 as _scanned", "3 as leaks")
    benchmark = spark.createDataFrame([(7, "a passage that is long enough")], "item_id int, text string")
    rows = with_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.found, r._scanned, [leak.item_id for leak in r.leaks]) for r in rows] == [(1, 2, [7]), (1, 2, [])]
