"""Tables kept as changes."""

from __future__ import annotations

from gamelake.streaming import change_table
from gamelake.streaming.change_table import ChangeTable


def test_rows_of_a_key_are_replaced_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(change_table, "MERGE_AFTER", 3)
    make = lambda rows: spark.createDataFrame(rows, "k string, v int")
    table = ChangeTable(spark, scratch, ["k"])
    assert table.covers is None
    table.replace(make([("a", 1), ("a", 2), ("b", 3), (None, 4)]), {"upto": 0})
    table.change(make([("a", 0), (None, 0)]), make([("a", 5)]), {"upto": 1})
    table.change(make([("c", 0)]), make([("c", 6), ("c", 6)]), {"upto": 2})
    now = ChangeTable(spark, scratch, ["k"])
    assert now.covers == {"upto": 2}
    assert sorted(tuple(r) for r in now.read().collect()) == [("a", 5), ("b", 3), ("c", 6), ("c", 6)]
    assert spark.read.parquet(f"{now.versions[2][0]}/rows").count() == 1  # a change holds what changed
    now.change(make([("b", 0)]), make([]), {"upto": 3})
    assert now.versions[max(now.versions)][1] == {"full": True, "covers": {"upto": 3}}
    assert sorted(tuple(r) for r in now.read().collect()) == [("a", 5), ("c", 6), ("c", 6)]
