"""First purchases over a stream: numbers after late purchases, newer copies,
replays and restarts. All players and purchases are made up for the tests."""

from __future__ import annotations

from gamelake.functions.events import PURCHASES
from gamelake.operators.rules import derive_first_purchase
from gamelake.operators.silver import gem_purchases
from gamelake.sources.tables import RAW_SCHEMA, read_raw
from gamelake.streaming import refresh
from tests.conftest import data_dir
from tests.golden import ms, purchase


def _land(spark, root: str, rows: list) -> None:
    spark.createDataFrame(rows, RAW_SCHEMA).write.mode("append").parquet(f"{root}/{PURCHASES.raw_table}")


def _numbers(df) -> dict:
    return {r.event_id: (r.player_id, r.purchase_number, r.agrees) for r in df.collect()}


def _sent(event: str, player: str | None, day: int, hour: int, first: bool | None, offset: int):
    return purchase(event, player, ms(day, hour), 4.99, 500, first, create=ms(day, hour), offset=offset)


def test_late_purchases_and_newer_copies_renumber(spark, scratch):
    root, state = f"{scratch}/raw", f"{scratch}/state"
    second, third = _sent("b", "ann", 3, 9, True, 1), _sent("c", "ann", 4, 9, False, 2)
    _land(spark, root, [second, third, _sent("d", None, 3, 9, None, 3)])
    found = _numbers(refresh.stream_first_purchase(spark, root, state))
    assert found == {"b": ("ann", 1, True), "c": ("ann", 2, True), "d": (None, 1, None)}
    # An earlier purchase lands late, and the first message is delivered again.
    _land(spark, root, [_sent("a", "ann", 2, 9, True, 4), second])
    found = _numbers(refresh.stream_first_purchase(spark, root, state))
    assert found == {"a": ("ann", 1, True), "b": ("ann", 2, False), "c": ("ann", 3, True), "d": (None, 1, None)}
    # A newer copy gives purchase a to another player; an older copy of c is ignored.
    _land(spark, root, [_sent("a", "bob", 5, 9, True, 5), _sent("c", "bob", 1, 9, True, 0)])
    found = _numbers(refresh.stream_first_purchase(spark, root, state))
    assert found == {"a": ("bob", 1, True), "b": ("ann", 1, True), "c": ("ann", 2, True), "d": (None, 1, None)}
    assert _numbers(refresh.stream_first_purchase(spark, root, state)) == found


def test_any_split_equals_the_batch_result(spark, scratch):
    root, state = f"{scratch}/raw", f"{scratch}/state"
    raw = read_raw(spark, data_dir("odd"), PURCHASES)
    parts = raw.randomSplit([1.0, 1.0], seed=8)
    for rows in (parts[1], parts[0], parts[1]):
        rows.write.mode("append").parquet(f"{root}/{PURCHASES.raw_table}")
        found = refresh.stream_first_purchase(spark, root, state)
    expected = derive_first_purchase(gem_purchases(raw))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
