"""Column expressions: exact half-up rounding, segments and arenas."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from gamelake.functions.columns import arena_level, declared_segment, ms_to_ntz, ntz_to_ms, round_ratio, spend_segment


def _half_up(n: int, d: int, s: int) -> Decimal:
    return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)


def test_round_ratio_is_exact_half_up(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(0, 10**7), rng.randrange(1, 10**5)) for _ in range(3000)]
    pairs += [(1, 8), (5, 1000), (125, 1000), (-5, 1000), (0, 3), (2, 3), (7, 0)]
    df = spark.createDataFrame(pairs, "n LONG, d LONG")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), 2, 20).alias("r")).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None
            continue
        want = _half_up(abs(row.n), row.d, 2) * (1 if row.n >= 0 else -1)
        assert row.r == want, (row.n, row.d, row.r, want)


def test_segments_at_their_bounds(spark):
    df = spark.createDataFrame(
        [(Decimal(v),) for v in ["0.00", "0.99", "1.00", "1.01", "50.00", "50.01", "500.00", "500.01"]] + [(None,)],
        "s DECIMAL(22,2)",
    )
    rows = df.select("s", spend_segment("s").alias("strict"), declared_segment("s").alias("declared")).collect()
    got = {None if r.s is None else str(r.s): (r.strict, r.declared) for r in rows}
    assert got["1.00"] == ("FREE_TO_PLAY", "MINNOW")
    assert got["50.00"] == ("MINNOW", "DOLPHIN")
    assert got["500.00"] == ("DOLPHIN", "DOLPHIN")
    assert got["500.01"] == ("WHALE", "WHALE")
    assert got["0.99"] == ("FREE_TO_PLAY", "FREE_TO_PLAY")
    assert got[None] == ("FREE_TO_PLAY", None)


def test_arena_level_clamps(spark):
    df = spark.createDataFrame([(t,) for t in [-5, 0, 399, 400, 2067, 7999, 8000, 9000, 20000]] + [(None,)], "t INT")
    rows = df.select("t", arena_level("t").alias("a")).collect()
    got = {r.t: r.a for r in rows}
    assert got == {-5: 1, 0: 1, 399: 1, 400: 2, 2067: 6, 7999: 20, 8000: 20, 9000: 20, 20000: 20, None: None}


def test_epoch_ms_round_trip_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1772410127927,), (0,), (-1,)], "ms LONG")
        rows = df.select("ms", ms_to_ntz("ms").alias("t")).select("ms", "t", ntz_to_ms("t").alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0].t.isoformat() == "2026-03-02T00:08:47.927000"
    assert all(r.ms == r.back for r in rows)


def test_tables_found_as_folders_or_parquet_names(spark, scratch):
    from gamelake.sources.tables import RAW_SCHEMA, read_raw, read_table
    from gamelake.functions.events import PURCHASES

    # Made-up rows; one table stored as <name>.parquet, the other as a plain folder.
    spark.createDataFrame([("{}", "{}")], RAW_SCHEMA).write.parquet(f"{scratch}/raw_gem_purchases.parquet")
    spark.createDataFrame([("x", 1)], "card_id STRING, n INT").write.parquet(f"{scratch}/card_catalog")
    for root in (scratch, f"file://{scratch}"):
        assert read_raw(spark, root, PURCHASES).count() == 1
        assert read_table(spark, root, "card_catalog").count() == 1
