"""Properties of deduplication and the approximate DAU bound."""

from __future__ import annotations

from pyspark.sql import functions as F

from gamelake.functions.events import KINDS
from gamelake.operators import gold, quality, silver
from gamelake.plans.layers import Layers
from gamelake.sources.tables import read_raw
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedup_ignores_replays_and_order(spark):
    root = data_dir("odd")
    for k in KINDS:
        raw = read_raw(spark, root, k)
        once = silver.silver_events(raw, k)
        replayed = raw.unionByName(raw.sample(fraction=0.5, seed=11)).orderBy(F.rand(5))
        assert _rows(silver.silver_events(replayed, k)) == _rows(once), k.name
        typed = silver.extract_typed(raw, k)
        twice = silver.dedup_latest(silver.dedup_latest(typed)).select(*silver.silver_columns(k))
        assert _rows(twice) == _rows(once), k.name


def test_one_row_per_event_id_with_nulls_as_one(spark):
    root = data_dir("odd")
    for k in KINDS:
        s = silver.silver_events(read_raw(spark, root, k), k)
        ids = s.select("event_id")
        assert ids.count() == ids.distinct().count()
        assert s.filter(F.col("event_id").isNull()).count() <= 1


def test_approximate_dau_within_bound(spark):
    for name in ("sf0.01", "sf0.1"):
        layers = Layers(spark, data_dir(name))
        exact = {r.activity_date: r.dau for r in gold.daily_active_users(layers.days).collect()}
        approx = {r.activity_date: r.dau_estimate for r in quality.approx_daily_active_users(layers.events).collect()}
        assert set(approx) == set(exact)
        for d, n in exact.items():
            if n < 100:
                assert approx[d] == n, (d, n, approx[d])
            else:
                assert abs(approx[d] - n) <= 0.05 * n, (d, n, approx[d])


def test_exact_median_matches_brute_force(spark):
    import random
    import statistics

    rng = random.Random(3)
    rows = []
    for g, n, spread in [("a", 1, 5), ("b", 2, 5), ("c", 101, 3), ("d", 1000, 100000), ("e", 7, 1)]:
        rows += [(g, rng.randrange(spread)) for _ in range(n)]
    rows += [("a", None), (None, 4), (None, 9)]
    df = spark.createDataFrame(rows, "g STRING, v LONG")
    got = {r.g: r.median for r in gold.exact_median(df, "g", "v").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == statistics.median(vals), g
