"""Raw tables brought level with the message log after an outage. Messages are
taken out of landed tables or emptied to have something to repair."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from gamelake.functions.events import KINDS
from gamelake.operators import ingest
from gamelake.plans import ingest as jobs
from gamelake.sources.tables import read_raw, read_topic_records
from tests.conftest import data_dir


def test_missing_and_empty_messages_come_from_the_log(spark, scratch):
    root = data_dir("sf0.001")
    records = read_topic_records(spark, root)
    decoded = ingest.landed_rows(ingest.decode_events(records))
    full = decoded.select("target_table", "offset", "record_content", "record_metadata").checkpoint()
    content = F.when(F.col("offset") % 5 != 1, F.col("record_content")).alias("record_content")
    for k in KINDS:
        part = full.filter((F.col("target_table") == k.raw_table) & (F.col("offset") % 5 != 0))
        # Every third message has landed twice.
        twice = part.filter("offset % 3 = 0")
        part.unionByName(twice).select(content, "record_metadata").write.parquet(f"{scratch}/before/{k.raw_table}")

    found = jobs.repair_raw_tables(spark, f"{scratch}/before", f"{scratch}/after", log=root).collect()
    actions = {0: "added", 1: "filled"}
    assert len({tuple(r)[:3] for r in found}) == len(found) == full.count()
    assert all(r.action == actions.get(r.offset % 5, "kept") and r.event_id for r in found)
    for k in KINDS:
        wanted = full.filter(F.col("target_table") == k.raw_table).select("record_content", "record_metadata")
        repaired = read_raw(spark, f"{scratch}/after", k)
        assert Counter(map(tuple, repaired.collect())) == Counter(map(tuple, wanted.collect()))

    again = jobs.repair_raw_tables(spark, f"{scratch}/after", f"{scratch}/again", log=root)
    assert {r.action for r in again.collect()} == {"kept"}


def test_landed_messages_outlive_the_log(spark):
    records = read_topic_records(spark, data_dir("sf0.001")).limit(0)
    raw = {k.name: read_raw(spark, data_dir("sf0.001"), k).limit(20) for k in KINDS}
    found = ingest.repair_raw(records, raw).collect()
    assert {r.action for r in found} == {"kept"} and {r.target_table for r in found} == {k.raw_table for k in KINDS}
    assert ingest.repair_raw(records, {k: df.limit(0) for k, df in raw.items()}).collect() == []
