"""A message log without messages."""

from __future__ import annotations

from gamelake.plans.catalog import log_to_marts
from gamelake.sources.tables import TOPIC_RECORD_SCHEMA
from gamelake.streaming.ingest import ingest_topics_to_raw


def test_an_empty_log_lands_nothing(spark, scratch):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records")
    assert ingest_topics_to_raw(spark, scratch).collect() == []
    assert log_to_marts(spark, scratch).collect() == []
