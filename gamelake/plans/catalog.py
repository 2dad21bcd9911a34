"""Building all derived layers at once, ad hoc SQL over them, and the
quarantine split of the silver tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.events import KINDS
from gamelake.operators import quality, reports
from gamelake.operators.silver import extract_typed, silver_columns
from gamelake.plans.layers import GOLD_TABLES, SILVER_TABLES, Layers, layer_versions, open_layers
from gamelake.plans.marts import CHEST_CARD_COLUMNS, _write_by_day
from gamelake.sources.tables import completed, mark_complete, output_root, write_table
from gamelake.streaming.ingest import ingest_topics_to_raw


def build_layers(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the eleven derived tables of the raw tables under `root` into
    the folder `out` and return them read back, keyed by table name.

    The four silver event tables are written first, partitioned by event
    date; the chest-drop table, the profiles and the gold marts are then
    computed from the written silver tables, so the raw JSON is parsed and
    deduplicated once, and the player x day summary behind profiles and the
    day-based marts is computed once.
    """
    first = Layers(spark, root)
    events = {}
    for k in KINDS:
        events[k.name] = _write_by_day(first.events[k.name], f"{out}/{k.silver_table}", silver_columns(k))
    built = Layers(spark, root, events=events).save_days()
    tables = {k.silver_table: events[k.name] for k in KINDS}
    tables["silver_chest_cards"] = _write_by_day(built.chest_cards, f"{out}/silver_chest_cards", CHEST_CARD_COLUMNS)
    tables["player_profiles"] = write_table(built.profiles, f"{out}/player_profiles")
    built.using(chest_cards=tables["silver_chest_cards"], profiles=tables["player_profiles"])
    for name in GOLD_TABLES:
        tables[name] = write_table(getattr(built, name), f"{out}/{name}")
    return tables


def register(tables: dict[str, DataFrame]) -> None:
    """Make each table readable by name in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def materialize_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the eleven derived tables, store them in the folder `out`, register
    each under its name and report their row counts.

    Every run writes complete tables into a folder of its own below `out` and
    then marks that version as the newest, so readers never see a partial
    table or a stale partition. Reports and `run_query` take `out` as their
    root in any later session. Older versions stay for readers that are still
    on them.
    """
    out = out or output_root(spark, "layers")
    version = max(completed(spark, layer_versions(out)), default=0) + 1
    folder = f"{out}/layers/{uuid.uuid4().hex[:12]}"
    tables = build_layers(spark, root, folder)
    mark_complete(spark, layer_versions(out), version, folder, root)
    register(tables)
    parts = []
    for name in SILVER_TABLES + GOLD_TABLES:
        layer = "silver" if name in SILVER_TABLES else "gold"
        parts.append(
            tables[name]
            .agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


DEFAULT_QUERY = """
SELECT d.activity_date, d.dau, d.total_revenue, s.player_segment, s.total_revenue AS segment_revenue
FROM daily_revenue d
LEFT JOIN spending_distribution s ON s.purchase_date = d.activity_date
ORDER BY d.activity_date, s.player_segment
"""


def run_query(spark: SparkSession, root: str, sql: str = DEFAULT_QUERY) -> DataFrame:
    """Run a SQL statement over the raw, silver and gold tables by name.

    The tables are registered as lazy views, so the statement reads only
    the tables and columns it names. If `root` holds stored layers, those are
    the tables.
    """
    register(open_layers(spark, root).views())
    return spark.sql(sql)


def daily_scorecard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Players, newcomers and revenue for each day. Stores the layers in `out`
    and answers from the stored marts alone; `stored_scorecard` does the same
    for layers stored earlier."""
    out = out or output_root(spark, "layers")
    materialize_layers(spark, root, out)
    return stored_scorecard(spark, out)


def stored_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The daily scorecard of the marts stored in a folder."""
    marts = open_layers(spark, folder)
    return reports.daily_scorecard(marts.daily_revenue, marts.retention_cohorts, marts.spending_distribution)


def log_to_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the message log, build all layers from the landed tables and return
    daily revenue. A further run with the same `out` lands only new messages
    and replaces the layers."""
    out = out or output_root(spark, "flow")
    ingest_topics_to_raw(spark, root, out)
    materialize_layers(spark, out, out)
    return open_layers(spark, out).daily_revenue


def quarantine_invalid_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split each silver table into valid events and a quarantine.

    The winning copy of each event is checked against the event contract;
    valid winners are typed and written as `valid_<silver table>`, the
    others go to one quarantine table with their violation codes. Returns
    the per-table counts read from the written tables.
    """
    out = out or output_root(spark, "quarantine")
    layers = Layers(spark, root)
    rows = []
    quarantined = []
    for k in KINDS:
        checked = write_table(quality.winning_copies(layers.raw[k.name], k), f"{out}/_checked/{k.silver_table}")
        good = checked.filter(F.size("violations") == 0).select("record_content", "record_metadata")
        valid = write_table(extract_typed(good, k).select(*silver_columns(k)), f"{out}/valid_{k.silver_table}")
        bad = checked.filter(F.size("violations") > 0).select(
            F.lit(k.silver_table).alias("table_name"),
            "event_id",
            "kafka_partition",
            "kafka_offset",
            "violations",
            "record_content",
        )
        quarantined.append(bad)
        rows.append((k.silver_table, valid))
    q = quarantined[0]
    for p in quarantined[1:]:
        q = q.unionByName(p)
    qt = write_table(q, f"{out}/quarantine")
    counts = qt.select("table_name", F.lit(0).alias("_valid"), F.lit(1).alias("_bad"))
    for name, valid in rows:
        counts = counts.unionByName(valid.select(F.lit(name).alias("table_name"), F.lit(1).alias("_valid"), F.lit(0).alias("_bad")))
    totals = counts.groupBy("table_name").agg(F.sum("_valid").alias("_v"), F.sum("_bad").alias("_q"))
    names = spark.createDataFrame([(k.silver_table,) for k in KINDS], "table_name STRING")
    return names.join(totals, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("_v"), F.lit(0)).cast(T.LongType()).alias("valid_events"),
        F.coalesce(F.col("_q"), F.lit(0)).cast(T.LongType()).alias("quarantined_events"),
    )
