"""Validation and monitoring: row counts per layer, deduplication loss,
revenue reconciliation, approximate DAU and the event-contract checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.columns import ms_to_ntz, round_ratio
from gamelake.functions.events import KINDS, RARITIES, EventKind, Field
from gamelake.operators.silver import dedup_latest, latest_first

MONEY = T.DecimalType(22, 2)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table: its label and row count; empty tables give 0."""
    return _union(
        [df.agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        ) for name, df in tables.items()]
    )


def bronze_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each raw table, tagged GEM, UPG, CHS or TRD, duplicates
    included."""
    return labelled_counts({k.tag: raw[k.name] for k in KINDS}, "table_tag")


def total_events(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Total landed raw rows over the four raw tables."""
    return bronze_counts(raw).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast(T.LongType()).alias("total_events"))


def raw_keys(raw: DataFrame) -> DataFrame:
    """event_id and event time (epoch ms) of each landed row."""
    doc = F.from_json("record_content", "event_id STRING, event_timestamp BIGINT", {"mode": "FAILFAST"})
    return raw.select(doc.alias("c")).select("c.event_id", "c.event_timestamp")


def _distinct_with_null(col: str) -> Column:
    """Distinct values of a column, null counting as one value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def distinct_event_count(raw: DataFrame) -> DataFrame:
    """Number of distinct event_id values (null as one value): the row count
    of the silver table."""
    return raw_keys(raw).agg(F.coalesce(_distinct_with_null("event_id"), F.lit(0)).cast(T.LongType()).alias("row_count"))


def silver_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each deduplicated silver event table."""
    return _union(
        [distinct_event_count(raw[k.name]).select(F.lit(k.silver_table).alias("table_name"), "row_count") for k in KINDS]
    )


def layer_row_counts(raw: Mapping[str, DataFrame], daily: DataFrame) -> DataFrame:
    """Nine counts: four raw tables, four silver tables, the daily mart."""
    bronze = labelled_counts({k.raw_table: raw[k.name] for k in KINDS}).select(
        F.lit("bronze").alias("layer"), "table_name", "row_count"
    )
    silver = silver_counts(raw).select(F.lit("silver").alias("layer"), "table_name", "row_count")
    gold = labelled_counts({"daily_revenue": daily}).select(F.lit("gold").alias("layer"), "table_name", "row_count")
    return bronze.unionByName(silver).unionByName(gold)


def dedup_loss_by_day(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and UTC event day: landed rows, distinct events and the
    duplicate rows deduplication removes."""
    parts = []
    for k in KINDS:
        keys = raw_keys(raw[k.name]).withColumn("event_date", F.to_date(ms_to_ntz("event_timestamp")))
        parts.append(
            keys.groupBy("event_date")
            .agg(
                F.count(F.lit(1)).alias("raw_rows"),
                _distinct_with_null("event_id").alias("distinct_events"),
            )
            .select(
                F.lit(k.raw_table).alias("table_name"),
                "event_date",
                F.col("raw_rows").cast(T.LongType()).alias("raw_rows"),
                F.col("distinct_events").cast(T.LongType()).alias("distinct_events"),
                (F.col("raw_rows") - F.col("distinct_events")).cast(T.LongType()).alias("duplicate_rows"),
            )
        )
    return _union(parts)


def revenue_reconciliation(
    purchases: DataFrame, daily: DataFrame, ltv: DataFrame, spending: DataFrame
) -> DataFrame:
    """Total revenue of the purchases table against the three marts,
    which are built through the player x day summary."""

    def total(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias("total_revenue")).select(
            F.lit(name).alias("source"), "total_revenue"
        )

    parts = [
        total(purchases, "usd_price", "silver_gem_purchases"),
        total(daily, "total_revenue", "daily_revenue"),
        total(ltv, "total_revenue", "ltv_by_segment"),
        total(spending, "total_revenue", "spending_distribution"),
    ]
    rows = _union(parts)
    base = F.max(F.when(F.col("source") == "silver_gem_purchases", F.col("total_revenue"))).over(Window.partitionBy())
    return rows.select("source", "total_revenue", (F.col("total_revenue") == base).alias("matches_purchases"))


def approx_daily_active_users(events: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Estimated DAU per UTC day from an HLL sketch of the acting players.

    The sketch is mergeable, so each task sketches its own rows and only
    sketches move; it stays exact while a day has few players. lg_config_k
    14 keeps the relative standard error near 0.8%.
    """
    rows = _union(
        [events[k.name].select("player_id", F.to_date("event_timestamp").alias("activity_date")) for k in KINDS]
    ).filter(F.col("player_id").isNotNull() & F.col("activity_date").isNotNull())
    return rows.groupBy("activity_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).cast(T.DoubleType()).alias("dau_estimate")
    )


# ---------------------------------------------------------------- contract


def _type_ok(kind: str, t: Column) -> Column:
    if kind in ("string", "enum"):
        return t == "STRING"
    if kind in ("int", "long"):
        return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == "float":
        return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "drops":
        return t.startswith("ARRAY")
    raise ValueError(kind)


RANGES = {"previous_level": (1, 14), "new_level": (2, 15)}


def _lacks(name: str):
    """Predicate on a drop element: the key is absent or JSON null."""

    def pred(x: Column) -> Column:
        value = F.try_variant_get(x, f"$.{name}", "variant")
        return value.isNull() | F.is_variant_null(value)

    return pred


def _field_checks(f: Field) -> list[Column]:
    """Rule codes one field can break, from the parsed document `_v` and the
    field's JSON type name `_t_<field>` (VOID for JSON null, null if absent)."""
    v = F.col("_v")
    t = F.col(f"_t_{f.name}")
    present = t.isNotNull() & (t != "VOID")
    type_ok = _type_ok(f.kind, t)
    typed_ok = present & type_ok
    checks = []
    if not f.optional:
        checks.append(F.when(~present, F.lit(f"missing:{f.name}")))
    checks.append(F.when(present & ~type_ok, F.lit(f"type:{f.name}")))
    if f.kind == "enum":
        s = F.try_variant_get(v, f"$.{f.name}", "string")
        checks.append(F.when(typed_ok & ~s.isin(*f.symbols), F.lit(f"domain:{f.name}")))
    if f.name in RANGES:
        lo, hi = RANGES[f.name]
        n = F.try_variant_get(v, f"$.{f.name}", "bigint")  # null beyond 64 bits
        checks.append(F.when(typed_ok & ~F.coalesce(n.between(lo, hi), F.lit(False)), F.lit(f"range:{f.name}")))
    if f.kind == "drops":
        arr = F.try_variant_get(v, f"$.{f.name}", "array<variant>")
        for sub in ("card_id", "card_rarity", "quantity"):
            checks.append(F.when(typed_ok & F.exists(arr, _lacks(sub)), F.lit(f"drop:{sub}")))
        bad_rarity = F.exists(
            arr,
            lambda x: ~F.coalesce(F.try_variant_get(x, "$.card_rarity", "string").isin(*RARITIES), F.lit(True)),
        )
        checks.append(F.when(typed_ok & bad_rarity, F.lit("drop:card_rarity")))
    return checks


def with_violations(df: DataFrame, kind: EventKind, content: str = "record_content") -> DataFrame:
    """Add `violations`: the sorted, distinct codes of the event-contract rules
    the landed document breaks (missing:F, type:F, domain:F, range:F, drop:F).

    The document is parsed once, each field's JSON type is taken once, and
    the rules read those columns; the three steps stay separate projections
    because each intermediate column is used many times.
    """
    parsed = df.withColumn("_v", F.try_parse_json(F.col(content)))
    typed = parsed.withColumns(
        {f"_t_{f.name}": F.schema_of_variant(F.try_variant_get("_v", f"$.{f.name}", "variant")) for f in kind.fields}
    )
    checks = [c for f in kind.fields for c in _field_checks(f)]
    codes = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return typed.withColumn("violations", codes).drop("_v", *[f"_t_{f.name}" for f in kind.fields])


def only_if_any(codes: str) -> Column:
    """Generator keeping a row only when its code list is non-empty.

    A plain filter on the list would be pushed below the projections that
    build it and inline the whole rule expression into the filter; a
    generator is evaluated once, after them.
    """
    return F.explode(F.filter(F.array(F.col(codes)), lambda a: F.size(a) > 0))


def landed_messages(raw: DataFrame, kind: EventKind) -> DataFrame:
    """Landed rows of a raw table keyed by (topic, partition, offset) from
    the metadata, with their content; exact replays are still present."""
    meta = F.from_json("record_metadata", "topic STRING, partition INT, offset BIGINT, CreateTime BIGINT")
    return raw.select(meta.alias("m"), "record_content").select(
        F.col("m.topic").alias("topic"),
        F.col("m.partition").alias("kafka_partition"),
        F.col("m.offset").alias("kafka_offset"),
        "record_content",
    )


def validate_events(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct landed message that breaks the event contract, with the
    rules it breaks.

    The rules run where the rows are read, and only breaking rows go on to
    the shuffle that collapses exact replays, so the shuffle carries keys
    and codes of a few messages rather than every document.
    """
    parts = []
    for k in KINDS:
        broken = with_violations(landed_messages(raw[k.name], k), k).select(
            "topic",
            "kafka_partition",
            "kafka_offset",
            F.get_json_object("record_content", "$.event_id").alias("event_id"),
            only_if_any("violations").alias("violations"),
        )
        parts.append(broken.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    return _union(parts)


STORED_AS = {"long": "bigint", "int": "int", "float": "decimal(12,2)"}
DROP_VALUES = [("card_id", "STRING", "string"), ("card_rarity", "STRING", "string"), ("quantity", "BIGINT", "int")]


def _unfit(name: str, json_type: str, stored: str):
    """Predicate on a drop element: the value has another JSON type or does
    not fit its column."""

    def pred(drop: Column) -> Column:
        right_type = F.schema_of_variant(F.try_variant_get(drop, f"$.{name}", "variant")) == json_type
        return ~(right_type & F.try_variant_get(drop, f"$.{name}", stored).isNotNull())

    return pred


def _unstorable(kind: EventKind) -> Column:
    """Codes for values that break no rule but do not fit the silver columns:
    numbers that are too large, and drops with values of another JSON type."""
    doc = F.try_parse_json("record_content")
    codes = []
    for f in kind.fields:
        if f.kind in STORED_AS:
            value = F.try_variant_get(doc, f"$.{f.name}", "variant")
            fits = F.try_variant_get(doc, f"$.{f.name}", STORED_AS[f.kind]).isNotNull()
            codes.append(F.when(value.isNotNull() & ~F.is_variant_null(value) & ~fits, F.lit(f"range:{f.name}")))
        if f.kind == "drops":
            drops = F.try_variant_get(doc, f"$.{f.name}", "array<variant>")
            for name, json_type, stored in DROP_VALUES:
                codes.append(F.when(F.exists(drops, _unfit(name, json_type, stored)), F.lit(f"drop:{name}")))
    return F.array_sort(F.array_compact(F.array(*codes)))


def winning_copies(raw: DataFrame, kind: EventKind) -> DataFrame:
    """The copy of each event that the silver table keeps, as landed JSON,
    with its violation codes. A copy that breaks no rule but does not fit the
    silver columns has codes too."""
    meta = F.from_json("record_metadata", "CreateTime BIGINT, partition INT, offset BIGINT")
    keyed = raw.select(
        "record_content",
        "record_metadata",
        F.get_json_object("record_content", "$.event_id").alias("event_id"),
        ms_to_ntz(meta.getField("CreateTime")).alias("kafka_ingested_at"),
        meta.getField("partition").alias("kafka_partition"),
        meta.getField("offset").alias("kafka_offset"),
    )
    checked = with_violations(dedup_latest(keyed, "event_id", latest_first()), kind)
    codes = F.when(F.size("violations") == 0, _unstorable(kind)).otherwise(F.col("violations"))
    return checked.withColumn("violations", codes)


def _json_type(value: Column) -> Column:
    """The JSON type of a variant."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
    return F.coalesce(F.create_map(*(F.lit(x) for pair in named.items() for x in pair))[name], F.lit("number"))


def _fields_of(content: Column) -> Column:
    """The distinct (field, json_type) of a JSON object, in order. Keys of the
    objects in cards_received are fields too."""

    def typed(document: Column, prefix: str) -> Column:
        entries = F.map_entries(F.try_variant_get(document, "$", "map<string,variant>"))
        return F.transform(
            F.coalesce(entries, F.array()),
            lambda e: F.struct(F.concat(F.lit(prefix), e.key).alias("field"), _json_type(e.value).alias("json_type")),
        )

    cards = F.coalesce(F.try_variant_get(content, "$.cards_received", "array<variant>"), F.array())
    in_cards = F.flatten(F.transform(cards, lambda card: typed(card, "cards_received[].")))
    return F.array_sort(F.array_distinct(F.concat(typed(content, ""), in_cards)))


def raw_field_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table, client version, field and JSON type: the messages that carry
    the field in this type, their share of the version's messages in percent
    (2 places), and the range of their record times.

    Replays of a message count once. Content that is no JSON object, or that names
    a key twice, is left out. Each message is reduced to the list of its fields
    before it is shuffled. Few different lists exist, and only these are taken
    apart.
    """

    def messages(table: str, rows: DataFrame) -> DataFrame:
        log = F.from_json("record_metadata", "topic STRING, partition INT, offset BIGINT, CreateTime BIGINT")
        parsed = rows.select(F.try_parse_json("record_content").alias("v"), log.alias("m"))
        version = F.try_variant_get("v", "$.app_version", "variant")
        return parsed.filter(F.schema_of_variant("v").startswith("OBJECT")).select(
            F.lit(table).alias("table_name"),
            "m.*",
            F.when(_json_type(version) == "string", version.cast("string")).alias("app_version"),
            _fields_of(F.col("v")).alias("fields"),
        )

    landed = reduce(DataFrame.unionByName, (messages(k.raw_table, raw[k.name]) for k in KINDS))
    once = landed.groupBy("table_name", "topic", "partition", "offset").agg(
        *(F.any_value(c).alias(c) for c in ("CreateTime", "app_version", "fields"))
    )
    span = [F.min("CreateTime").alias("first"), F.max("CreateTime").alias("last")]
    shapes = once.groupBy("table_name", "app_version", "fields").agg(F.count("*").alias("n"), *span)
    everything = F.sum("n").over(Window.partitionBy("table_name", "app_version")).alias("total")
    fields = shapes.select("*", everything).select("table_name", "app_version", "n", "first", "last", "total", F.inline("fields"))
    return fields.groupBy("table_name", "app_version", "field", "json_type").agg(
        F.sum("n").alias("messages"),
        round_ratio(F.sum("n") * 100, F.any_value("total"), 2, 5).alias("share_pct"),
        F.timestamp_millis(F.min("first")).alias("first_record_time"),
        F.timestamp_millis(F.max("last")).alias("last_record_time"),
    )
