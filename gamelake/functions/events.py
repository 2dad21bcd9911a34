"""Event contracts: the four event kinds, their fields and enum domains.

Field order is the order of the writer schemas on the message log; the Avro
codec and the typed extraction both follow it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Enum symbols in wire order (Avro encodes the position of the symbol).
PLATFORMS = ["IOS", "ANDROID", "PC"]
PAYMENT_METHODS = ["APPLE_IAP", "GOOGLE_PLAY", "CREDIT_CARD", "PAYPAL"]
RARITIES = ["COMMON", "RARE", "EPIC", "LEGENDARY", "CHAMPION"]
UPGRADE_SOURCES = ["MANUAL", "AUTO_UPGRADE", "MAGIC_ITEM"]
CHEST_TYPES = ["SILVER", "GOLD", "GIANT", "MAGICAL", "LEGENDARY", "MEGA_LIGHTNING", "ROYAL_WILD"]
CHEST_SOURCES = ["BATTLE_REWARD", "SHOP_PURCHASE", "CHALLENGE_REWARD", "PASS_ROYALE", "CLAN_WAR"]
TRADE_TYPES = ["CLAN_TRADE", "GLOBAL_TRADE"]
TRADE_STATUSES = ["POSTED", "COMPLETED", "CANCELLED", "EXPIRED"]

# Spending segments, highest first.
SEGMENTS = ["WHALE", "DOLPHIN", "MINNOW", "FREE_TO_PLAY"]


@dataclass(frozen=True)
class Field:
    """One event field.

    kind is the wire type: string, long, int, float, boolean, enum or drops
    (the array of card drops). optional fields are unions with null.
    """

    name: str
    kind: str
    symbols: tuple[str, ...] = ()
    optional: bool = False


def _enum(name: str, symbols: list[str]) -> Field:
    return Field(name, "enum", tuple(symbols))


HEADER = (
    Field("event_id", "string"),
    Field("event_timestamp", "long"),
    Field("player_id", "string"),
    Field("session_id", "string"),
    _enum("platform", PLATFORMS),
    Field("app_version", "string"),
)

DROP_FIELDS = (Field("card_id", "string"), _enum("card_rarity", RARITIES), Field("quantity", "int"))


@dataclass(frozen=True)
class EventKind:
    """One event kind: its topic, raw and silver table names, payload fields
    and writer schema ids on the message log."""

    name: str
    label: str
    topic: str
    raw_table: str
    silver_table: str
    tag: str
    payload: tuple[Field, ...]
    schema_ids: tuple[int, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return HEADER + self.payload


PURCHASES = EventKind(
    "purchases",
    "Gem purchase",
    "game.events.gem_purchases",
    "raw_gem_purchases",
    "silver_gem_purchases",
    "GEM",
    (
        Field("gem_package_id", "string"),
        Field("gem_amount", "int"),
        Field("usd_price", "float"),
        _enum("payment_method", PAYMENT_METHODS),
        Field("is_first_purchase", "boolean"),
        Field("promotion_id", "string", optional=True),
    ),
    (1, 5),
)

UPGRADES = EventKind(
    "upgrades",
    "Card upgrade",
    "game.events.card_upgrades",
    "raw_card_upgrades",
    "silver_card_upgrades",
    "UPG",
    (
        Field("card_id", "string"),
        _enum("card_rarity", RARITIES),
        Field("previous_level", "int"),
        Field("new_level", "int"),
        Field("gold_cost", "int"),
        Field("cards_consumed", "int"),
        _enum("upgrade_source", UPGRADE_SOURCES),
    ),
    (2,),
)

CHESTS = EventKind(
    "chests",
    "Chest opening",
    "game.events.chest_openings",
    "raw_chest_openings",
    "silver_chest_openings",
    "CHS",
    (
        _enum("chest_type", CHEST_TYPES),
        _enum("chest_source", CHEST_SOURCES),
        Field("cards_received", "drops"),
        Field("gold_received", "int"),
        Field("gems_received", "int"),
        Field("contained_legendary", "boolean"),
        Field("queue_position", "int", optional=True),
    ),
    (3,),
)

TRADES = EventKind(
    "trades",
    "Trade",
    "game.events.player_trades",
    "raw_player_trades",
    "silver_player_trades",
    "TRD",
    (
        Field("trade_id", "string"),
        _enum("trade_type", TRADE_TYPES),
        Field("offered_card_id", "string"),
        _enum("offered_card_rarity", RARITIES),
        Field("offered_card_quantity", "int"),
        Field("requested_card_id", "string"),
        _enum("requested_card_rarity", RARITIES),
        Field("requested_card_quantity", "int"),
        _enum("trade_status", TRADE_STATUSES),
        Field("counterparty_player_id", "string", optional=True),
        Field("trade_token_used", "boolean"),
    ),
    (4,),
)

KINDS = (PURCHASES, UPGRADES, CHESTS, TRADES)
KIND_BY_TOPIC = {k.topic: k for k in KINDS}
KIND_BY_NAME = {k.name: k for k in KINDS}

# Writer schema 5 is the purchase schema of old clients, without promotion_id.
LEGACY_PURCHASE_SCHEMA_ID = 5

# The message key is registry-framed too, under this schema id.
KEY_SCHEMA_ID = 9

DROP_TYPE = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("card_rarity", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
DROPS_TYPE = T.ArrayType(DROP_TYPE)


def writer_fields(kind: EventKind, schema_id: int) -> tuple[Field, ...]:
    """Fields of a writer schema, in wire order."""
    if kind is PURCHASES and schema_id == LEGACY_PURCHASE_SCHEMA_ID:
        return tuple(f for f in kind.fields if f.name != "promotion_id")
    return kind.fields


# Text and prices are read as variants, which keep their JSON type: read as
# strings or decimals, a number would pass for text and text for a number.
JSON_TYPES = {
    "string": "variant",
    "enum": "variant",
    "long": "bigint",
    "int": "int",
    "float": "variant",
    "boolean": "boolean",
    "drops": "array<struct<card_id: variant, card_rarity: variant, quantity: int>>",
}


def content_schema(kind: EventKind) -> str:
    """Schema in which the record_content document of a raw table is read."""
    return ", ".join(f"`{f.name}` {JSON_TYPES[f.kind]}" for f in kind.fields)


METADATA_SCHEMA = T.StructType(
    [
        T.StructField("CreateTime", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
    ]
)
