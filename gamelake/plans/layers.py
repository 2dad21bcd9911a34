"""The derived layers over one set of raw tables, built lazily.

`Layers` composes the operators into the silver and gold tables of one raw
root. Each attribute is a lazy DataFrame built on first use, so a job pulls
in only the part of the graph it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gamelake.functions.events import KINDS
from gamelake.operators import gold, silver
from gamelake.sources.tables import RAW_SCHEMA, completed, read_raw, read_table, read_topic_records, shared_dir


class _LazyTables(Mapping):
    """A mapping whose values are built on first access and then kept."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, key: str) -> DataFrame:
        if key not in self._built:
            self._built[key] = self._builders[key]()
        return self._built[key]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class Layers:
    """Raw, silver and gold frames of the tables under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: dict[str, DataFrame] | None = None,
        events: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._raw = raw
        self._events = events

    @cached_property
    def raw(self) -> Mapping[str, DataFrame]:
        if self._raw is not None:
            return self._raw
        return _LazyTables({k.name: (lambda k=k: read_raw(self.spark, self.root, k)) for k in KINDS})

    @cached_property
    def events(self) -> Mapping[str, DataFrame]:
        """Silver tables by event kind name, each built on first use."""
        if self._events is not None:
            return self._events
        return _LazyTables({k.name: (lambda k=k: silver.silver_events(self.raw[k.name], k)) for k in KINDS})

    @property
    def purchases(self) -> DataFrame:
        return self.events["purchases"]

    @property
    def upgrades(self) -> DataFrame:
        return self.events["upgrades"]

    @property
    def chests(self) -> DataFrame:
        return self.events["chests"]

    @property
    def trades(self) -> DataFrame:
        return self.events["trades"]

    @cached_property
    def chest_cards(self) -> DataFrame:
        return silver.chest_cards(self.chests)

    @cached_property
    def days(self) -> DataFrame:
        return silver.player_days(self.events)

    @cached_property
    def profiles(self) -> DataFrame:
        return silver.player_profiles_from_days(self.days)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return gold.daily_revenue(self.days)

    @cached_property
    def retention_cohorts(self) -> DataFrame:
        return gold.retention_cohorts(self.days)

    @cached_property
    def ltv_by_segment(self) -> DataFrame:
        return gold.ltv_by_segment(self.profiles)

    @cached_property
    def card_economy(self) -> DataFrame:
        return gold.card_economy(self.upgrades, self.trades, self.chest_cards)

    @cached_property
    def spending_distribution(self) -> DataFrame:
        return gold.spending_distribution(self.days)

    def using(self, **tables: DataFrame) -> Layers:
        """Use the given frames (for example tables already written) in place
        of the ones this object would build: days, chest_cards, profiles or
        any mart name. Later frames are built on top of them."""
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(name)
            self.__dict__[name] = df
        return self

    def save_days(self) -> Layers:
        """Compute the player x day summary once and keep it in the shared
        checkpoint folder, for jobs that read it several times. The summary
        is at most players x days rows, far smaller than the events."""
        shared_dir(self.spark)
        return self.using(days=self.days.checkpoint(eager=True))

    def table(self, name: str) -> DataFrame:
        """A lookup or log table under the same root."""
        if name == "topic_records":
            return read_topic_records(self.spark, self.root)
        return read_table(self.spark, self.root, name)

    def views(self) -> dict[str, DataFrame]:
        """Every raw, silver and gold table of this root by its table name."""
        out = {k.raw_table: self.raw[k.name] for k in KINDS}
        out.update({k.silver_table: self.events[k.name] for k in KINDS})
        out.update(
            {
                "silver_chest_cards": self.chest_cards,
                "player_profiles": self.profiles,
                "daily_revenue": self.daily_revenue,
                "retention_cohorts": self.retention_cohorts,
                "ltv_by_segment": self.ltv_by_segment,
                "card_economy": self.card_economy,
                "spending_distribution": self.spending_distribution,
            }
        )
        return out

    def silver_table(self, name: str) -> DataFrame:
        """A silver event table by its table name."""
        for k in KINDS:
            if k.silver_table == name:
                return self.events[k.name]
        raise KeyError(name)


SILVER_TABLES = [k.silver_table for k in KINDS] + ["silver_chest_cards", "player_profiles"]
GOLD_TABLES = ["daily_revenue", "retention_cohorts", "ltv_by_segment", "card_economy", "spending_distribution"]


def layer_versions(folder: str) -> str:
    """Where the complete versions of the layers stored in a folder are noted."""
    return f"{folder.rstrip('/')}/layer_versions"


def open_layers(spark: SparkSession, root: str) -> Layers:
    """The layers of a folder.

    In a folder that stored layers were written to, the silver and gold tables
    are those of its newest complete version, and raw and lookup tables those
    they were built from. In any other folder they are built from its raw
    tables.
    """
    versions = completed(spark, layer_versions(root))
    if not versions:
        return Layers(spark, root)
    newest = versions[max(versions)]
    no_rows = {k.name: spark.createDataFrame([], RAW_SCHEMA) for k in KINDS}
    empty = Layers(spark, newest.source, raw=no_rows)

    def by_day(name: str, like: DataFrame) -> DataFrame:
        # Partitioned tables without rows have no file to take a schema from.
        return spark.read.schema(like.schema).parquet(f"{newest.folder}/{name}").select(*like.columns)

    events = _LazyTables({k.name: (lambda k=k: by_day(k.silver_table, empty.events[k.name])) for k in KINDS})
    stored = Layers(spark, newest.source, events=events)
    marts = {name: spark.read.parquet(f"{newest.folder}/{name}") for name in GOLD_TABLES}
    return stored.using(
        chest_cards=by_day("silver_chest_cards", empty.chest_cards),
        profiles=spark.read.parquet(f"{newest.folder}/player_profiles"),
        **marts,
    )
