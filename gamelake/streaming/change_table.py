"""Tables that are kept as one full version and the changes since."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.sources.tables import completed, mark_complete
from gamelake.streaming.silver_log import new_folder

#: Changes after which the next one is written as a full version.
MERGE_AFTER = 10


class ChangeTable:
    """A table in which all rows of a key are replaced together.

    A change stores the keys it touches and the rows that these have now, which
    may be none. A row counts if no later change touches its key. Each version
    lies in a folder of its own and counts once it is marked complete, together
    with a note on the input it covers, so a refresh that dies changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys
        marks = completed(spark, f"{path}/marks")
        self.versions = {n: (m.folder, json.loads(m.source)) for n, m in marks.items()}

    @property
    def covers(self) -> dict | None:
        """The note of the newest version; None before the first one."""
        return self.versions[max(self.versions)][1]["covers"] if self.versions else None

    def read(self) -> DataFrame:
        """The current rows."""
        base = max(n for n, (_, note) in self.versions.items() if note["full"])
        changes = [n for n in sorted(self.versions) if n > base]
        part = lambda n, name: self.spark.read.parquet(f"{self.versions[n][0]}/{name}").withColumn("_version", F.lit(n))
        if not changes:
            return part(base, "rows").drop("_version")
        rows = reduce(DataFrame.unionByName, [part(n, "rows") for n in [base, *changes]])
        touched = reduce(DataFrame.unionByName, [part(n, "keys") for n in changes])
        last = touched.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(F.max("_version").alias("_last"))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        return rows.join(last, same & (F.col("_version") < F.col("_last")), "left_anti").drop("_version")

    def _write(self, covers: dict, full: bool, **parts: DataFrame) -> None:
        folder = new_folder(self.path)
        for name, df in parts.items():
            df.write.parquet(f"{folder}/{name}")
        note = {"full": full, "covers": covers}
        number = max(self.versions, default=0) + 1
        mark_complete(self.spark, f"{self.path}/marks", number, folder, json.dumps(note))
        self.versions[number] = (folder, note)

    def replace(self, rows: DataFrame, covers: dict) -> None:
        """Store a whole new version."""
        self._write(covers, True, rows=rows)

    def change(self, touched: DataFrame, rows: DataFrame, covers: dict) -> None:
        """Replace the rows of the keys in `touched` by `rows`."""
        self._write(covers, False, rows=rows, keys=touched.select(*self.keys).distinct())
        if sum(not note["full"] for _, note in self.versions.values()) % MERGE_AFTER == 0:
            self.replace(self.read(), covers)
