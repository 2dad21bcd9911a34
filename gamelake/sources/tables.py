"""Readers for the landed tables, the message log and the economy lookups.

Every table is one Parquet dataset under a root folder, named after the
table. Readers return lazy DataFrames; column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.events import EventKind

RAW_SCHEMA = T.StructType(
    [T.StructField("record_content", T.StringType()), T.StructField("record_metadata", T.StringType())]
)

LANDING_PARTITION = "target_table"
LANDED_RAW_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField(LANDING_PARTITION, T.StringType())])

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LOOKUPS = ("card_catalog", "upgrade_costs", "chest_types", "gem_packs")


def landing_sink(root: str) -> str:
    """The dataset that the landing stream writes under its folder."""
    return f"{root.rstrip('/')}/tables"


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder: a folder named after the
    table, or a `<name>.parquet` file or folder when only that exists. On a
    remote file system the plain name is taken; readers fall back to the
    other form."""
    plain = f"{root.rstrip('/')}/{name}"
    with_ext = plain + ".parquet"
    if "://" not in root and not os.path.exists(plain) and os.path.exists(with_ext):
        return with_ext
    return plain


def _read_parquet(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    path = table_path(root, name)
    try:
        return reader.parquet(path)
    except AnalysisException:
        if path.endswith(".parquet"):
            raise
        return reader.parquet(path + ".parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lookup or other table under the root folder."""
    return _read_parquet(spark, root, name)


def raw_source(spark: SparkSession, root: str, kind: EventKind) -> tuple[str, DataFrame]:
    """Where a raw landing table lies under the root folder, and its rows.

    The folder may hold the table itself, or the log as the landing stream
    wrote it: one dataset in which each raw table is a partition.
    """
    plain = table_path(root, kind.raw_table)
    for path in dict.fromkeys([plain, f"{plain.removesuffix('.parquet')}.parquet"]):
        try:
            return path, spark.read.schema(RAW_SCHEMA).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    sink = landing_sink(root)
    landed = spark.read.schema(LANDED_RAW_SCHEMA).parquet(sink).filter(F.col(LANDING_PARTITION) == kind.raw_table)
    return f"{sink}/{LANDING_PARTITION}={kind.raw_table}", landed.select(*RAW_SCHEMA.names)


def read_raw(spark: SparkSession, root: str, kind: EventKind) -> DataFrame:
    """One raw landing table: record_content and record_metadata as JSON text."""
    return raw_source(spark, root, kind)[1]


def read_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The message log in Spark's Kafka source layout."""
    return _read_parquet(spark, root, "topic_records", TOPIC_RECORD_SCHEMA)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: spark.checkpoint.dir or setCheckpointDir.

    On a local master with neither set, a folder of its own under the local
    temporary directory is created and set as the checkpoint folder; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gamelake-"))
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession, name: str = "tables") -> str:
    """A fresh folder for the tables one job writes, under the shared folder.
    Each job run writes its own folder, so no run overwrites another."""
    return f"{shared_dir(spark)}/gamelake/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a table as Parquet and return it read back by path.

    A partitioned write is rebalanced on the partition column first: adaptive
    execution splits a hot partition value over several tasks and merges
    small ones, so no task writes a whole day and no day is split into one
    file per input task.
    """
    spark = df.sparkSession
    # Read with the schema that was written: a table without rows has no files
    # when it is partitioned.
    schema = T.StructType(sorted(df.schema.fields, key=lambda f: f.name == partition_by))
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


MARK_SCHEMA = "number BIGINT, folder STRING, source STRING"


def mark_complete(spark: SparkSession, marks: str, number: int, folder: str, source: str | None = None) -> None:
    """Note under `marks` that version `number` lies complete in `folder`.
    A version counts only from here on, so a job that dies while it writes
    leaves the version before it in place."""
    spark.createDataFrame([(number, folder, source)], MARK_SCHEMA).coalesce(1).write.mode("append").json(marks)


def completed(spark: SparkSession, marks: str) -> dict[int, Row]:
    """The complete versions noted under `marks`, by ascending number."""
    try:
        rows = spark.read.schema(MARK_SCHEMA).json(marks).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.number: r for r in sorted(rows, key=lambda r: (r.number, r.folder))}
