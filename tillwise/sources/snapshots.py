"""Versioned, headed-CSV snapshots with a commit log.

A snapshot folder holds immutable data versions and a commit log:

    folder/data/version=<id>/part-*.csv   one complete write per version
    folder/_commits/<id>/part-*.json      written only after its version succeeded

Writing a new version and then its commit record replaces the snapshot as a whole
for every reader, without deleting or overwriting anything: readers take the
latest committed version and check its row count against the commit, so a missing
or partly written snapshot fails instead of returning fewer rows. The CSV dialect
keeps text byte for byte: quotes are doubled, fields are quoted when needed,
leading and trailing spaces survive, and embedded newlines are read back.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# Reading: an unquoted empty field is null; a quoted empty field ("") first reads as
# a control-character marker, which no stored text contains, and becomes "" again.
EMPTY_MARKER = "\u0001empty\u0001"
READ_OPTIONS = {
    **CSV_OPTIONS, "emptyValue": EMPTY_MARKER, "multiLine": "true", "mode": "FAILFAST", "inferSchema": "false",
}
COMMIT_SCHEMA = "version string, rows bigint, committed_at_ms bigint"


class SnapshotError(RuntimeError):
    """A snapshot is missing, uncommitted or incomplete."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _encode(df: DataFrame) -> DataFrame:
    """Arrays become JSON text, so a list of items is one field and reads back exactly."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_snapshot(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new committed version of the snapshot at ``folder``; returns its id."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    stats = Observation(f"snapshot_{uuid.uuid4().hex[:8]}")
    observed = _encode(df).observe(stats, F.count(F.lit(1)).alias("rows"))
    observed.write.options(**CSV_OPTIONS).csv(f"{folder}/data/version={version}")
    rows = stats.get["rows"]
    spark = df.sparkSession
    commit = spark.createDataFrame([(version, rows, int(time.time() * 1000))], COMMIT_SCHEMA)
    commit.coalesce(1).write.json(f"{folder}/_commits/{version}")
    return version


def latest_version(spark: SparkSession, folder: str) -> tuple[str, int]:
    if not path_exists(spark, f"{folder}/_commits"):
        raise SnapshotError(f"no snapshot at {folder}")
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{folder}/_commits/*")
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    except AnalysisException as exc:
        raise SnapshotError(f"no snapshot at {folder}") from exc
    if not row:
        raise SnapshotError(f"no committed snapshot at {folder}")
    return row[0]["version"], row[0]["rows"]


def read_snapshot(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The latest committed version, read by column name and cast to ``schema``.

    Fails with :class:`SnapshotError` when the folder has no committed version, a
    declared column is absent, or the version holds fewer or more rows than committed.
    """
    version, rows = latest_version(spark, folder)
    path = f"{folder}/data/version={version}"
    try:
        raw = spark.read.options(**READ_OPTIONS).csv(path)
    except AnalysisException as exc:
        raise SnapshotError(f"snapshot data missing at {path}") from exc
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise SnapshotError(f"snapshot at {folder} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    df = raw.select(*cols)
    found = df.count()
    if found != rows:
        raise SnapshotError(f"snapshot at {folder} holds {found} rows, {rows} committed")
    return df


PARTS_COMMIT_SCHEMA = "version string, part string, rows bigint, committed_at_ms bigint"


def write_parquet_version(parts: dict[str, DataFrame], folder: str) -> str:
    """Write several DataFrames as one new committed version of typed Parquet state."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    counts = []
    for name, df in parts.items():
        stats = Observation(f"state_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(stats, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/data/version={version}/{name}")
        counts.append((version, name, stats.get["rows"], int(time.time() * 1000)))
    spark = next(iter(parts.values())).sparkSession
    spark.createDataFrame(counts, PARTS_COMMIT_SCHEMA).coalesce(1).write.json(f"{folder}/_commits/{version}")
    return version


def latest_parquet_version(spark: SparkSession, folder: str) -> tuple[str, dict[str, int]] | None:
    """The latest committed version and its row counts per part, or None if there is none."""
    if not path_exists(spark, f"{folder}/_commits"):
        return None
    try:
        commits = spark.read.schema(PARTS_COMMIT_SCHEMA).json(f"{folder}/_commits/*")
        latest = commits.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None
    if latest is None:
        return None
    rows = commits.where(F.col("version") == F.lit(latest)).collect()
    return latest, {r["part"]: r["rows"] for r in rows}


def read_parquet_part(spark: SparkSession, folder: str, version: str, part: str, expected_rows: int) -> DataFrame:
    df = spark.read.parquet(f"{folder}/data/version={version}/{part}")
    found = df.count()
    if found != expected_rows:
        raise SnapshotError(f"state part {part} of {folder} holds {found} rows, {expected_rows} committed")
    return df


def committed_part(spark: SparkSession, folder: str, part: str, schema: T.StructType | str) -> DataFrame:
    """The rows of one part in all committed versions together."""
    if not path_exists(spark, f"{folder}/_commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.schema(PARTS_COMMIT_SCHEMA).json(f"{folder}/_commits/*").where(F.col("part") == part)
    stored = spark.read.schema(schema).parquet(f"{folder}/data/*/{part}")
    version = F.regexp_extract(F.col("_metadata.file_path"), "/version=([^/]+)/", 1)
    return stored.withColumn("version", version).join(commits.select("version").distinct(), "version", "left_semi").drop("version")
