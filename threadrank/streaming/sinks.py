"""Idempotent, append-only table sinks for micro-batch jobs.

Stored tables are Parquet, partitioned by ``part``, a range of arrival
batches (``batch_no // batches_per_part``). A micro-batch only ever appends:
rows whose key is already stored in the partitions it touches are left out,
so a retried micro-batch, or a batch that was landed twice, adds nothing.
The check reads just the key columns of the touched partitions, so stored
data is never rewritten and untouched partitions are never read.

State that is recomputed (a key's latest value) is appended as versions,
keyed by the state key and the micro-batch that computed it; readers take the
newest version per key (:func:`latest_versions`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Arrival batches per stored partition: 21,600 four-second batches, one day.
BATCHES_PER_PART = 21_600


def part_of(batch_no: Column | str = "batch_no", batches_per_part: int = BATCHES_PER_PART) -> Column:
    """The stored partition of a row: its range of arrival batches."""
    col = F.col(batch_no) if isinstance(batch_no, str) else batch_no
    return F.floor(col / F.lit(batches_per_part)).cast("bigint")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds committed data; what a killed first write left does not count."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema``."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows, which Spark recognises as such: it leaves out joins and scans that depend on it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).where(F.lit(False))


def append_new(df: DataFrame, path: str, keys: tuple[str, ...] = ("seq",), part_col: str = "part") -> None:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet."""
    rows = df.dropDuplicates(list(keys))
    if not table_exists(df.sparkSession, path):
        _write(rows, path, part_col)
        return
    rows = rows.persist()
    try:
        _write(_not_stored(rows, path, keys, part_col), path, part_col)
    finally:
        rows.unpersist()


def append_tables(tables: dict[str, DataFrame]) -> None:
    """:func:`append_new` for several tables by path, written at the same time: a small one leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        for written in [pool.submit(append_new, rows, path) for path, rows in tables.items()]:
            written.result()


def _not_stored(new: DataFrame, path: str, keys: tuple[str, ...], part_col: str) -> DataFrame:
    # ``touched`` has at most one row per stored partition (a time range),
    # so it is small whatever the data volume. Keys are compared only
    # within the range of the incoming ones, which Parquet row-group
    # statistics turn into skipped files (arrival numbers grow with time).
    touched = new.select(part_col).distinct()
    bounds = new.agg(*[F.min(k).alias(f"lo_{k}") for k in keys], *[F.max(k).alias(f"hi_{k}") for k in keys]).first()
    stored = new.sparkSession.read.parquet(path)
    for k in keys:
        stored = stored.where(F.col(k).between(bounds[f"lo_{k}"], bounds[f"hi_{k}"]))
    stored_keys = stored.join(F.broadcast(touched), part_col, "left_semi").select(*keys)
    return new.join(stored_keys, list(keys), "left_anti")


def _write(new: DataFrame, path: str, part_col: str) -> None:
    # Without rows no partition is written, so the table then does not exist yet.
    new.repartition(part_col).write.mode("append").partitionBy(part_col).parquet(path)


def append_versions(df: DataFrame, path: str, keys: tuple[str, ...], version: int, part_col: str = "part") -> None:
    """Append recomputed state rows as version ``version`` (normally the micro-batch id)."""
    append_new(df.withColumn("version", F.lit(version).cast("bigint")), path, keys + ("version",), part_col)


def latest_versions(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The newest version of each key (rows of one version and key are equal)."""
    newest = df.groupBy(*keys).agg(F.max("version").alias("version"))
    return df.join(newest, list(keys) + ["version"], "left_semi").dropDuplicates(list(keys))
