"""Session settings and shared storage locations.

Every job runs with the session time zone set to UTC, because event times are
UTC instants and day arithmetic must not shift with the machine's zone.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that must
leave a table behind write it under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage. Only a
local session without that setting gets a fresh temporary directory.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up on first use.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local
    session without one gets a new temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running "
                "iterative threadrank jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="threadrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint directory for one written table."""
    return f"{checkpoint_root(spark)}/threadrank/{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame, name: str = "step") -> DataFrame:
    """Materialise ``df`` as a Parquet table under the checkpoint directory.

    Returns a DataFrame reading that table, so later steps start from stored
    data instead of re-running (and re-planning) the whole lineage. Writing
    once is cheaper than ``checkpoint()``, which computes an unpersisted plan
    twice, and the stored table survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    _made().append(path)
    return df.sparkSession.read.parquet(path)


def cut_split(df: DataFrame, flag: str, name: str = "step") -> tuple[DataFrame | None, DataFrame | None]:
    """Materialise ``df`` split by the boolean column ``flag``.

    Returns the rows where ``flag`` is true and where it is false (without the
    column), or None for a side with no rows. The table is written once,
    partitioned by ``flag``, so whether a side is empty is known from the
    folders written, without another Spark job.
    """
    sides = cut_grid(df, flag, None, name)
    return sides[(True, None)], sides[(False, None)]


def cut_grid(
    df: DataFrame, flag: str, second: str | None, name: str = "step"
) -> dict[tuple[bool, bool | None], DataFrame | None]:
    """Like :func:`cut_split`, split by one or two boolean columns.

    Returns a DataFrame (or None when empty) per combination of values.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    cols = [flag] if second is None else [flag, second]
    df.write.mode("errorifexists").partitionBy(*cols).parquet(path)
    _made().append(path)
    out: dict[tuple[bool, bool | None], DataFrame | None] = {}
    for a in (True, False):
        for b in (None,) if second is None else (True, False):
            side = f"{path}/{flag}={str(a).lower()}"
            if b is not None:
                side += f"/{second}={str(b).lower()}"
            out[(a, b)] = spark.read.parquet(side) if _exists(spark, side) else None
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


class _Scratch(threading.local):
    """Intermediate tables cut by the current thread, so that concurrent jobs
    in one process never release each other's tables."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_scratch = _Scratch()


def _made() -> list[str]:
    return _scratch.paths


def scratch_mark() -> int:
    """A marker for :func:`release_scratch`: the number of tables cut so far."""
    return len(_made())


def release_scratch(spark: SparkSession, since: int, until: int | None = None) -> None:
    """Delete the intermediate tables this process cut after marker ``since``, and before ``until`` if it is given.

    Only call this once nothing still reads them (after the result that used
    them has been written).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    made = _made()
    gone = made[since:until]
    del made[since:until]
    for path in gone:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(conf).delete(jpath, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back.

    The path must not exist yet: a job never replaces data it did not make.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
