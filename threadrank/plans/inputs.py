"""Shared inputs of the query functions: cleaned tables and the stored root map.

The root map is the one expensive step most queries share. It is resolved
once per input folder and session, written as a Parquet table under the
checkpoint directory, and read back by every query that needs it, so a run of
many queries resolves roots once. The cache is keyed by the input files' paths,
lengths and modification times, so a changed input is resolved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators.roots import anchor_comments, resolve_roots
from threadrank.operators.threads import thread_elements
from threadrank.session import prepare, release_scratch, scratch_mark, scratch_path
from threadrank.sources.tables import clean_comments, clean_posts, read_table

_root_maps: dict[tuple, str] = {}


def _input_key(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    stamps = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        stamps += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(path)]
    return (id(spark.sparkContext), tuple(stamps))


def posts(spark: SparkSession, data_dir: str, after=None) -> DataFrame:
    """Cleaned post deliveries; with ``after`` (a timestamp column), only later ones.

    The bound is applied before copies are dropped (copies are identical), so
    it reaches the Parquet scan.
    """
    raw = read_table(prepare(spark), data_dir, "posts")
    if after is not None:
        raw = raw.where(F.col("ts") > after)
    return clean_posts(raw)


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_comments(read_table(prepare(spark), data_dir, "comments"))


def anchored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchor_comments(read_table(prepare(spark), data_dir, "posts"), read_table(spark, data_dir, "comments"))


def root_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored root map of ``data_dir``: seq, ts, comment_id, post_id, depth, user_id."""
    prepare(spark)
    key = _input_key(spark, data_dir, ("posts", "comments"))
    path = _root_maps.get(key)
    if path is None:
        mark = scratch_mark()
        found = resolve_roots(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "comments"))
        path = scratch_path(spark, "root_map")
        found.write.mode("errorifexists").parquet(path)
        release_scratch(spark, mark)
        _root_maps[key] = path
    return spark.read.parquet(path)


def forget_root_maps() -> None:
    """Drop the cached root-map locations, so the next query resolves again."""
    _root_maps.clear()


def elements(spark: SparkSession, data_dir: str, after=None) -> DataFrame:
    """Thread elements of ``data_dir``: seq, post_id, ts, is_post, batch_no.

    With ``after`` (a timestamp column), only elements later than it.
    """
    roots = root_map(spark, data_dir)
    if after is not None:
        roots = roots.where(F.col("ts") > after)
    return thread_elements(posts(spark, data_dir, after), roots)
