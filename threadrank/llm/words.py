"""Column expressions on words that several corpus operators share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAPS = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, safe from columns that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def small_batches(spark: SparkSession) -> SparkSession:
    """Let Spark hand texts to Python in batches of a few megabytes, and return the session.

    Batches of 10,000 rows, the default, take hundreds of megabytes in every
    Python worker once their texts are unpacked.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return spark


def whole_text(text: Column) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    return F.translate(whole_text(text), UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order; an empty array where there are none."""
    inner = F.btrim(whole_text(text), F.lit(GAP_CHARACTERS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAPS))


def count_words(text: Column) -> Column:
    """The number of words of a text, a long."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Lambdas evaluate the columns they capture for every element; a value bound
    by a lambda of its own is computed before the elements are visited.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs_of_words(items: Column, length: int) -> Column:
    """A 64-bit key for every run of ``length`` consecutive items, in order.

    Runs are built by doubling: keys of two items, of four, and so on, so each
    run costs a few hashes of fixed size whatever its length. Equal runs have
    equal keys.
    """

    def widened(keys: Column, have: int, add: int) -> Column:
        return let(keys, lambda a: F.transform(a, lambda x, i: F.xxhash64(x, F.get(a, i + F.lit(add)))))

    keys, have = F.transform(items, lambda w: F.xxhash64(w)), 1
    while have < length:
        add = min(have, length - have)
        keys, have = widened(keys, have, add), have + add
    return let(keys, lambda k: F.slice(k, F.lit(1), F.greatest(F.size(k) - F.lit(length - 1), F.lit(0))))
