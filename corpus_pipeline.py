"""From raw documents to training tokens.

Bad documents go, then exact copies and near copies; the rest is mixed from its
sources in the wanted proportions and encoded. Every stage is written before the
next one starts, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm import bpe, exact, mixing, quality, simhash
from threadrank.llm.words import read_table
from threadrank.session import cut


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per text."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions their sources should have, some more than once."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    coded = bpe.encode_documents(docs).withColumn("n_tokens", F.size("token_ids"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumn("lossless", bpe.decode(F.col("token_ids"), spark) == text).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the encoded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
