"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes of
its word shingles, so texts that differ little differ in few bits. Documents are
linked when their fingerprints differ in at most ``max_bits`` bits.

Links are found in an embedding: the fingerprint is cut into 32 segments of two
bits and each segment mapped to its number of set bits. The Manhattan distance
of two such vectors never exceeds the number of differing bits, so linked
fingerprints differ on at most ``max_bits`` axes. The axes are dealt into blocks,
and one grid is laid for every choice of blocks that can be left out: linked
fingerprints share a cell in at least one grid. Within a cell, pairs are checked
by their exact bit distance.

A cell with very many fingerprints is not compared pair by pair: its members go
to finer grids, which leave out fewer axes, and at last to grids on single bits,
whose cells hold at most ``2 ** max_bits`` fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm.words import read_table, small_batches, whole_text
from threadrank.operators.components import connected_components
from threadrank.session import cut, cut_split

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CHUNK = 1 << 16
CROWDED = 1_000
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; zero where there are no words."""
    found = (text or b"").lower().split()  # on bytes: lower-cases A to Z, splits at ASCII white space
    if not found:
        return 0
    size = min(shingle_words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-1]))[: len(found) - size + 1]
    ends = ends[size - 1 :] - 1
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column, a long; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return of(text)


def _counts(fp: Column) -> Column:
    """The embedding: 32 two-bit numbers, the set bits of each segment."""
    above = F.shiftrightunsigned(fp, 1)
    both = F.shiftleft(fp.bitwiseAND(above).bitwiseAND(F.lit(LOW_BITS)), 1)
    return both.bitwiseOR(fp.bitwiseXOR(above).bitwiseAND(F.lit(LOW_BITS)))


def _masks(blocks: int, left_out: int) -> list[int]:
    """Signed 64-bit masks that blank every choice of ``left_out`` of the ``blocks``.

    Up to 32 blocks hold whole segments, nearly equally many; 64 are single bits.
    """
    edges = [2 * (32 * i // blocks) if blocks <= 32 else i for i in range(blocks + 1)]
    block = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    full = (1 << 64) - 1
    masks = [full & ~sum(chosen) for chosen in combinations(block, left_out)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _joined_in_cell(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` in one cell: fewer than it has members."""
    root = np.arange(len(members))
    links = []
    for i in range(len(members) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(members[i + 1 :] ^ members[i]) <= max_bits)
        for j in near[root[near] != root[i]]:
            if root[j] != root[i]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def _cell_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            cells = batch.column(0)
            values, offsets = cells.values.to_numpy(zero_copy_only=False), cells.offsets.to_numpy()
            for s, e in zip(offsets[:-1], offsets[1:], strict=True):
                members = np.sort(values[s:e])
                for i, j in _joined_in_cell(members.view(np.uint64), max_bits):
                    src.append(members[i])
                    dst.append(members[j])
            yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Two fingerprints within ``max_bits`` are joined by a link or a chain of links.
    """
    found, left, spark = [], prints, prints.sparkSession
    grids = [(_counts(F.col("fp")), min(32, 2 * max_bits)), (_counts(F.col("fp")), min(32, 8 * max_bits)), (F.col("fp"), 64)]
    for axes, blocks in grids:
        masks = F.lit(_masks(blocks, max_bits))
        cells = left.withColumn("axes", axes).select("fp", "axes", F.posexplode(masks).alias("grid", "mask")).select(
            "fp", "grid", F.col("axes").bitwiseAND(F.col("mask")).alias("cell")
        )
        sizes = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
        full = F.col("n") > (crowded if blocks < 64 else 2**max_bits)
        more, few = cut_split(cells.join(sizes, ["grid", "cell"]).select("fp", "grid", "cell", full.alias("full")), "full", "grid")
        if few is not None:
            lists = few.groupBy("grid", "cell").agg(F.collect_list("fp").alias("fps")).select("fps")
            found.append(lists.mapInArrow(_cell_links(max_bits), "src long, dst long"))
        if more is None:
            break
        left = more.select("fp").distinct()
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "src long, dst long")


def _first_reached(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``fp, first``: for every fingerprint, the least ``first`` among all rows that its links reach."""
    prints = cut(marked.groupBy("fp").agg(F.min(first).alias("own")), "distinct-fingerprints")
    joined = connected_components(fingerprint_links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = joined.join(prints, "fp")
    least = linked.groupBy("component").agg(F.min("own").alias("least"))
    reached = linked.join(least, "component").select("fp", "least")
    return prints.join(reached, "fp", "left").select("fp", F.coalesce("least", "own").alias("first"))


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col, fp, component_id`` for every row: the smallest id that its links reach.

    Texts without words have fingerprint zero and are linked like any other.
    Rows with a null id take part; a group without any id has a null component.
    """
    small_batches(docs.sparkSession)
    marked = cut(docs.select(F.col(id_col).alias("_id"), fingerprints(F.col(text), shingle_words).alias("fp")), "fingerprints")
    named = _first_reached(marked, F.col("_id"), max_bits)
    return marked.join(named, "fp").select(F.col("_id").alias(id_col), "fp", F.col("first").alias("component_id"))


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of every group, the one with the smallest id, with the columns of ``docs``.

    A row without an id stays only where no row of its group has one. Different
    texts may share an id: a document is known by its id and text together, so
    only rows that repeat both stay together.
    """
    small_batches(docs.sparkSession)
    key, content = F.col(id_col), F.xxhash64(whole_text(F.col(text)))
    marked = cut(
        docs.select(F.struct(key.isNull().alias("no_id"), key.alias("id"), content.alias("content")).alias("row"), fingerprints(F.col(text), shingle_words).alias("fp")),
        "fingerprints",
    )
    kept = _first_reached(marked, F.col("row"), max_bits).select(F.col("first.id").alias("_kept"), F.col("first.content").alias("_content")).distinct()
    same = docs[id_col].eqNullSafe(kept["_kept"]) & (F.xxhash64(whole_text(docs[text])) == kept["_content"])
    return docs.join(kept, same, "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = near_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
