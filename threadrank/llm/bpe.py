"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until the parts are small, the parts are encoded, and
neighbours are joined on the way up. What lies next to a cut may have been
encoded wrongly, so a join re-encodes a window around it. The window grows on
both sides until it ends at places where the tokens split whatever surrounds
them: between a character that is not white space and white space after it, no
match of the split pattern can reach across, so tokens outside the window cannot
change. Joining is associative and encoding any division of a text gives the
tokens of the whole. Decoding concatenates the bytes of all tokens.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm.words import GAP_CHARACTERS, read_table, small_batches, whole_text

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 14


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


class Codec:
    """Encodes texts to token ids and back by the merge ranks of one vocabulary."""

    def __init__(self, ranks_file: bytes):
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def leaf(self, text: str) -> np.ndarray:
        """Token ids of a short text."""
        return self.ranks.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if len(text) <= LEAF:
            return self.leaf(text)
        middle = len(text) // 2
        return self.join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Token ids of ``left + right`` from those of both parts."""
        start, end = settled_before(left), settled_after(right)
        head = left_ids[: len(left_ids) - self.spanned(left_ids[::-1], left[start:])]
        tail = right_ids[self.spanned(right_ids, right[:end]) :]
        return np.concatenate([head, self.leaf(left[start:] + right[:end]), tail])

    def spanned(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up ``text``."""
        size, count = len(text.encode()), 0
        while size > 0:
            size -= self.lengths[ids[count]]
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _splits(text: str, i: int) -> bool:
    """Whether tokens split before character ``i`` whatever surrounds it."""
    return text[i] in GAP_CHARACTERS and not text[i - 1].isspace()


def settled_before(text: str) -> int:
    """The last place where tokens surely split, or the start of the text."""
    return next((i for i in range(len(text) - 1, 0, -1) if _splits(text, i)), 0)


def settled_after(text: str) -> int:
    """The first place where tokens surely split, or the end of the text."""
    return next((i for i in range(1, len(text)) if _splits(text, i)), len(text))


@cache
def _codec(ranks_file: bytes) -> Codec:
    return Codec(ranks_file)


def _load(spark: SparkSession, ranks_path: str | None):
    """The rank file, sent once to every executor."""
    with open(ranks_path or default_ranks(), "rb") as f:
        return small_batches(spark).sparkContext.broadcast(f.read())


def encode(text: Column, spark: SparkSession, ranks_path: str | None = None) -> Column:
    """Token ids of a text column, an array of ints; a null text counts as empty."""
    ranks = _load(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        coded = [codec.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *coded]))

    return ids(text)


def decode(ids: Column, spark: SparkSession, ranks_path: str | None = None) -> Column:
    """The bytes of a token id column, binary; UTF-8 where the ids come from a text."""
    ranks = _load(spark, ranks_path)

    @F.arrow_udf("binary")
    def texts(rows: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        flat, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        return pa.array([codec.decode(flat[s:e]) for s, e in zip(ends[:-1], ends[1:], strict=True)], pa.binary())

    return texts(ids)


def encode_documents(docs: DataFrame, text: str = "text", ids: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in the column ``ids``."""
    return docs.withColumn(ids, encode(F.col(text), docs.sparkSession, ranks_path))


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", whole_text(F.col("text")).alias("text"))
    coded = encode_documents(docs, ranks_path=ranks_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), spark, ranks_path), 256).alias("decoded_sha256"),
    )
