"""Token ids of a corpus in compact binary files that give out single documents.

Documents are encoded and put in the order of their ids. Each one's ids are
compressed on their own, with a Zstandard dictionary trained on the ids of sampled
documents, so that short documents stay small and any one can be read without the
others. A bundle file holds, in this order:

* the number of token ids before the bundle, 8 bytes, big-endian
* one Zstandard frame per document: its ids, little-endian, of 2 or 4 bytes
* an index, an Arrow stream of ``id, offset, length, n_tokens`` per document; its
  metadata name the type of the ids and the SHA-256 of the dictionary
* the length of the index, 4 bytes, little-endian
* the four characters ``TOKS``

Beside the folder of bundles lie two small tables: the dictionary, and for every
bundle the range of its document ids. Spark writes and reads all of them, so they
may lie on any storage that it knows, and what a lost task left does not count.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadrank.llm.words import GAP_CHARACTERS, read_table, whole_text
from threadrank.session import cut, release_scratch, scratch_mark, scratch_path

TOKENIZER = "byte_bpe_50k.json"
MAGIC = "TOKS"
BUNDLE_BYTES = 8 << 20
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 500, 2_048, 32_768
CACHED_WORDS = 500_000
PACKED = "part int, at int, first {0}, last {0}, documents long, start long, tokens long, bundle binary"

RARE_GAPS = "\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
GAPS = GAP_CHARACTERS + RARE_GAPS
# A word that ends before an ASCII character that is no letter, or all up to the next white space.
PIECE = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ -@\[-`{{-~])|[{GAPS}]*[^{GAPS}]+(?:[{RARE_GAPS}][{GAPS}]*[^{GAPS}]*)*|[{GAPS}]+")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class Encoder:
    """Encodes texts with a tokenizer, remembering the ids of words.

    Byte-level tokens never reach across the place where white space follows
    another character, or anything else a letter, so the ids of a text are those of
    its pieces between such places. Other tokenizers are given whole texts. Strings
    of special tokens count as ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        splits = parts.get("pre_tokenizer") or {}
        self.by_piece = parts.get("normalizer") is None and (splits.get("type"), splits.get("add_prefix_space"), splits.get("use_regex")) == ("ByteLevel", False, True)
        self.known: dict[str, bytes] = {}
        # A character of a byte-level token stands for a byte.
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.lengths[number] = len(token)

    def ids(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text."""
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, self.kind).tobytes() for c in coded]

    def ids_of_words(self, words: list[str]) -> Iterator[bytes]:
        """The serialized ids of pieces that start with a space and end with another character.

        Many are encoded as one text, which costs less, and told apart by their bytes.
        """
        for start in range(0, len(words), 200):
            some = words[start : start + 200]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, self.kind)
            ends = np.cumsum([len(w.encode()) for w in some])
            cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
            content, size = ids.tobytes(), self.kind.itemsize
            yield from (content[a * size : b * size] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text, through those of its pieces where that is the same."""
        if not self.by_piece:
            return self.ids(texts)
        pieces = [PIECE.findall(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = {p for of_text in pieces for p in of_text if p not in self.known}
        words = [p for p in new if p[0] == " " and p[-1] not in GAPS]
        self.known.update(zip(words, self.ids_of_words(words), strict=True))
        rest = list(new.difference(words))
        self.known.update(zip(rest, self.ids(rest), strict=True))
        return [b"".join(map(self.known.__getitem__, of_text)) for of_text in pieces]


@cache
def _encoder(definition: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    return Encoder(definition)


def _encode(definition: str, end_id: int | None, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                coded = [ids + end for ids in encoder.encode(part.column("text").to_pylist())]
                sizes = pa.array([len(ids) // encoder.kind.itemsize for ids in coded], pa.int64())
                yield pa.record_batch([part.column("id"), sizes, pa.array(map(pack, coded), pa.binary())], ["id", "n_tokens", "frame"])

    return run


def _train(docs: DataFrame, encoder: Encoder) -> bytes:
    """A dictionary for the ids of ``docs``, trained on a stretch of every sampled text, at a place that its hash sets.

    Where the texts are too few to train on, it holds the samples themselves.
    """
    drawn = docs.select("text", F.xxhash64("id", F.length("text")).alias("_draw"))
    at = F.pmod("_draw", F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    stretches = drawn.select("_draw", F.substring("text", at, F.lit(SAMPLE_CHARACTERS)).alias("text")).orderBy("_draw").limit(SAMPLE_DOCUMENTS)
    samples = encoder.encode([r.text for r in stretches.collect()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _bundle(ids: list, frames: list[bytes], sizes: list[int], id_type: pa.DataType, about: dict[str, str]) -> bytes:
    """A bundle without its first and last field."""
    lengths = np.array([len(f) for f in frames], np.int64)
    columns = [pa.array(ids, id_type), pa.array(np.cumsum(lengths) - lengths + 8), pa.array(lengths), pa.array(sizes, pa.int64())]
    table = pa.record_batch(columns, schema=pa.schema(list(zip(("id", "offset", "length", "n_tokens"), [c.type for c in columns], strict=True)), about))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(table)
    index = sink.getvalue().to_pybytes()
    return b"".join([*frames, index, struct.pack("<I", len(index))])


def _pack(about: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, start, size = TaskContext.get().partitionId(), 0, 0, 0
        ids, frames, sizes = [], [], []

        def finished() -> pa.RecordBatch:
            row = {
                "part": pa.array([part], pa.int32()), "at": pa.array([at], pa.int32()),
                "first": pa.array(ids[:1], kind), "last": pa.array(ids[-1:], kind),
                "documents": [len(ids)], "start": [start], "tokens": [sum(sizes)],
                "bundle": pa.array([_bundle(ids, frames, sizes, kind, about)], pa.binary()),
            }
            return pa.record_batch(row)

        for batch in batches:
            kind = batch.column("id").type
            for doc_id, n_tokens, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(doc_id)
                sizes.append(n_tokens)
                frames.append(frame)
                size += len(frame)
                if size >= BUNDLE_BYTES:
                    yield finished()
                    at, start, size = at + 1, start + sum(sizes), 0
                    ids, frames, sizes = [], [], []
        if ids:
            yield finished()

    return run


def write_tokens(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text: str = "text", end_id: int | None = 2, tokenizer_path: str | None = None
) -> None:
    """Encode all documents and write their token ids to the new folder ``folder``.

    ``end_id`` is added to every document unless it is None. Null texts count as
    empty. Documents lie in ascending order of their ids, null ones first; rows
    that share an id stay side by side. Other columns are not read.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    spark, mark = docs.sparkSession, scratch_mark()
    texts = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text)).alias("text"))
    kind, encoder = dict(texts.dtypes)["id"], _encoder(definition)
    dictionary = _train(texts, encoder)
    about = {"ids": encoder.kind.str, "dictionary": hashlib.sha256(dictionary).hexdigest()}
    spark.createDataFrame([(bytearray(dictionary), about["dictionary"])], "content binary, sha256 string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/dictionary")

    coded = texts.mapInArrow(_encode(definition, end_id, dictionary), f"id {kind}, n_tokens long, frame binary")
    coded = cut(coded.withColumns({"_hash": F.xxhash64("frame"), "_row": F.monotonically_increasing_id()}), "token-frames")
    order = ("id", "_hash", "_row")
    placed = coded.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "n_tokens", "frame")
    packed = cut(placed.mapInArrow(_pack(about), PACKED.format(kind)), "packed-tokens")
    before = Window.partitionBy(F.lit(1)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = packed.groupBy("part").agg(F.count("*").alias("_bundles"), F.sum("tokens").alias("_tokens"))  # one row per task
    parts = parts.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_bundles", "_tokens")])
    numbered = packed.join(F.broadcast(parts), "part").withColumns(
        {"number": F.col("_bundles") + F.col("at"), "start": F.col("_tokens") + F.col("start")}
    )
    start = F.unhex(F.lpad(F.hex("start"), 16, "0"))
    # Spark ends every text with the given characters: here, those that end a bundle.
    numbered.select("number", F.concat(start, F.col("bundle")).cast("string")).write.partitionBy("number").options(
        maxRecordsPerFile=1, lineSep=MAGIC
    ).mode("errorifexists").text(f"{folder}/tokens")
    numbered.select("number", "first", "last", "start", "documents", "tokens").write.mode("errorifexists").parquet(f"{folder}/bundles")
    release_scratch(spark, mark)


def _read(dictionary: bytes, wanted: frozenset | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        known = hashlib.sha256(dictionary).hexdigest().encode()
        for content in (c.as_buffer() for batch in batches for c in batch.column(0)):
            if content[-4:].to_pybytes() != MAGIC.encode():
                raise ValueError("the file is not a complete bundle of token ids")
            size = struct.unpack("<I", content[-8:-4])[0]
            index = pa.ipc.open_stream(content[-8 - size : -8])
            if index.schema.metadata[b"dictionary"] != known:
                raise ValueError("the bundle was compressed with another dictionary")
            kind, table = np.dtype(index.schema.metadata[b"ids"].decode()), index.read_all().combine_chunks()
            ends = np.cumsum(table["n_tokens"].to_numpy())
            starts = ends - table["n_tokens"].to_numpy() + struct.unpack(">Q", content[:8])[0]
            offsets, lengths = table["offset"].to_numpy(), table["length"].to_numpy()
            rows = range(len(table)) if wanted is None else [i for i, v in enumerate(table["id"].to_pylist()) if v in wanted]
            for first in range(0, len(rows), 200):
                some = list(rows[first : first + 200])
                ids = [np.frombuffer(unpack(content[offsets[i] : offsets[i] + lengths[i]]), kind).astype("<u4") for i in some]
                columns = [table["id"].take(some).combine_chunks(), pa.array(starts[some]), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
                yield pa.record_batch(columns, ["id", "start", "n_tokens", "tokens"])

    return run


def read_tokens(spark: SparkSession, folder: str, ids: Sequence | None = None, id_col: str = "doc_id") -> DataFrame:
    """The token ids of all documents in ``folder``, or of those with the given ids.

    Returns ``id_col``, ``start`` (the number of token ids before the document),
    ``n_tokens``, and ``tokens``, the ids as little-endian unsigned 32-bit integers.
    Given ids, only the bundles and frames that hold them are read.
    """
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first().content)
    bundles = spark.read.parquet(f"{folder}/bundles")
    result = f"id {dict(bundles.dtypes)['first']}, start long, n_tokens long, tokens binary"
    files = [f"{folder}/tokens"]
    if ids is not None:
        asked = spark.createDataFrame([(i,) for i in ids], f"id {dict(bundles.dtypes)['first']}")
        holding = bundles.join(F.broadcast(asked), F.col("id").between(F.col("first"), F.col("last")), "left_semi")
        files = [f"{folder}/tokens/number={r.number}" for r in holding.select("number").collect()]
    if not files or bundles.isEmpty():
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    content = spark.read.format("binaryFile").load(files).select("content")
    return content.mapInArrow(_read(dictionary, None if ids is None else frozenset(ids)), result).withColumnRenamed("id", id_col)


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents, then read the files back: place, length and checksum of each document."""
    folder = scratch_path(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer_path=tokenizer_path)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
