"""Group the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced character.
Comparing all words with each other is out of the question, and a word has
thousands of neighbours over a full alphabet. So letters are hashed to a few
symbols first. A reduced word has few neighbours, all of which are generated, and
a near word's reduced form is always one of them or the reduced word itself.
Joining these with the reduced vocabulary therefore finds every near pair, and
some that only look alike, which a comparison of the words themselves removes.

Reduced words are held as 64-bit hashes that an edit changes in a few
operations, so that even a word of 100,000 letters takes little memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadrank.session import cut

LETTERS = "A-Za-zÀ-ÿ"
DISTINCT_WORDS = 200_000  # a task hands its counts on once it holds so many words
CHUNK = 1 << 20  # neighbours computed at a time
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, letters: str = LETTERS) -> DataFrame:
    """``word, n`` of the words of all texts: longest runs of letters, A to Z in lower case.

    Shorter and rarer words are left out. Null texts have none. ``letters`` is the
    inside of a character class.
    """
    run = re.compile(f"[{letters}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    found.update(run.findall(value.as_buffer().to_pybytes().lower().decode()))  # bytes.lower() changes A to Z alone
                    if len(found) > DISTINCT_WORDS:
                        yield _counts(found)
                        found.clear()
        yield _counts(found)

    partial = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


class ReducedWords:
    """Words of one length over an alphabet of ``symbols``, as polynomial hashes modulo 2^64."""

    def __init__(self, words: list[str], symbols: int):
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
        mixed = points.astype(np.uint64) * np.uint64(BASE)
        self.length, self.symbols = points.shape[1], np.uint64(symbols)
        self.word = (mixed >> np.uint64(33)) % self.symbols + np.uint64(1)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.length, BASE, np.uint64)], dtype=np.uint64)
        self.starts = np.zeros((len(words), self.length + 1), np.uint64)
        np.cumsum(self.word * self.powers[:-1], axis=1, dtype=np.uint64, out=self.starts[:, 1:])
        self.keys = self.starts[:, -1]
        # Each letter flips one of 64 bits, so one edit changes two of them at most.
        self.letters = np.bitwise_xor.reduce(np.uint64(1) << (mixed >> np.uint64(58)), axis=1)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the words, and for each the reduced words that are at most one edit away, each once."""
        total, own = self.keys[:, None], self.starts
        every = np.arange(1, int(self.symbols) + 1, dtype=np.uint64)
        deleted = own[:, :-1] + (total - own[:, 1:]) * np.uint64(UNBASE)
        replaced = total[..., None] + (every - self.word[..., None]) * self.powers[:-1, None]
        inserted = (own + (total - own) * np.uint64(BASE))[..., None] + every * self.powers[:, None]
        rows = len(self.keys)
        near = np.sort(np.hstack([deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)]), axis=1)
        first = np.ones(near.shape, bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        return np.nonzero(first)[0], near[first]


def _by_length(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, ReducedWords]]:
    """The words in groups of one length that fit in memory with their neighbours, and their places in ``words``."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    for length in np.unique(lengths):
        places = np.nonzero(lengths == length)[0]
        step = max(1, CHUNK // int(2 * (length + 1) * symbols))
        for start in range(0, len(places), step):
            some = places[start : start + step]
            yield some, ReducedWords([texts[i] for i in some], symbols)


def _reduce(symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, reduced in _by_length(batch.column("word"), symbols):
                rows = batch.take(pa.array(places))
                yield pa.record_batch([*rows.columns, _longs(reduced.keys), _longs(reduced.letters)], [*rows.schema.names, "key", "letters"])

    return run


def _spread(symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for places, reduced in _by_length(batch.column("word"), symbols):
                rows, near = reduced.neighbours()
                yield pa.record_batch([pa.array(ids[places][rows]), _longs(near), _longs(reduced.letters[rows])], ["id", "key", "letters"])

    return run


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def near_words(vocabulary: DataFrame, symbols: int | None = None) -> DataFrame:
    """``word, near, near_n`` for every two near words of ``vocabulary`` (``word, n``, each word once), both ways round.

    The alphabet has ``symbols`` letters. By default it grows with the vocabulary,
    so that reduced words stay rare enough to tell most words apart.
    """
    symbols = symbols or max(4, round(vocabulary.count() ** (1 / 8)))
    numbered = vocabulary.select(F.monotonically_increasing_id().alias("id"), "word", "n")
    words = cut(numbered.mapInArrow(_reduce(symbols), "id long, word string, n long, key long, letters long"), "reduced-words")
    spread = words.select("id", "word").mapInArrow(_spread(symbols), "id long, key long, letters long")
    other = words.select(F.col("id").alias("near_id"), "key", F.col("letters").alias("near_letters"))
    alike = spread.join(other, "key").where("id != near_id and bit_count(letters ^ near_letters) <= 2").select("id", "near_id")
    named = alike.join(words.select("id", "word"), "id").join(
        words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_id"
    )
    return named.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of the pairs ``word, form``: where following the forms ends.

    Each round doubles the steps that a word has gone. A form is several times as
    frequent as its word, so chains are short and cannot loop.
    """
    forms = cut(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = cut(forms.join(beyond, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_on")), "roots")
        forms = moved.drop("_on")
        if moved.where("_on").isEmpty():
            return forms


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5, letters: str = LETTERS
) -> DataFrame:
    """Every word of a corpus, and the more common word that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``, one row per word of at least
    ``least_length`` letters and ``least_count`` occurrences ``n``. ``n_near``
    counts its near words. ``form`` is the most frequent of them (of several, the
    first in code-point order) if it occurs at least ``ratio`` times as often as
    the word, else null; ``ratio`` must be over 1. ``root`` is where following the
    forms ends, the word itself if it has none. Null and empty texts add nothing,
    repeated rows count each time, and other columns of ``docs`` are not read.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word: ratio must be over 1")
    words = cut(count_words(docs, text, least_length, least_count, letters), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    settled = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")
    )
    is_form = F.col("near_n") >= ratio * F.col("n")
    settled = cut(settled.withColumns({"form": F.when(is_form, F.col("near")), "form_n": F.when(is_form, F.col("near_n"))}), "forms")
    roots = _roots(settled.where("form is not null"))
    return settled.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
