"""Helpers for tests of the corpus operators; all rows in these tests are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make a document table from ``(doc_id, text, source)`` rows, with extra columns whose names operators use inside."""

    def make(rows):
        schema = "doc_id long, text string, source string, lang string, _hash string, _id int, size string, kept string"
        return spark.createDataFrame([(*r, "en", "h", 1, "s", None) for r in rows], schema)

    return make


@pytest.fixture
def odd_texts():
    """Texts that are null, empty, blank, repeated, very long, or hold unusual characters."""
    long = " ".join(f"word{i % 977} and{i}" for i in range(30_000))
    base = "The quick brown fox jumps over the lazy dog while ÉTÉ stays ÉTÉ\nand the second line goes on for some more words"
    return [
        (1, None, "a"), (2, "", "a"), (3, " \t\n\x0b\x0c\r ", None), (4, base, "a"), (5, base.replace("The", "tHE"), "b"),
        (6, base.replace("ÉTÉ", "été"), "b"), (7, long, "a"), (8, "one", "c"), (9, "one two", "c"), (9, "one two", "c"),
        (None, base, "a"), (None, None, None), (10, "🙂 <|endoftext|> </s>   x\x1c\x85", "\U0001f642"),
        (11, "same line here\nsame line here\n" * 20, "b"),
    ]
