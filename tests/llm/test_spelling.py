"""Spelling variants against a comparison of all words with each other; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from threadrank.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts, least_length=6, least_count=5, ratio=5):
    n = Counter()
    for t in texts:
        n.update(re.findall("[a-zA-ZÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


def found(docs, **options):
    rows = [tuple(r) for r in spelling.spelling_variants(docs, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_equal_a_comparison_of_all_words(documents, odd_texts):
    dice = random.Random(7)
    bases = ["".join(dice.choices("abcdeéÿ", k=dice.randint(5, 9))) for _ in range(25)]
    texts = []
    for base in bases:
        for k, times in enumerate((130, 26, 25, 5, 5, 4)):
            at = dice.randrange(len(base))
            word = [base, base[:at] + base[at + 1 :], base[:at] + "x" + base[at:], base[:at] + "y" + base[at + 1 :], base[::-1], base + "zz"][k]
            texts += [f"{word.upper() if k == 1 and word.isascii() else word}-{word}"] * (times // 2) + [word] * (times % 2)
    # A chain of forms, each one letter and a factor of five from the next.
    texts += ["aaaaaa " * 5, "aaaaaab " * 25, "aaaaaabb " * 125, "aaaaaabbb " * 625]
    rows = [*odd_texts, *[(100 + i, t, "a") for i, t in enumerate(texts)]]
    got = found(documents(rows))
    assert got == plain_variants([t for _, t, _ in rows])
    assert {r[2] for r in got if r[0] == "aaaaaa"} == {"aaaaaabbb"}


@pytest.mark.parametrize("symbols", [1, 3, 30])
def test_the_size_of_the_alphabet_changes_nothing(spark, symbols):
    words = ["stream", "steam", "streams", "strean", "tsream", "teams", "x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    got = {(r.word, r.near) for r in spelling.near_words(table, symbols).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_no_words(documents):
    assert found(documents([])) == found(documents([(1, None, None), (2, "", "a"), (3, "12 34 ab", "a")])) == set()
    with pytest.raises(ValueError, match="ratio"):
        spelling.spelling_variants(documents([]), ratio=1)
