"""Quality rules for documents, run as a short-circuit cascade.

Each rule is a boolean expression on the text. A sample tells what a rule costs
and how much it rejects; the rules then run in order of rejections per second,
and a document leaves the cascade at the first rule it breaks, so the dear
rules see only what the cheap ones let through. Which documents are rejected
does not depend on the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm.words import GAPS, count_words, let, read_table, runs_of_words, whole_text, words
from threadrank.session import cut

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps the text column to true for bad documents."""

    name: str
    rejects: Callable[[Column], Column]


def word_characters(text: Column) -> Column:
    """Characters of a text that are part of words."""
    return F.length(F.regexp_replace(whole_text(text), GAPS, "")).cast("long")


def symbols(text: Column) -> Column:
    """Markup and currency symbols in a text."""
    return F.regexp_count(whole_text(text), F.lit(SYMBOLS)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(whole_text(text), "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text_words: Column) -> Column:
    """Words inside runs of eight words that occur at least twice in the text."""

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def beside(a: Column, j: Column, step: int) -> Column:
            return F.get(a, j + F.lit(step))["k"]

        twice = let(
            placed,
            lambda a: F.filter(
                a, lambda x, j: F.coalesce((beside(a, j, -1) == x["k"]), F.lit(False)) | F.coalesce((beside(a, j, 1) == x["k"]), F.lit(False))
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + F.lit(1)) - x, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    return let(
        runs_of_words(text_words, WINDOW),
        lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0).cast("long")).otherwise(covered(k)),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    All are zero for a null or empty text. Columns of the same names are replaced.
    """
    t = F.col(text)
    found = words(t)
    return docs.withColumns(
        {
            "n_words": F.size(found).cast("long"),
            "word_chars": word_characters(t),
            "n_symbols": symbols(t),
            "n_dup_lines": repeated_lines(t),
            "n_repeat_words": repeated_words(found),
        }
    )


def too_short(text: Column) -> Column:
    """Fewer than 20 words."""
    return count_words(text) < 20


def too_repetitive(text: Column) -> Column:
    """Over 30 % of the words lie in repeated runs of eight words."""
    return let(words(text), lambda w: repeated_words(w) * 100 > F.size(w) * 30)


def odd_word_length(text: Column) -> Column:
    """Words of fewer than 2 or more than 20 characters on average."""
    return let(count_words(text), lambda n: (word_characters(text) < n * 2) | (word_characters(text) > n * 20))


def many_symbols(text: Column) -> Column:
    """More than one symbol for every ten words."""
    return symbols(text) * 10 > count_words(text)


def many_repeated_lines(text: Column) -> Column:
    """Over half of the lines equal an earlier one."""
    return repeated_lines(text) * 2 > F.regexp_count(whole_text(text), F.lit("\n")) + 1


def stuttering(text: Column) -> Column:
    """Over 30 % of the words equal the word before them."""
    return let(words(text), lambda w: F.size(F.filter(w, lambda x, i: F.get(w, i - 1) == x)) * 100 > F.size(w) * 30)


def shouting(text: Column) -> Column:
    """Over half of the words end in an exclamation mark."""
    return F.regexp_count(whole_text(text), F.lit(r"!(?=[\x20\x09-\x0D]|$)")) * 2 > count_words(text)


STYLE_RULES = (
    Rule("odd_word_length", odd_word_length),
    Rule("many_symbols", many_symbols),
    Rule("many_repeated_lines", many_repeated_lines),
    Rule("stuttering", stuttering),
    Rule("shouting", shouting),
)
ALL_RULES = (Rule("too_short", too_short), Rule("too_repetitive", too_repetitive), *STYLE_RULES)


def order_rules(
    docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 2_000, seed: int = 7
) -> list[Rule]:
    """The rules by rejections per second of work, measured on a sample of about ``sample_rows``."""
    total = docs.count()
    if not total:
        return list(rules)
    share = min(1.0, sample_rows / total)
    sample = cut(docs.select(F.col(text).alias("text")).sample(share, seed), "rule-sample")
    sample.agg(F.sum(F.length("text"))).collect()
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text")))).first()[0]
        worth[rule.name] = rejected / max(time.perf_counter() - began, 1e-6)
    return sorted(rules, key=lambda r: -worth[r.name])


def first_broken(rules: list[Rule], text: Column) -> Column:
    """Name of the first rule that a text breaks, or null; later rules are then not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their own columns."""
    return docs.where(first_broken(order_rules(docs, rules, text), F.col(text)).isNull())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document: which ones are fit for training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    style = order_rules(docs, STYLE_RULES)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return (
        measure(docs)
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            F.when(F.col("base_failed"), F.lit(False)).otherwise(first_broken(style, F.col("text")).isNull()).alias("kept"),
        )
    )
