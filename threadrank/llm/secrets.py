"""Find credentials in documents with a trigram index.

From each rule's regular expression follow trigrams that any match must contain.
An index lists, for those trigrams, the documents they occur in; intersecting
the lists gives the few documents that can match, and only these are searched
with the expression. Rules without such trigrams search every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm.words import as_row, ascii_lower, let, read_table, whole_text

MOST_BRANCHES = 16
_SYNTAX = re._constants


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of ``group`` for a match to count."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)

Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    """Documents in both; the weaker condition is dropped where the product gets large, which only admits more."""
    if len(a) * len(b) > MOST_BRANCHES:
        return min(a, b, key=len) if ANYTHING not in (a, b) else max(a, b, key=lambda q: q != ANYTHING)
    return frozenset(x | y for x, y in product(a, b))


def _trigrams(texts: set[str]) -> Query:
    found = frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)
    return ANYTHING if frozenset() in found else found


def trigram_query(regex: str) -> Query:
    """Trigrams of lower-cased text that any match must contain: one of the sets, whole.

    An expression that demands none gives a single empty set.
    """

    def walk(parsed) -> Query:
        found, runs = ANYTHING, {""}  # runs: what the literal text just before may be
        for op, arg in parsed:
            step: set[str] | None = None
            if op is _SYNTAX.LITERAL:
                step = {chr(arg).lower()}
            elif op is _SYNTAX.IN and all(o is _SYNTAX.LITERAL for o, _ in arg):
                step = {chr(a).lower() for _, a in arg}
            if step and len(runs) * len(step) <= MOST_BRANCHES:
                runs = {r + s for r in runs for s in step}
                continue
            found, runs = _both(found, _trigrams(runs)), {""}
            if op is _SYNTAX.SUBPATTERN:
                found = _both(found, walk(arg[-1]))
            elif op is _SYNTAX.BRANCH:
                found = _both(found, frozenset().union(*(walk(b) for b in arg[1])))
            elif op in (_SYNTAX.MAX_REPEAT, _SYNTAX.MIN_REPEAT) and arg[0]:
                found = _both(found, walk(arg[2]))
        return _both(found, _trigrams(runs))

    query = walk(re._parser.parse(regex))
    return ANYTHING if frozenset() in query else query


def candidates(docs: DataFrame, rules: Sequence[Rule], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``_id, _rules``: documents whose trigrams allow a match, with the positions of the rules in question."""
    wanted = [(i, j, t) for i, rule in enumerate(rules) for j, alternative in enumerate(trigram_query(rule.regex)) for t in alternative]
    needs = {(i, j): sum(w[:2] == (i, j) for w in wanted) for i, j, _ in wanted}
    any_of = "|".join(sorted({re.escape(t) for *_, t in wanted}))
    hits = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(f"(?=({any_of}))"), F.lit(1)))
    postings = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.explode(hits).alias("_trigram"))
    asked = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(j).alias("part"), F.lit(n).alias("needs"), F.lit(t).alias("trigram")) for i, j, t in wanted for n in [needs[i, j]]])
    terms = docs.sparkSession.range(1).select(F.inline(asked))
    met = (
        postings.join(F.broadcast(terms), F.col("_trigram") == F.col("trigram"))
        .groupBy("_id", "rule", "part")
        .agg(F.count_distinct("trigram").alias("n"), F.first("needs").alias("needs"))
        .where("n = needs")
    )
    return met.groupBy("_id").agg(F.collect_set("rule").alias("_rules"))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans ``(start, order, end)`` of a rule in a text, in code points, leftmost and without overlaps."""

    def sums(lengths: Column) -> Column:
        """Running totals, by adding what lies 1, 2, 4 ... places before."""
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(lengths))).cast("int"))
        return F.aggregate(
            steps, lengths, lambda a, k: F.transform(a, lambda x, i: x + F.coalesce(F.get(a, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0)))
        )

    def spans(found: Column) -> Column:
        between = F.split(text, rule.regex, -1)
        lengths = F.transform(F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("hit")), lambda x: F.length(x["gap"]) + F.length(x["hit"]))
        told = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(rule.group))
        ends = let(lengths, sums)
        placed = F.zip_with(ends, found, lambda e, m: F.struct((e - F.length(m)).alias("start"), F.lit(order).alias("order"), e.alias("end")))
        return F.transform(
            F.filter(F.arrays_zip(placed.alias("span"), told.alias("told")), lambda x: F.length(x["told"]) >= rule.least), lambda x: x["span"]
        )

    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    return let(
        F.regexp_extract_all(text, F.lit(rule.regex), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(spans(found))
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, order, end)`` spans sorted by start.

    ``order`` is the position of the rule in ``rules``; offsets count code points
    and the end is exclusive. Null and empty texts have no spans. Rows without an
    id are searched by every rule.
    """
    possible = candidates(docs, rules, id_col, text)
    everywhere = {i for i, rule in enumerate(rules) if trigram_query(rule.regex) == ANYTHING}
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    body, row_id = whole_text(F.col("_row")[text]), F.col("_row")[id_col]
    found = [
        matches(body, rule, i)
        if i in everywhere
        else F.when(F.col("_id").isNull() & row_id.isNotNull(), none)
        .when(row_id.isNull() | F.array_contains("_rules", i), matches(body, rule, i))
        .otherwise(none)
        for i, rule in enumerate(rules)
    ]
    joined = docs.select(as_row(docs).alias("_row")).join(possible, row_id == F.col("_id"), "left")
    return joined.select("_row", F.array_sort(F.concat(*found)).alias("_found")).select("_row.*", F.col("_found").alias("secrets"))


def listed(spans: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of the common kinds, and where all of them are."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["order"] == order)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["order"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
