"""Merkle manifests against a tree built node by node; all rows are made up."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from threadrank.llm import merkle

FIELDS = ("doc_id", "lang", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top digest, and for each node the (left, right) siblings on its way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)
                for m in members[i]:
                    proofs[m].append(beside)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return (nodes or [None])[0], proofs


def plain_audit(rows):
    """``rows`` are pairs of fields as sent and as received."""
    groups = {}
    for sent, got in rows:
        groups.setdefault(sent[1], []).append((sent[0], leaf(sent), leaf(got)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = [tree([r[1] for r in groups[g]]) for g in order]
    root, trunk = tree([top for top, _ in trees])
    found = Counter()
    for g, (subroot, proofs), above in zip(order, trees, trunk, strict=True):
        for (doc_id, own, node), proof in zip(groups[g], proofs, strict=True):
            for left, right in proof + above:
                node = digest(left, node, right)
            found[(doc_id, own, subroot, root, digest(*[a + b for a, b in proof + above]), node, node == root)] += 1
    return found


def audit(spark, rows):
    kind = "doc_id long, lang string, text string"
    docs = spark.createDataFrame([(*sent, got, 1, "x") for sent, got in rows], f"{kind}, received struct<{kind}>, _tree int, proof string")
    return Counter(map(tuple, merkle.audit(docs, "received", FIELDS).collect()))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 530, "de": 64, "fr": 65, "é": 8, None: 3, "": 1, "zz": 2, "a": 1, "b": 1}])
def test_audit_equals_a_tree_built_node_by_node(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "BLOCK", 64)  # so that small groups span several windows
    ids = iter(range(5, 5000, 3))
    sent = [(next(ids), lang, None if i % 50 == 7 else f"Text {i} – Ü" * (i % 4)) for lang, n in sizes.items() for i in range(n)]
    rows = [(r, (r[0], r[1], r[2] and r[2].lower()) if r[0] % 2 else r) for r in sent]
    assert audit(spark, rows) == plain_audit(rows)


def test_repeated_rows_null_ids_and_rows_that_never_arrived(spark):
    sent = [(1, "en", "same")] * 11 + [(None, "en", None)] * 2 + [(None, None, "x"), (2, "en", "long " * 50_000)]
    assert audit(spark, [(r, r) for r in sent]) == plain_audit([(r, r) for r in sent])
    kind = "doc_id long, lang string, text string"
    docs = spark.createDataFrame([(1, "en", "a", None), (2, "en", "b", (2, "en", "b"))], f"{kind}, received struct<{kind}>")
    assert {r.doc_id: r.verified for r in merkle.audit(docs, "received").collect()} == {1: False, 2: True}
    assert audit(spark, []) == Counter()


def test_one_row_is_checked_by_its_proof_alone(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(100)], "doc_id long, lang string, text string")
    one = merkle.seal(docs).where("doc_id = 42").drop("leaf")
    copy = docs.where("doc_id = 42").select("doc_id", merkle.row_digest([F.col(c) for c in docs.columns]).alias("leaf"))
    assert one.join(copy, "doc_id").select(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).first()[0]
