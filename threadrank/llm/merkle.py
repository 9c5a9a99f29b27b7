"""A Merkle tree over a table, to prove that rows are what they were.

Every row's fields are hashed to a leaf. The leaves of a group, in the order of
their ids, are hashed in runs of eight to parents, and so on up to one digest per
group; the groups' digests are hashed in the same way to the root. The digests
beside a row's way to the root are its proof: with them, a copy of that one row
is checked against the root alone.

A level is built by lag and lead columns at fixed offsets. Slot and run length
mask those that lie in another run; what is left are a node's siblings, and the
first node of a run hashes them to the parent. Windows cover blocks of whole
runs, so that a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadrank.operators.numbering import numbered
from threadrank.session import cut

RUN = 8
BLOCK = RUN**4
NODE = ("_tree", "_at", "_n", "_digest")


def _text(digest: Column) -> Column:
    """A binary digest, or several in a row, in lower-case hex."""
    return F.lower(F.hex(digest))


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_digest(fields: Sequence[Column]) -> Column:
    """The leaf of a row, binary: SHA-256 of its fields as text.

    Each is written as its length in UTF-8 bytes, a colon and its value, and a null as ``-``, so
    that no two different rows are written alike.
    """
    values = [f.cast("string") for f in fields]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof, binary."""
    return F.aggregate(proof, leaf, lambda node, beside: _hash(F.concat(_text(beside["left"]), _text(node), _text(beside["right"]))))


def _siblings(offsets: Iterable[int], step: str, masks: str) -> str:
    """SQL for the digests at some offsets from a node, joined; those outside its run are left out."""
    order = "OVER (PARTITION BY _tree, _block ORDER BY _at)"
    return "concat(" + ", ".join(f"if({masks.format(i)}, {step}(_digest, {i}) {order}, X'')" for i in offsets) + ")"


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests of their siblings, ``_left`` and ``_right``, joined in order."""
    return nodes.selectExpr("*", f"_at div {BLOCK} AS _block", f"_at % {RUN} AS _slot", f"least({RUN}, _n - _at + _at % {RUN}) AS _length").selectExpr(
        *nodes.columns,
        _siblings(range(RUN - 1, 0, -1), "lag", "_slot >= {0}") + " AS _left",
        _siblings(range(1, RUN), "lead", "_slot + {0} < _length") + " AS _right",
    )


def _parents(level: DataFrame) -> DataFrame:
    """The nodes above ``level``, hashed by the first node of each run; the only node of a tree stays as it is."""
    return level.where(f"_at % {RUN} = 0").selectExpr(
        "_tree", f"_at div {RUN} AS _at", f"(_n + {RUN - 1}) div {RUN} AS _n",
        "if(_n > 1, unhex(sha2(lower(hex(concat(_digest, _right))), 256)), _digest) AS _digest",
    )


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes`` that have siblings, and the top node of each tree."""
    levels, widest = [], nodes.agg(F.max("_n")).first()[0] or 0
    while widest > 1:
        levels.append(cut(_with_siblings(nodes), "tree-level"))
        nodes, widest = _parents(levels[-1].select(*NODE, "_right")), -(-widest // RUN)
    return levels, cut(nodes, "tree-tops")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand ``proof`` and other columns of the trees' tops down to the lowest level, each node adding its siblings."""
    for level in reversed(levels):
        above = tops.drop(*NODE[2:]).withColumnsRenamed({"_at": "_parent", "proof": "_above"})
        joined = level.selectExpr("*", f"_at div {RUN} AS _parent").join(above, ["_tree", "_parent"])
        proof = "if(_n > 1, concat(array(struct(_left AS left, _right AS right)), _above), _above) AS proof"
        tops = joined.selectExpr("*", proof).drop("_parent", "_above", "_left", "_right")
    return tops


def seal(
    docs: DataFrame, fields: Sequence[str] | None = None, id_col: str = "doc_id", group: str = "lang", received: str | None = None
) -> DataFrame:
    """The manifest of a table: every row's leaf and its proof.

    Returns ``id_col``, binary ``leaf, subroot, root``, and ``proof``, an array of
    ``left, right`` from the leaf to the root, each the digests of the siblings on
    that side. ``subroot`` is the top of the row's group; a group of one row has
    its leaf there. ``fields`` are the columns that a leaf covers, all by default.

    ``received`` may name a struct column with the same fields as they arrived
    elsewhere, whose digest is returned as ``received``; a null struct counts as
    null fields.

    Null groups and null ids form a group and come first. Rows that share an id are
    ordered by their digests, so the root depends on the rows alone.
    """
    fields = fields or [c for c in docs.columns if c != received]
    arrived = row_digest([F.col(received)[f] for f in fields]) if received else F.lit(None).cast("binary")
    leaves = docs.select(
        F.col(id_col).alias("_id"), F.col(group).alias("_group"), row_digest([F.col(f"`{f}`") for f in fields]).alias("_digest"), arrived.alias("_received")
    )
    # Stored first: finding where to cut the order reads them a second time.
    rows = numbered(cut(leaves, "leaves"), "_group", "_id", "_digest", number="_rank")
    groups = rows.groupBy("_group").agg(F.min("_rank").alias("_tree"), F.count("*").alias("_n")).withColumnRenamed("_group", "_of")
    nodes = rows.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).select("_tree", (F.col("_rank") - F.col("_tree")).alias("_at"), "_n", "_digest", "_id", "_received")
    levels, subroots = _climb(nodes)

    trunk = numbered(subroots.select(F.col("_tree").alias("_own"), "_digest"), "_own", number="_rank", total="_n")
    trunk_levels, root = _climb(trunk.withColumnRenamed("_rank", "_at").withColumn("_tree", F.lit(0)))
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    trunk = _descend(trunk_levels, root.withColumns({"root": F.col("_digest"), "proof": nothing}))
    trunk = trunk.select(F.col("_own").alias("_tree"), F.col("_digest").alias("subroot"), "root", "proof")
    sealed = _descend(levels, subroots.join(trunk, "_tree"))
    manifest = sealed.select(F.col("_id").alias(id_col), F.col("_digest").alias("leaf"), "subroot", "root", "proof", F.col("_received").alias("received"))
    return manifest if received else manifest.drop("received")


def audit(docs: DataFrame, received: str, fields: Sequence[str] | None = None, id_col: str = "doc_id", group: str = "lang") -> DataFrame:
    """Check the rows that arrived against the manifest of those that were sent.

    ``received`` names a struct column with each row's fields as they arrived.
    Returns ``id_col`` and, in lower-case hex, ``leaf, subroot, root``,
    ``proof_sha256`` (of the siblings' digests from leaf to root), ``folded_root``,
    to which the arrived row leads, and ``verified``: whether that is the root.
    """
    sealed = seal(docs, fields, id_col, group, received).withColumn("folded_root", fold(F.col("received"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda beside: _text(F.concat(beside["left"], beside["right"]))), "")
    return sealed.select(
        id_col,
        *[_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(siblings, 256).alias("proof_sha256"),
        _text(F.col("folded_root")).alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
