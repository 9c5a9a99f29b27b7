"""Connected components and global numbering on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadrank.operators.components import connected_components
from threadrank.operators.numbering import numbered


def test_components_of_a_chain_a_star_and_a_cycle(spark):
    chain = [(i, i + 1) for i in range(100, 260)]
    star = [(7, i) for i in range(20, 60)] + [(20, 7)]
    cycle = [(2, 3), (3, 4), (4, 2), (4, 4)]
    edges = spark.createDataFrame(chain + star + cycle, "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 261)} | {i: 7 for i in [7, *range(20, 60)]} | {i: 2 for i in (2, 3, 4)}
    assert found == want
    assert connected_components(edges.where("false")).count() == 0


def test_rows_are_numbered_in_order_without_gaps(spark):
    rows = spark.range(1_000).select((F.col("id") * 7 % 1_000).alias("v"))
    got = numbered(rows, F.col("v").desc(), total="n").collect()
    assert sorted((r.number, r.v, r.n) for r in got) == [(i, 999 - i, 1_000) for i in range(1_000)]
