"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadrank.session import cut


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component`` for every node of an edge; a component is named by its smallest node.

    Alternates two steps until no edge changes: every node ties its larger
    neighbours to the smallest node it knows, then every node ties itself and
    its smaller neighbours to the smallest of them. Paths shrink by a factor in
    each round, so a long chain takes a number of rounds that grows with the
    logarithm of its length. Every step is a grouped minimum with partial
    aggregation and a join; no node's neighbours are gathered.
    """
    state = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    )
    state, seen = cut(state.distinct(), "components"), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                state.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        seen = mark
        both = state.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            state.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        upper = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        floor = upper.groupBy("hi").agg(F.min("lo").alias("m"))
        lower = upper.join(floor, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        state = cut(lower.unionByName(floor.select("hi", F.col("m").alias("lo"))).distinct(), "components")
