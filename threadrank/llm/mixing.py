"""Mix a corpus from its sources in given proportions and deal it to output shards.

Every source has a target size in words. Its documents are put in a random but
repeatable order and taken in turn, past those longer than what is still missing;
a source that must grow starts over from its first document. What is taken is cut
into blocks of words. The blocks each source contributes are dealt to
the output shards by a splitting tree: at each node, the blocks of a range of
shards are drawn without replacement into its two halves, source by source, by
the multivariate hypergeometric distribution. Each shard thus gets the exact
number of blocks a full shuffle of all blocks would give it, yet only block
counts pass through the tree. The driver splits the top of the tree, tasks split
the branches. A document goes where the block it starts in was dealt, and shards
shuffle their rows locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadrank.llm.words import as_row, count_words, read_table, whole_text
from threadrank.session import cut

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SHARD_WORDS = 4_000_000
BLOCKS_PER_SHARD = 64
#: The driver splits the tree down to branches of this many shards.
BRANCH_SHARDS = 1_024
#: The random order of a source is cut into two to the power of this many stripes, each summed up on its own.
STRIPE_BITS = 12
#: A source is full when it lacks no more than this share of its target.
NEAR = 0.001
#: Documents are repeated before all others are used only where more than this share is missing and no other fits.
START_OVER = 0.01
PLACE = "struct<draw:long,number:long>"
WALKS = f"walks array<struct<turn:int,least:int,most:double,start:{PLACE},stop:{PLACE}>>"


@dataclass
class _Filling:
    """How far a source is filled: the words it lacks, and the walks through its order that take documents.

    A walk takes, in one turn, the documents from ``start`` to before ``stop``
    that have ``least`` to ``most`` words. Documents without words are taken by
    the first walk of a turn only.
    """

    name: str | None
    target: float
    gap: float
    turn: int
    walks: list[tuple]
    start: tuple[int, int] | None = None
    least: int = 0
    ended: bool = False


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Target size per source: all words shared by weight, none above ``most`` times its own size.

    What a capped source cannot take is shared among the others by weight, again
    and again until no target is above its cap.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else left * weights[i] / total
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def _draw(quotas: np.ndarray, drawn: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per source among ``drawn`` blocks, drawn without replacement from ``quotas``."""
    half = np.zeros_like(quotas)
    rest = int(quotas.sum())
    for i, n in enumerate(quotas):  # one source at a time: the hypergeometric law given what is left to draw
        rest -= int(n)
        half[i] = rng.hypergeometric(int(n), rest, drawn) if drawn and n else 0
        drawn -= int(half[i])
    return half


def split_tree(quotas: np.ndarray, shards: int, rng: np.random.Generator, most: int = 1) -> list[tuple[int, np.ndarray]]:
    """The branches of up to ``most`` shards in order: how many shards each has, and its blocks per source."""
    if shards <= most:
        return [(shards, quotas)]
    left = shards // 2
    half = _draw(quotas, int(round(quotas.sum() * left / shards)), rng)
    return split_tree(half, left, rng, most) + split_tree(quotas - half, shards - left, rng, most)


def deal_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard and source, ``(shards, sources)``: columns add up to ``quotas``."""
    return np.stack([dealt for _, dealt in split_tree(quotas, shards, rng)])


def dealt_blocks(spark: SparkSession, quotas: Sequence[int], shards: int, seed: int) -> DataFrame:
    """The shard of every block: ``origin, block, shard``, where ``origin`` is the source's place in ``quotas``.

    Only the branches, one row per ``BRANCH_SHARDS`` shards, pass through the
    driver. Each is split further with random numbers of its own, so a task that
    runs again deals the same blocks.
    """
    branches, shard, first = [], 0, np.zeros(len(quotas), dtype=np.int64)
    for n, blocks in split_tree(np.array(quotas, dtype=np.int64), shards, np.random.default_rng(seed), BRANCH_SHARDS):
        branches.append((shard, n, blocks.tolist(), first.tolist()))
        shard, first = shard + n, first + blocks

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, n, blocks, first in batch.itertuples(index=False):
                dealt = deal_blocks(np.array(blocks), n, np.random.default_rng([seed, shard]))
                begins = first + dealt.cumsum(axis=0) - dealt
                shard_no, origin = np.indices(dealt.shape)
                runs = {"origin": origin, "shard": shard + shard_no, "begin": begins, "blocks": dealt}
                yield pd.DataFrame({name: values.ravel() for name, values in runs.items()})

    table = spark.createDataFrame(branches, "shard int, shards int, blocks array<long>, first array<long>")
    runs = table.mapInPandas(deal, "origin int, shard int, begin long, blocks long").where("blocks > 0")
    return runs.select("origin", F.explode(F.sequence("begin", F.col("begin") + F.col("blocks") - 1)).alias("block"), "shard")


def _from(place: Column) -> Column:
    """Whether a document lies at ``place`` in its source's order or after it; true for a null place."""
    return F.coalesce(F.struct("draw", "number") >= place, F.lit(True))


def _first_too_many(sized: DataFrame, open_: list[_Filling]) -> dict[str | None, tuple[int, tuple[int, int] | None]]:
    """Per source, walk on through its order past documents longer than its gap, up to the first that no longer fits.

    Returns the words before that document and its place, or all words and None.
    """
    spark = sized.sparkSession
    kind = f"name string, gap double, least int, start {PLACE}"
    asked = {f.name: (f.name, f.gap, f.least, f.start) for f in open_}

    def free(state: DataFrame) -> DataFrame:
        rows = sized.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("name")))
        return rows.where(F.col("size").between(F.col("least"), F.col("gap")) & _from(F.col("start")))

    stripes = free(spark.createDataFrame(list(asked.values()), kind)).groupBy("source", "stripe").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("stripe"))
    stripes = stripes.withColumn("upto", upto).groupBy("source").agg(
        F.sum("words").alias("words"), F.min(F.when(F.col("upto") > F.col("gap"), F.struct("stripe", (F.col("upto") - F.col("words")).alias("words")))).alias("full")
    )
    found = {r.source: (r.words, r.full) for r in stripes.collect()}
    full = [(*asked[name], *stripe) for name, (_, stripe) in found.items() if stripe]
    stops = {name: (words, None) for name, (words, _) in found.items()}
    if full:  # only the stripe in which the gap closes is looked at document by document
        rows = free(spark.createDataFrame(full, f"{kind}, full long, before long")).where("stripe = full")
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw", "number").rowsBetween(Window.unboundedPreceding, 0))
        first = F.min(F.struct("draw", "number", (F.col("upto") - F.col("size")).alias("words"))).alias("stop")
        for r in rows.withColumn("upto", upto).where("upto > gap").groupBy("source").agg(first).collect():
            stops[r.source] = (r.stop.words, (r.stop.draw, r.stop.number))
    return stops


def _closest(sized: DataFrame, lacking: list[_Filling]) -> dict[str | None, tuple[int, int, int]]:
    """Per source, place and size of the document not yet taken in this turn whose size comes closest to the gap."""
    table = sized.sparkSession.createDataFrame([(f.name, f.gap, f.turn, f.walks) for f in lacking], f"name string, gap double, turn int, {WALKS}")
    misfit = F.abs(F.col("size") - F.col("gap"))
    free = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).where((misfit < F.col("gap")) & ~_taken_in(F.col("turn")))
    best = free.groupBy("source").agg(F.min(F.struct(misfit, "draw", "number", "size")).alias("best"))
    return {r.source: (r.best.draw, r.best.number, r.best.size) for r in best.collect()}


def _taken_in(turn: Column) -> Column:
    """Whether one of its source's ``walks`` takes a document in this turn."""
    return F.exists("walks", lambda w: (w["turn"] == turn) & F.col("size").between(w["least"], w["most"]) & _from(w["start"]) & ~(w["stop"].isNotNull() & _from(w["stop"])))


def _fill(sized: DataFrame, fillings: list[_Filling]) -> None:
    """Walk through every source until it holds its target.

    A document longer than what is still missing is passed over, and the walk
    goes on behind it with shorter ones. Each document passed over at the end of
    a walk is shorter than the one before, which in a random order happens a
    logarithmic number of times. Where no document is left that fits and much is
    still missing, the source starts over. One last document may then bring it
    closer to its target.
    """
    open_ = [f for f in fillings if f.turn < MOST_REPEATS and f.gap > NEAR * f.target]
    while open_:
        stops = _first_too_many(sized, open_)
        for f in open_:
            words, stop = stops.get(f.name, (0, None))
            f.walks.append((f.turn, f.least, f.gap, f.start, stop))
            f.gap, f.start, f.least = f.gap - words, stop, 1
            f.ended = f.gap <= NEAR * f.target
            if stop is None and not f.ended:
                f.ended = f.turn + 1 == MOST_REPEATS or f.gap <= START_OVER * f.target
                f.turn += not f.ended
        open_ = [f for f in open_ if not f.ended]
    lacking = [f for f in fillings if f.turn < MOST_REPEATS and f.gap > 0]
    last = _closest(sized, lacking) if lacking else {}
    for f in lacking:
        if f.name in last:
            draw, number, size = last[f.name]
            f.gap -= size
            f.walks.append((f.turn, 0, math.inf, (draw, number), (draw, number + 1)))


def _measured(docs: DataFrame, id_col: str, text: str, source: str, seed: int, *carried: Column) -> DataFrame:
    """Size and place in the random order of every row, stored with a number that tells rows apart.

    The order follows from ids and texts, so it is the same however the rows are
    stored; the number only decides between rows that agree in both.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col), whole_text(F.col(text)))
    sized = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), draw.alias("draw"), *carried)
    # Stripes are runs of the order: running sums are taken in each and joined up.
    return cut(sized.withColumns({"stripe": F.shiftright("draw", 64 - STRIPE_BITS), "number": F.monotonically_increasing_id()}), "mix-sizes")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """For every row of ``docs``, how often and where the mix takes it.

    Returns ``id_col, source, size, source_size, target, places``; ``places`` is
    an array of ``(shard, slot)``, one entry for each time the document is taken,
    and empty where it is not. Sources in code point order, null last, weigh
    ``weights`` in turn. The table of sources (one row each, as in the list of
    weights) is read by the driver; documents never are. Documents without
    words have size 0 and are taken as often as their place in the order says.
    """
    plan = _planned(_measured(docs, id_col, text, source, seed), weights, shard_words, seed)
    return plan.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "places")


def _planned(sized: DataFrame, weights: Sequence[float], shard_words: int, seed: int) -> DataFrame:
    """``number, id, source, size, source_size, target, places`` of every measured row."""
    spark = sized.sparkSession
    names = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    names.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    if not names:
        return sized.select("number", "id", "source", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.array().cast("array<struct<shard:int,slot:long>>").alias("places"))
    sizes = [int(r[1]) for r in names]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    shards = -(-sum(sizes) // shard_words) or 1
    block = max(1, sum(sizes) // (shards * BLOCKS_PER_SHARD))
    fillings = []
    for r, size, target in zip(names, sizes, targets, strict=True):
        turns = min(MOST_REPEATS, int(target // size)) if size else MOST_REPEATS
        fillings.append(_Filling(r[0], target, target - turns * size, turns, [(k, 0, math.inf, None, None) for k in range(turns)]))
    _fill(sized, fillings)
    quotas = [round(f.target - f.gap) // block + 1 for f in fillings]  # the last block also holds documents without words at the end
    table = spark.createDataFrame(
        [(f.name, i, s, f.target, f.walks) for i, (f, s) in enumerate(zip(fillings, sizes, strict=True))],
        f"name string, origin int, source_size long, target double, {WALKS}",
    )
    turns = range(MOST_REPEATS)
    placed = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).withColumns({f"in{k}": _taken_in(F.lit(k)) for k in turns}).drop("walks", "name")
    words = [F.when(F.col(f"in{k}"), F.col("size")).otherwise(0) for k in turns]
    stripes = placed.groupBy("source", "stripe").agg(*[F.sum(w).alias(f"words{k}") for k, w in enumerate(words)])
    whole = Window.partitionBy("source")
    before = whole.orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    starts = stripes.select(
        F.col("source").alias("s"), F.col("stripe").alias("p"),
        *[sum((F.sum(f"words{j}").over(whole) for j in range(k)), F.coalesce(F.sum(f"words{k}").over(before), F.lit(0))).alias(f"start{k}") for k in turns],
    )
    within = Window.partitionBy("source", "stripe").orderBy("draw", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumns({f"at{k}": F.coalesce(F.sum(w).over(within), F.lit(0)) for k, w in enumerate(words)}).join(
        F.broadcast(starts), F.col("source").eqNullSafe(F.col("s")) & (F.col("stripe") == F.col("p"))
    )
    taken = F.filter(F.array(*[F.when(F.col(f"in{k}"), F.col(f"at{k}") + F.col(f"start{k}")) for k in turns]), lambda at: at.isNotNull())
    row = ["number", "id", "source", "size", "source_size", "target"]
    starts_at = placed.select(*row, "origin", "draw", F.explode_outer(taken).alias("at"))
    # A row that is not taken gets a block of its own that nobody was dealt, so that such rows do not meet in one task.
    drawn = starts_at.withColumn("block", F.coalesce(F.floor(F.col("at") / F.lit(block)), -1 - F.shiftrightunsigned("draw", 1)))
    drawn = drawn.join(dealt_blocks(spark, quotas, shards, seed), ["origin", "block"], "left")
    place = F.when(F.col("shard").isNotNull(), F.struct("shard", F.xxhash64(F.lit(seed), "at", "draw").alias("slot")))
    return drawn.groupBy(*row).agg(F.array_sort(F.collect_list(place)).alias("places"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    source: str = "source",
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, in shuffled shards.

    Partitions are equally full runs of the shards, in the order of their random slots.
    Every row is decided on its own, also where ids are null or repeated.
    """
    rows = _measured(docs, id_col, text, source, seed, as_row(docs).alias("_row"))
    plan = _planned(rows.drop("_row"), weights, shard_words, seed).where(F.size("places") > 0)
    spread = rows.select("number", "_row").join(plan.select("number", F.col("places").alias("_places")), "number").select("_row", F.explode("_places").alias("_place"))
    return spread.repartitionByRange("_place.shard", "_place.slot").sortWithinPartitions("_place.shard", "_place.slot").select("_row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document contributes to a corpus mixed by source weight, and the shards that hold it."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    taken = (F.size("places") * F.col("size")).cast("long").alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, F.col("places.shard").alias("shards"))
