"""Quality rules, exact and near deduplication, mixing and sharding against brute force on small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash

from threadrank.llm import exact, mixing, quality, sharding, simhash

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(documents, odd_texts):
    rows = [*odd_texts, (20, "a b c d e f g h " * 3 + "| x $", "a"), (21, "a a a a a a a a a a", "a")]
    found = quality.measure(documents(rows)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *measures(t)) for i, t, _ in rows)


def test_cascade_verdict_does_not_depend_on_the_order_of_rules(documents, odd_texts):
    from pyspark.sql import functions as F

    docs = documents([*odd_texts, (30, "fine words in a row " * 2 + "that say many different things about the world we live in today", "a")])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    backwards = quality.first_broken(list(reversed(quality.ALL_RULES)), F.col("text"))
    assert Counter(map(str, kept.collect())) == Counter(map(str, docs.where(backwards.isNull()).collect()))
    assert 30 in [r.doc_id for r in kept.collect()] and not {1, 2, 8, 11} & {r.doc_id for r in kept.collect()}


@pytest.mark.parametrize("hot_share", [0.001, 0.2])
def test_exact_groups_equal_grouping_by_text(documents, odd_texts, monkeypatch, hot_share):
    monkeypatch.setattr(exact, "HOT_SHARE", hot_share)  # at the smaller share every text is cut into slices
    rows = [*odd_texts, *[(i, "Shared text" if i % 2 else "shared TEXT", "a") for i in range(100, 140)]]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[(t or "").translate(UPPER)].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    docs = documents(rows)
    assert Counter(map(tuple, exact.exact_groups(docs).collect())) == want
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(k[1] for k in {(t, max((i for i in ids if i is not None), default=None)) for t, ids in groups.items()})


def test_fingerprint_takes_the_majority_of_shingle_hashes():
    words = "Ab cd\tEF gh ij".translate(UPPER).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(b"Ab cd\tEF gh ij") % (1 << 64) == bits
    assert simhash.fingerprint(b" \n") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint(b"One two") % (1 << 64) == xxhash.xxh64_intdigest("one two", seed=42)


@pytest.mark.parametrize("crowded", [1_000, 4])
def test_links_connect_all_fingerprints_within_two_bits(spark, crowded):
    from threadrank.operators.components import connected_components

    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.uint64(0)] + [np.uint64((1 << a) | (1 << b)) for a, b in rng.integers(0, 64, (25, 2))]
    prints = np.unique(np.array([s ^ f ^ g for s in seeds for f in flips for g in flips[:4]], dtype=np.uint64))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    label = np.arange(len(prints))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    table = spark.createDataFrame([(int(p.view(np.int64)),) for p in prints], "fp long")
    links = simhash.fingerprint_links(table, crowded=crowded)
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for p, at in zip(prints.view(np.int64).tolist(), label, strict=True):
        groups[at].add(p)
    got = defaultdict(set)
    for p in prints.view(np.int64).tolist():
        got[found.get(p, p)].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, got.values()))


def test_links_find_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(8)
    prints = [int(p) for p in rng.integers(0, 1 << 63, 150, dtype=np.uint64)]
    prints += [p ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for p in prints]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {frozenset((a, b)) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits=3)
    assert len(want) == 150 and {frozenset(r) for r in links.collect()} == want
    for blocks in (6, 10, 12, 14, 24, 32, 64):
        assert sum(~m % (1 << 64) for m in simhash._masks(blocks, 1)) == (1 << 64) - 1  # every bit is left out once


def test_near_groups_name_the_smallest_id(documents, odd_texts):
    rows = {(r.doc_id, r.fp, r.component_id) for r in simhash.near_groups(documents(odd_texts)).collect()}
    assert {c for i, _, c in rows if i in (1, 2, 3)} == {1}
    assert {c for i, _, c in rows if i in (4, 5)} == {4}
    kept = simhash.drop_near_copies(documents(odd_texts))
    ids = [r.doc_id for r in kept.collect()]
    assert 4 in ids and 5 not in ids and 2 not in ids and None not in ids


def test_one_document_of_a_group_stays_where_ids_repeat(documents):
    one, other = "alpha beta gamma delta epsilon zeta", "some quite different words stand here instead"
    kept = simhash.drop_near_copies(documents([(5, one, "a"), (3, one.upper(), "a"), (5, other, "a"), (None, other.upper(), "a"), (5, other.title(), "b")]))
    groups = Counter(r.text.lower() for r in kept.collect())
    assert groups == {one: 1, other: 1}


def test_targets_share_all_words_below_the_caps():
    targets = mixing.share_targets([100, 10, 1000], [5, 2, 1])
    assert targets[0] == 300 and targets[1] == 30 and sum(targets) == pytest.approx(1110)
    assert mixing.share_targets([], []) == []


def test_blocks_are_dealt_without_loss():
    quotas = np.array([100, 0, 7, 1000])
    dealt = mixing.deal_blocks(quotas, 9, np.random.default_rng(1))
    assert dealt.shape == (9, 4) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 2


def test_every_block_is_dealt_once_over_many_branches(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BRANCH_SHARDS", 4)
    dealt = mixing.dealt_blocks(spark, [100, 0, 7, 1000], 37, seed=3).collect()
    assert sorted((r.origin, r.block) for r in dealt) == [(i, b) for i, n in enumerate([100, 0, 7, 1000]) for b in range(n)]
    held = Counter(r.shard for r in dealt)
    assert set(held) == set(range(37)) and max(held.values()) - min(held.values()) <= 4
    assert sorted(dealt) == sorted(mixing.dealt_blocks(spark, [100, 0, 7, 1000], 37, seed=3).collect())


def test_documents_of_blocks_that_no_shard_was_dealt_are_left_out(documents, monkeypatch):
    docs = documents([(i, "w " * 10, "a") for i in range(500)])
    whole = mixing.dealt_blocks
    monkeypatch.setattr(mixing, "dealt_blocks", lambda *a: whole(*a).where("shard < 5"))
    plan = mixing.plan_mix(docs, shard_words=500).collect()
    assert {p.shard for r in plan for p in r.places} == set(range(5))
    assert 200 < sum(len(r.places) for r in plan) < 300 and len(plan) == 500


def test_mix_comes_near_its_targets_and_repeats(documents):
    rows = [(i, "w " * (1 + i % 13), "abc"[i * i % 3 % 3] if i % 7 else None) for i in range(3_000)]
    docs = documents(rows)
    plan = mixing.plan_mix(docs, shard_words=2_000).collect()
    assert Counter(r.doc_id for r in plan) == Counter(r[0] for r in rows)
    taken = Counter()
    for r in plan:
        taken[r.source] += len(r.places) * r.size
        assert len(r.places) <= 3 and all(0 <= p.shard < 11 for p in r.places)
    for r in plan:
        assert abs(taken[r.source] - r.target) <= 13
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs, shard_words=2_000).collect()))
    mixed = mixing.mix(docs, shard_words=2_000)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.places) for r in plan if r.places})


@pytest.mark.parametrize("seed", range(4))
def test_a_document_longer_than_the_target_leaves_room_for_short_ones(documents, seed):
    rows = [(0, "w " * 6_000, "a"), *[(i, "w " * 10, "a") for i in range(1, 401)]]  # long one of more than the target
    rows += [(i, "w " * 10, "b") for i in range(1_000, 2_000)]
    plan = mixing.plan_mix(documents(rows), weights=(3, 13), seed=seed).collect()
    taken, target = Counter(), {r.source: r.target for r in plan}
    for r in plan:
        taken[r.source] += len(r.places) * r.size
    assert target["a"] == 3_750 and all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert all(len(r.places) <= 1 for r in plan if r.source == "a")


def test_short_documents_repeat_where_no_other_fits(documents):
    rows = [(0, "w " * 6_000, "a"), *[(i, "w " * 10, "a") for i in range(1, 201)], *[(i, "w " * 10, "b") for i in range(1_000, 2_000)]]
    plan = mixing.plan_mix(documents(rows), weights=(1, 3)).collect()
    assert abs(sum(len(r.places) * r.size for r in plan if r.source == "a") - 4_500) <= 10


def test_rows_without_an_id_or_with_a_shared_one_are_mixed_one_by_one(documents):
    rows = [(None if i % 3 else 7, f"text{i} " * 10, "ab"[i % 2]) for i in range(600)]
    docs = documents(rows)
    plan = mixing.plan_mix(docs, weights=(3, 1)).collect()
    target = {r.source: r.target for r in plan}
    mixed = mixing.mix(docs, weights=(3, 1)).collect()
    for name, wanted in target.items():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == name) - wanted) <= 10
    copies = Counter(r.text for r in mixed)
    assert {copies[t] for _, t, s in rows if s == "a"} == {1, 2} and {copies[t] for _, t, s in rows if s == "b"} == {0, 1}
    assert copies == Counter(r.text for r in mixing.mix(docs.repartition(5), weights=(3, 1)).collect())


def test_hilbert_steps_go_to_a_neighbour():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = {sharding.hilbert_index(c, bits): c for c in product(range(2**bits), repeat=dims)}
        assert sorted(cells) == list(range(2 ** (bits * dims)))
        assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[j], strict=True)) == 1 for i, j in pairwise(sorted(cells)))


def test_shards_hold_equal_counts_in_gapless_slots(documents, odd_texts, tmp_path):
    rows = [*odd_texts, *[(i, f"text {i % 5}", f"source{i % 3}") for i in range(200, 300)]]
    docs = documents(rows)
    placed = sharding.assign_shards(docs, ("lang", "source", "doc_id"), shards=7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(placed) == len(rows) and np.ptp([len(s) for s in slots.values()]) <= 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    sharding.write_shards(docs.withColumnRenamed("kept", "shard"), f"{tmp_path}/shards", ("lang", "source"), shards=7)
    back = docs.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert Counter((r.doc_id, r.text, r.source) for r in back.collect()) == Counter(rows)
    assert np.ptp([r["count"] for r in back.groupBy("shard").count().collect()]) <= 1


def test_empty_tables(documents):
    none = documents([])
    assert quality.keep_good(none).count() == 0
    assert exact.exact_groups(none).count() == exact.drop_exact_copies(none).count() == 0
    assert simhash.near_groups(none).count() == simhash.drop_near_copies(none).count() == 0
    assert mixing.plan_mix(none).count() == mixing.mix(none).count() == 0
    assert sharding.assign_shards(none, ("lang", "source")).count() == 0
