"""Mixing: targets against plain water filling, quotas, repeatability."""

import random
from collections import Counter, defaultdict
from math import comb

import pytest

from parlor.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, place string, row string, cell string"


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        share = sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and rest * weight[s] / share > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in capped else rest * weight[s] / share for s in names}
        capped |= over


def made_rows():
    rng = random.Random(9)
    rows = []
    for source, n in {"a": 900, "B": 8, "é": 60, "c": 200, None: 40, "": 25, "tiny": 1, "mute": 3}.items():
        for _ in range(n):
            words = 0 if source == "mute" else rng.randrange(1, 40)
            rows.append((len(rows), "\n".join(["w"] * words), source, "x", None, "", "y"))
    return rows + [rows[5], rows[5], (None, None, "a", "", "", "", ""), (None, "b c", None, "", "", "", "")]


def test_targets_and_quotas(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.plan(docs, shards=8).collect()
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets, taken, shards = plain_targets(sizes), Counter(), Counter()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert len(r.shards) <= 3 or r.size == 0
        taken[r.source] += r.size * len(r.shards)
        shards.update({s: r.size for s in r.shards})
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 40, source
    assert set(shards) == set(range(8))
    assert sorted(map(repr, found)) == sorted(map(repr, mixing.plan(docs.repartition(3), shards=8).collect()))


def test_mix_repeats_rows_as_planned(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    mixed = mixing.mix(docs, shards=8)
    assert mixed.columns == docs.columns
    planned = Counter()
    for r in mixing.plan(docs, shards=8).collect():
        planned[r.doc_id] += len(r.shards)
    assert Counter(r.doc_id for r in mixed.collect()) == +planned


def test_blocks_split_evenly(spark):
    draws = spark.range(1000).selectExpr("cast(id % 3 as string) source", "id block", "0 pass")
    found = Counter(r.shard for r in mixing._shards(draws, 16, 1).collect())
    assert set(found) == set(range(16)) and set(found.values()) <= {62, 63}


def test_nodes_draw_hypergeometric_quotas(spark):
    nodes = 3000
    quotas = [(node, *of) for node in range(nodes) for of in (("a", 4), (None, 3))]
    halves = mixing.split_quotas(spark.createDataFrame(quotas, "node int, source string, quota long"), 5).collect()
    sums, left, sizes = Counter(), Counter(), Counter()
    for r in halves:
        sums[r.node // 2, r.source] += r.quota
        sizes[r.node] += r.quota
        if r.node % 2 == 0 and r.source == "a":
            left[r.quota] += 1
    assert set(sums.values()) == {4, 3} and len(sums) == 2 * nodes
    assert all(size == (3 if node % 2 else 4) for node, size in sizes.items())
    # The left child draws 4 of 7 blocks, 4 of which are of source a.
    for k in range(1, 5):
        assert left[k] / nodes == pytest.approx(comb(4, k) * comb(3, 4 - k) / comb(7, 4), abs=0.04)


def test_larger_corpora_have_more_blocks_and_shards(spark):
    def scale(words):
        bits = mixing._block_bits(spark.range(1).selectExpr(f"{words}L size"))
        return bits, mixing._shard_count(bits)

    assert scale(0) == scale(10**9) == (10, 64)
    bits, shards = scale(10**13)
    assert 10**13 / 2**bits <= mixing.WORDS_A_BLOCK and 10**13 / shards <= mixing.WORDS_A_SHARD


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.plan(docs).count() == 0 and mixing.mix(docs).count() == 0
