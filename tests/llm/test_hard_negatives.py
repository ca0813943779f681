"""Hard negatives against scoring every pair in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import hard_negatives

VECTORS = "vec_id long, label int, v array<long>, shard string"


def brute(rows, anchors):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    width = max(len(r[2]) for r in rows)
    points = np.array([list(r[2]) + [0] * (width - len(r[2])) for r in rows], object)
    found = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = points @ points[a]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:5], 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize(("shard_rows", "block_anchors"), [(16_384, 1024), (50, 7)])
def test_negatives_match_all_pairs(spark, monkeypatch, shard_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    pick = np.random.default_rng(4)
    points = pick.integers(-90, 90, (300, 11)) + pick.integers(0, 200, 11)
    points[200:240] = points[0]  # copies: ties in every list
    rows = [(int(i), int(pick.integers(0, 3)), [int(x) for x in p], "clash") for i, p in enumerate(points)]
    rows[5] = (5, 1, [3, -4], "short")
    rows[6] = (6, 1, [10**9] * 11, "large")
    odd = [(None, 1, [1], ""), (900, None, [1], ""), (901, 1, None, ""), rows[7], rows[7]]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    found = hard_negatives.mine_hard_negatives(vectors, vectors.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == brute(rows, range(0, 1000, 10))


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0
    alone = spark.createDataFrame([(1, 1, [1], ""), (2, 2, [], "")], VECTORS)
    assert hard_negatives.mine_hard_negatives(alone, alone).count() == 0
