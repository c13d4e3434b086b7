"""Mined negatives equal those of a full comparison; vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from tripmart.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id int, vector string, part int"


def _rows(seed, size=400):
    """Clustered vectors with ties, repeated rows, equal vectors and rows that take no part."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(size):
        c = rnd.choice(centres)
        rows.append((i, [float(np.float32(round(x + rnd.gauss(0, 0.1), 2))) for x in c], rnd.choice([0, 0, 0, 1, 2])))
    rows += rows[10:40] + [(i, rows[i + 1][1], 1) for i in range(40, 60)] + [(1000 + i, rows[7][1], i % 3) for i in range(90)]
    rows += [(2000, None, 1), (2100, [1.0, None], 1), (2200, [math.nan] * 6, 1), (2300, [math.inf] * 6, 1), (2400, [0.5] * 6, None)]
    return rows + [(2500, [], 0), (2600, [0.3, 0.2], 1), (2700, [0.0] * 6, 2), (2800, [0.9] * 7, 5)]


def _expected(rows, step, positives=5, negatives=10, low=30, high=90):
    used = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            used[i] = min(row, used.get(i, row))
    for anchor, (own, v) in used.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, (label, w) in used.items() if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == own][:positives]:
            near = [(i, -n) for n, i, label in scored if label != own and low * -s <= 100 * -n <= high * -s]
            for rank, (i, n) in enumerate(near[:negatives], 1):
                yield anchor, positive, rank, i, -s, n


@pytest.mark.parametrize("seed, tree_rows, pass_components", [(1, 4096, 1 << 20), (2, 40, 60)])
def test_negatives_equal_full_comparison(spark, seed, tree_rows, pass_components, monkeypatch):
    monkeypatch.setattr(H, "LEAF_ROWS", 8)
    monkeypatch.setattr(H, "CHILD_ROWS", 2)
    rows = _rows(seed)
    table = spark.createDataFrame([(*r, 0, "", 1) for r in rows], SCHEMA)
    got = H.hard_negatives(table, 20, tree_rows=tree_rows, pass_components=pass_components)
    expected = sorted(_expected(rows, 20))
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert len(expected) > 500


def test_empty_table_and_labels_without_partners(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    lone = spark.createDataFrame([(0, [1.0], 1, 0, "", 1), (1, [1.0], 2, 0, "", 1)], SCHEMA)
    assert H.hard_negatives(lone).count() == 0


def test_descent_skips_nodes_that_cannot_help():
    rnd = np.random.default_rng(3)
    centres = rnd.normal(0, 300, (40, 8))
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rnd.normal(0, 4, (2000, 8))).astype(np.int64)
    tree = H.CoverTree(np.arange(2000), 1, vectors, float(np.sqrt((vectors**2).sum(axis=1).max())) + 1)
    anchor = vectors[:1]
    scores = vectors @ anchor[0]
    limit = int(np.sort(scores)[1000])
    search = H.Searches(np.array([-1]), anchor, np.array([0]), np.array([-(10**12)]), np.array([limit]), 10)
    seen = []
    verify = search._verify
    search._verify = lambda t, s, rows: (seen.append(len(rows)), verify(t, s, rows))
    search.descend(tree, np.array([0]))
    best = sorted((-int(s), i) for i, s in enumerate(scores) if s <= limit)[:10]
    assert [(-int(s), int(i)) for s, i in zip(search.scores[0], search.found[0])] == best
    assert sum(seen) < 400
