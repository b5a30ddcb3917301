"""Hard negatives against brute force."""

import numpy as np
import pytest

from fareclock.llm import negatives

SCHEMA = "id long, label int, vector array<long>, score double"


def brute_force(rows, anchor, positives=5, found=10, percent=(30, 90)):
    rows = {(i, t, tuple(v)) for i, t, v, _ in rows if None not in (i, t, v)}
    for own, label, x in rows:
        if not anchor(own):
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, t) for i, t, y in rows if i != own)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(i, s) for s, i, t in scored if t != label and percent[0] * -top <= -100 * s <= percent[1] * -top]
            yield from ((own, positive, rank, i, -top, -s) for rank, (i, s) in enumerate(near[:found], 1))


@pytest.mark.parametrize("spread", [3, 60])
def test_same_as_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    middles = rng.integers(-spread, spread + 1, (6, 8))
    rows = [(i, int(rng.integers(4)), (middles[i % 6] + rng.integers(-2, 3, 8)).tolist(), 0.5) for i in range(600)]
    rows += [(600, None, [1] * 8, 0.0), (601, 1, None, 0.0), (None, 1, [9] * 8, 0.0), (602, 9, [0] * 8, 0.0), (603, 1, [7, 7], 0.0)]
    # Equal vectors under other ids make ties, and some rows stand twice.
    rows += [(700 + i, rows[i][1] if i % 2 else 3, rows[i][2], 0.0) for i in range(60)] + rows[:40]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 25 = 0", tree_rows=150)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows, lambda i: i % 25 == 0))


def test_trees_cover_their_rows():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 3))
    tree = negatives.build_tree(np.arange(700), np.zeros(700, int), x)
    assert sorted(tree.ids) == list(range(700)) and np.array_equal(tree.vectors, x[tree.ids])
    for first, last, centre, radius in zip(tree.first, tree.last, tree.centre, tree.radius):
        assert np.linalg.norm(tree.vectors[first:last] - centre, axis=1).max() <= radius + 1e-9


def test_empty_tables_and_lone_rows(spark):
    for rows in ([], [(0, 1, [1], 0.0)], [(0, 1, [1], 0.0), (1, 1, [2], 0.0)]):
        assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id = 0").collect() == []
