"""Cheapest paths against trying every path."""

import random
from itertools import permutations

from fareclock.plans.network import cheapest_paths


def test_cheapest_paths_equal_all_paths_tried(spark):
    rng = random.Random(4)
    places = "ABCDEFG"
    weights = {(a, b): float(rng.randint(1, 30)) for a in places for b in places if rng.random() < 0.5}
    want = {}
    for legs in (1, 2, 3):
        for path in permutations(places, legs + 1):
            steps = list(zip(path, path[1:]))
            if all(s in weights for s in steps):
                ends = path[0], path[-1]
                want[ends] = min(want.get(ends, (1e9, 0)), (sum(weights[s] for s in steps), legs))
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "origin string, destination string, weight double")
    got = {(r.origin, r.destination): (r.total_price, r.legs) for r in cheapest_paths(edges).collect()}
    assert got == want
