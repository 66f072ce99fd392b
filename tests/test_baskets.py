"""Co-occurrence counts against counting every basket in Python. Baskets are made up for the test."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartlens.operators import baskets


@pytest.mark.parametrize("part", [3, 500])
def test_pairs_match_counting(spark, part):
    random = np.random.default_rng(10)
    rows = [(int(b), int(i)) for b in range(40) for i in random.integers(0, 30, random.integers(1, 8))]
    rows += [(99, i) for i in range(30)] + [(98, None), (98, 1)]
    held = {}
    for basket, item in rows:
        if item is not None:
            held.setdefault(basket, set()).add(item)
    pairs = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    total = Counter(item for items in held.values() for item in items)
    found = baskets.pair_counts(spark.createDataFrame(rows, "basket long, item long"), ["basket"], "item", part)
    assert sorted(map(tuple, found.collect())) == sorted((a, b, n, total[a], total[b]) for (a, b), n in pairs.items())
