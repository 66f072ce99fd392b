"""Recommendations on shoppers whose tastes are known. All events are made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cartlens.plans import recommend

FACTS = "user_id long, product_id long, event_type string"


def test_recommendations_beat_the_popularity_list(spark):
    random, rows, held = np.random.default_rng(12), [], {}
    for user in range(240):
        # Each shopper likes one of six kinds of product, and everyone looks at the bestsellers.
        liked = random.permutation(30)[:12] + 100 * (1 + user % 6)
        rows += [(user, int(p), "purchase" if i < 3 else "view") for i, p in enumerate(liked[:9])]
        rows += [(user, int(p), "view") for p in random.permutation(12)[:6]]
        held[user] = set(liked[9:].tolist())
    rows += [(999, p, "view") for kind in range(7) for p in range(100 * kind, 100 * kind + 30)]
    found = {}
    result = recommend.recommend_products(spark.createDataFrame(rows, FACTS), 10)
    for r in result.collect():
        found.setdefault(r.user_id, {})[r.rank] = r.product_id
    popular = [p for p, _ in Counter(p for _, p, _ in rows).most_common(10)]
    hits = np.mean([len(held[u] & set(found[u].values())) for u in held])
    assert hits > 3 * np.mean([len(held[u] & set(popular)) for u in held]) and hits > 1
    known = {(u, p) for u, p, _ in rows}
    assert all(sorted(found[u]) == list(range(1, 11)) for u in held)
    assert not any((u, p) in known for u, ranks in found.items() for p in ranks.values())


def test_no_events_give_no_recommendations(spark):
    assert recommend.recommend_products(spark.createDataFrame([(None, 1, "view")], FACTS)).count() == 0


def test_shoppers_who_know_most_products_get_further_ones(spark):
    rows = [(1, p, "view") for p in range(150)] + [(2 + p % 9, p, "view") for p in range(165)]
    found = recommend.recommend_products(spark.createDataFrame(rows, FACTS), 10).where("user_id = 1").collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 11)) and all(r.product_id >= 150 for r in found)
