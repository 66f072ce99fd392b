"""Approximate and learned answers checked against exact brute force and held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.operators import sketches
from cartlens.plans import propensity
from cartlens.plans import queries as q


def test_approx_daily_active_users_within_three_percent(spark, sf001):
    clean = q.light_events(spark, sf001).filter("event_time is not null and user_id is not null")
    exact = {r[0]: r[1] for r in clean.groupBy(F.to_date("event_time")).agg(F.countDistinct("user_id")).collect()}
    approx = {r.date: r.active_users for r in q.approx_daily_active_users(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.03 * n for d, n in exact.items())


def test_frequent_items_guarantee_on_skewed_keys(spark):
    # Made-up skewed keys: one key holds a third of the rows, a long tail holds the rest.
    hot = spark.range(30000).select(F.lit(7).cast("long").alias("k"))
    warm = spark.range(3000).select((F.col("id") % 3 + 100).alias("k"))
    tail = spark.range(60000).select((F.col("id") + 1000).alias("k"))
    nulls = spark.range(1500).select(F.lit(None).cast("long").alias("k"))
    df = hot.unionByName(warm).unionByName(tail).unionByName(nulls).repartition(6)
    v = df.count()
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    got = {r.k: r["count"] for r in sketches.frequent_items(df, "k", 0.0075, capacity=500).collect()}
    for key, n in exact.items():
        if n >= 0.01 * v:
            assert key in got
        if n < 0.005 * v:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - v / 501 <= est <= exact[key]


def test_approx_top_viewed_products_guarantee(spark, sf001):
    views = q.light_events(spark, sf001).filter("event_type = 'view'")
    v = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.views for r in q.approx_top_viewed_products(spark, sf001).collect()}
    for key, n in exact.items():
        if n >= 0.01 * v:
            assert key in got
        if n < 0.005 * v:
            assert key not in got
    assert all(abs(got[k] - exact[k]) <= 0.001 * v for k in got)


def test_session_features_stop_at_the_first_purchase(spark):
    rows = [
        (1, "a", "view", 0, 10), (1, "a", "cart", 5, 10), (1, "a", "purchase", 10, 10), (1, "a", "view", 50, 11),
        (2, "b", "view", 0, 10), (2, "b", "view", 20, 12),
        (3, "c", "purchase", 0, 10),
        (4, None, "view", 0, 10), (4, None, "purchase", 1, 10), (4, None, "cart", 2, 10),
    ]
    facts = spark.createDataFrame(rows, "user_id long, user_session string, event_type string, minute int, product_id long")
    facts = facts.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, minute, 0) AS event_time")
    got = {r.user_id: r for r in propensity.session_features(facts).collect()}
    seen = {k: (r.views, r.carts, r.products, round(math.expm1(r.log_minutes)), r.label) for k, r in got.items()}
    assert seen == {1: (1, 1, 1, 5, 1.0), 2: (2, 0, 2, 20, 0.0), 3: (0, 0, 0, 0, 1.0), 4: (1, 0, 1, 0, 1.0)}
    assert got[1].last_event_at.minute == 50


def test_propensity_learns_from_earlier_sessions_for_later_ones(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    # Made-up sessions, one an hour: three in four with a cart end in a purchase, one in ten without.
    random, rows = np.random.default_rng(5), []
    for n in range(600):
        carted = random.random() < 0.5
        kinds = ["view"] * int(random.integers(1, 5)) + ["cart"] * carted
        kinds += ["purchase"] * (random.random() < (0.75 if carted else 0.1))
        rows += [(n, f"s{n}", kind, n * 60 + k, k) for k, kind in enumerate(kinds)]
    facts = spark.createDataFrame(rows, "user_id long, user_session string, event_type string, minute int, product_id long")
    facts = facts.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, minute, 0) AS event_time")
    sessions = propensity.session_features(facts)
    model = propensity.train(sessions.where("user_id < 300"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(sessions.where("user_id >= 300"))
    )
    assert auc > 0.75


def test_propensity_of_held_out_visits(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from cartlens.sources import tables

    visits = propensity.session_features(tables.read_visit_events(spark, sf001))
    half = F.pmod(F.xxhash64("user_session"), F.lit(2)) == 0
    scored = propensity.train(visits.where(half)).transform(visits.where(~half))
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored) > 0.8


def test_propensity_without_events_is_empty(spark, sf001):
    events = spark.read.parquet(f"{sf001}/visit_events.parquet")
    none = propensity.session_purchase_propensity(events.limit(0))
    assert none.count() == 0 and none.columns[-1] == "purchase_probability"


def test_propensity_scores_are_probabilities(spark, sf001):
    out = q.session_purchase_propensity(spark, sf001)
    probs = [r.purchase_probability for r in out.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_propensity_result_reads_stored_sessions(spark, sf001):
    from cartlens.sources import tables

    scored = propensity.session_purchase_propensity(tables.read_visit_events(spark, sf001))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan and scored.count() > 0
