"""Further products for each shopper, learned from what all shoppers viewed, carted and bought.

How much a shopper cares for a product is read from their events with it, a purchase saying more than
a view; repeats count ever less, so that a crawler's many views do not outweigh people. Alternating
least squares, trained by Spark over blocks of shoppers and products, finds a few factors that
explain these interests, and products are ranked by how well their factors match a shopper's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators.block_products import largest_products
from cartlens.operators.dense_ids import Scratch, materialise, with_dense_ids

#: How much one event of each type tells.
WEIGHTS = {"view": 1.0, "cart": 3.0, "purchase": 6.0}
#: Shoppers and products whose factors meet in one task.
BLOCKS = 1 << 15, 1 << 17


def interests(facts: DataFrame) -> DataFrame:
    """How much each shopper cares for each product they had to do with: (user_id, product_id, interest)."""
    weight = F.coalesce(*(F.when(F.col("event_type") == kind, F.lit(w)) for kind, w in WEIGHTS.items()), F.lit(0.0))
    sums = facts.dropna(subset=["user_id", "product_id"]).groupBy("user_id", "product_id").agg(F.sum(weight).alias("total"))
    return sums.where("total > 0").select("user_id", "product_id", F.log1p("total").cast("float").alias("interest"))


@F.arrow_udf(T.BinaryType())
def _bytes(factors: pa.Array) -> pa.Array:
    """Factors as the bytes of single-precision numbers."""
    return pa.array([np.array(x.as_py(), np.float32).tobytes() for x in factors], pa.binary())


def recommend_products(facts: DataFrame, k: int = 10, rank: int = 16, seed: int = 0) -> DataFrame:
    """The ``k`` best further products of each shopper: (user_id, rank, product_id, score).

    Products that the shopper has viewed, carted or bought are left out. Facts without a shopper or
    product are ignored, and a table without any gives an empty result.
    """
    spark = facts.sparkSession
    with Scratch(spark) as scratch:
        known = materialise(interests(facts), "interests", scratch)
        if known.isEmpty():
            return spark.createDataFrame([], "user_id long, rank int, product_id long, score double")
        # The model numbers shoppers and products by integers of 32 bits.
        users = with_dense_ids(known.select("user_id").distinct(), ["user_id"], "user", scratch=scratch)
        products = with_dense_ids(known.select("product_id").distinct(), ["product_id"], "product", scratch=scratch)
        numbered = known.join(users, "user_id").join(products, "product_id")
        numbered = materialise(numbered.select(F.col("user").cast("int"), F.col("product").cast("int"), "interest"), "numbered", scratch)
        # Checkpoints let the training drop the shuffled factors of earlier steps.
        als = ALS(rank=rank, maxIter=8, implicitPrefs=True, alpha=10.0, regParam=0.05, seed=seed, userCol="user", itemCol="product", ratingCol="interest", checkpointInterval=2)
        model = als.fit(numbered)
        shoppers, items = (
            materialise(x.select(F.col("id").cast("long"), _bytes("features").alias("vector")), "factors", scratch)
            for x in (model.userFactors, model.itemFactors)
        )
        # As many products as a shopper knows may have to be left out.
        counts = numbered.groupBy(F.col("user").cast("long").alias("id")).agg(F.count("*").alias("known"))
        best = largest_products(shoppers.join(counts, "id"), items, F.col("known") + k, F.lit(float("-inf")), BLOCKS)
        hits = best.select(F.col("id").alias("user"), F.explode("found").alias("x")).select("user", F.col("x.other").alias("product"), "x.score")
        new = hits.join(numbered.select("user", "product"), ["user", "product"], "left_anti")
        order = Window.partitionBy("user").orderBy(F.desc("score"), "product")
        ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = ranked.join(users, "user").join(products, "product")
        return materialise(named.select("user_id", "rank", "product_id", F.col("score").cast("double")), "recommendations")
