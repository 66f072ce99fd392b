"""Which products are bought together: co-occurrence counts over baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a basket that meet in one task; larger baskets are split into parts of about this size.
PART = 500
#: Copies of what is known of a large basket, so that its items need not come to one task for it.
COPIES = 32


def pair_counts(items: DataFrame, basket: list[str], item: str, part: int = PART) -> DataFrame:
    """For every two items that share a basket: (a, b, baskets, baskets_a, baskets_b), a < b.

    An item counts once for each basket it is in, however often it stands there. A basket of more than
    ``part`` items is dealt into parts, and every two parts meet on their own, so the pairs of a very
    large basket are spread over many tasks. Rows without an item are left out.
    """
    once = items.where(F.col(item).isNotNull()).select(F.struct(*basket).alias("basket"), F.col(item).alias("item")).distinct()
    # Only large baskets have more than one part; a few copies of each keep them spread over tasks here too.
    large = once.groupBy("basket").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where("parts > 1")
    copies = large.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    dealt = once.withColumn("copy", F.pmod(F.xxhash64("item"), F.lit(COPIES)).cast("int")).join(copies, ["basket", "copy"], "left")
    parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.select("basket", "item", parts.alias("parts"), F.pmod(F.hash("item"), parts).alias("part"))
    # Each two parts have a meeting of their own, and so has each part with itself.
    low = dealt.select("basket", F.col("item").alias("x"), F.col("part").alias("low"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("high"))
    high = dealt.select("basket", F.col("item").alias("y"), F.explode(F.sequence(F.lit(0), "part")).alias("low"), F.col("part").alias("high"))
    met = low.join(high, ["basket", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
    pairs = met.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("baskets"))
    totals = once.groupBy("item").agg(F.count("*").alias("n"))
    of_a, of_b = (totals.select(F.col("item").alias(c), F.col("n").alias(f"baskets_{c}")) for c in "ab")
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "baskets", "baskets_a", "baskets_b")
