"""Reading the corpus tables and keeping intermediate results in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Most labelled documents a classifier is fitted on: bounds what is broadcast to find them.
MOST_LABELLED = 200_000


def label_sample(labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """At most ``most`` labelled documents (doc_id, label), chosen by a hash of the id.

    Null ids and labels are left out; a document labelled twice takes the higher label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    once = known.groupBy("doc_id").agg(F.max(label).alias(label))
    return once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the table read from there.

    Later steps read the files instead of computing ``df`` again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
