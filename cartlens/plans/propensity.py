"""Purchase propensity of open sessions, learned from past sessions' behaviour.

Sessions come from a star's facts. Past sessions (last event before ``cutoff``) are labelled
by whether they contain a purchase; open sessions (active at or after ``cutoff``, no purchase
yet) are scored. The features describe browsing before any purchase (views, carts, distinct
products, length), and the model is Spark MLlib's logistic regression, trained and applied as
distributed jobs over one row per session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.dense_ids import materialise

FEATURES = ("log_views", "log_carts", "has_cart", "log_products", "log_minutes")
#: Parts that the events of one session are spread over when they meet its purchase time.
SPREAD = 16


def session_features(facts: DataFrame) -> DataFrame:
    """One row per session: browsing before any purchase, last activity and whether it purchased.

    What follows a session's first purchase tells that there was one, and open sessions have no
    such events, so ``views``, ``carts``, ``products`` and the length leave it out.
    """
    bought = facts.where(F.col("event_type") == "purchase").groupBy("user_id", "user_session").agg(
        F.min("event_time").alias("bought_at")
    )
    # Each purchase time is repeated, so that the events of a very long session spread over tasks.
    bought = bought.select(
        F.col("user_id").alias("buyer"), F.col("user_session").alias("bought_in"), "bought_at",
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"),
    )
    same = F.col("user_id").eqNullSafe(F.col("buyer")) & F.col("user_session").eqNullSafe(F.col("bought_in"))
    events = facts.select("user_id", "user_session", "event_type", "event_time", "product_id").withColumn(
        "part", F.pmod(F.xxhash64("event_time", "product_id"), F.lit(SPREAD)).cast("int")
    ).join(bought, same & (F.col("part") == F.col("share")), "left")

    t = F.col("event_type")
    browsing = F.col("bought_at").isNull() | (F.col("event_time") < F.col("bought_at"))
    s = events.groupBy("user_id", "user_session").agg(
        F.count_if(browsing & (t == "view")).alias("views"),
        F.count_if(browsing & (t == "cart")).alias("carts"),
        F.count_if(t == "purchase").alias("purchases"),
        F.count_distinct(F.when(browsing, F.col("product_id"))).alias("products"),
        F.min("event_time").alias("started_at"),
        F.max(F.when(browsing, F.col("event_time"))).alias("browsed_until"),
        F.max("event_time").alias("last_event_at"),
    )
    minutes = F.timestamp_diff("SECOND", F.col("started_at"), F.col("browsed_until")) / 60.0
    return s.withColumns(
        {
            "log_views": F.log1p("views"),
            "log_carts": F.log1p("carts"),
            "has_cart": (F.col("carts") > 0).cast("double"),
            "log_products": F.log1p("products"),
            "log_minutes": F.log1p(F.greatest(minutes, F.lit(0.0))),
            "label": (F.col("purchases") > 0).cast("double"),
        }
    )


def default_cutoff(facts: DataFrame, horizon_days: int = 7):
    """The newest event time minus the horizon: sessions active after it count as open."""
    newest = facts.agg(F.max("event_time")).first()[0]
    return None if newest is None else newest - timedelta(days=horizon_days)


def train(past: DataFrame, reg: float = 0.01):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[assembler, scaler, model]).fit(past)


def score(model, sessions: DataFrame) -> DataFrame:
    scored = model.transform(sessions)
    return scored.withColumn("purchase_probability", vector_to_array("probability")[1])


def session_purchase_propensity(facts: DataFrame, cutoff=None, horizon_days: int = 7) -> DataFrame:
    """Open sessions with their purchase probability, most likely first; none without events."""
    cutoff = cutoff or default_cutoff(facts, horizon_days)
    sessions = session_features(facts.filter(F.col("event_time").isNotNull()))
    result = ("user_id", "user_session", "views", "carts", "products", "last_event_at", "purchase_probability")
    if cutoff is None:
        return sessions.withColumn("purchase_probability", F.lit(None).cast("double")).select(*result)
    # The cutoff travels as wall-clock text, so no session time zone can shift it.
    boundary = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    # Training reads the sessions several times, and the result reads them once more.
    sessions = materialise(sessions, "sessions")
    past = sessions.filter(F.col("last_event_at") < boundary)
    open_sessions = sessions.filter((F.col("last_event_at") >= boundary) & (F.col("purchases") == 0))
    model = train(past)
    return score(model, open_sessions).select(*result).orderBy(F.desc("purchase_probability"), "user_id", "user_session")
