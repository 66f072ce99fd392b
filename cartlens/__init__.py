"""cartlens: clickstream analytics for an e-commerce shop, built on Spark DataFrames.

The library reads raw event exports, judges them by data-quality rules, models them as
star schemas, loads them incrementally with an audit trail, and answers revenue, funnel,
conversion, session and activity questions. Every job is a DataFrame plan that Spark
partitions and shuffles; nothing passes whole through the driver.
"""

__all__ = ["config", "schemas"]
