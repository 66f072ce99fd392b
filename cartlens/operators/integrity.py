"""Constraint checks as Spark jobs: primary keys, foreign keys and row rules.

Parquet tables enforce no constraints, so the star's keys and rules are verified by
aggregation and anti-joins before data is published. Each check returns the violations
(empty when the constraint holds); only small aggregates are produced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.quality import VALID_EVENT_TYPES


def key_text(c: Column, is_time: bool) -> Column:
    """A key value as text: decimal digits for integers, 'yyyy-MM-dd HH:mm:ss' for times."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss") if is_time else c.cast("string")


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    is_time = str(df.schema[key].dataType).startswith("Timestamp")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.filter(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        key_text(F.col(key), is_time).alias("key_value"),
        "occurrences",
    )


def unique_key_report(checks: Iterable[tuple[DataFrame, str, str]]) -> DataFrame:
    """Union of ``key_violations`` over (table DataFrame, table name, key column) triples."""
    parts = [key_violations(df, name, key) for df, name, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows hold each."""
    parents = parent.select(F.col(parent_key).alias("_parent")).distinct()
    values = child.filter(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("child_rows"))
    missing = values.join(parents, values[child_key] == parents["_parent"], "left_anti")
    return missing.select(
        F.lit(relation).alias("relation"), F.col(child_key).cast("long").alias("key_value"), "child_rows"
    )


def foreign_key_report(checks: Iterable[tuple[DataFrame, str, DataFrame, str, str]]) -> DataFrame:
    parts = [orphan_references(*c) for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Row rules of the fact table, in report order: rule name and its violation predicate.
def fact_row_rules() -> list[tuple[str, Column]]:
    t = F.col("event_type")
    return [
        ("date_key_null", F.col("date_key").isNull()),
        ("event_time_null", F.col("event_time").isNull()),
        ("event_type_null", t.isNull()),
        ("product_id_null", F.col("product_id").isNull()),
        ("user_id_null", F.col("user_id").isNull()),
        ("user_session_null", F.col("user_session").isNull()),
        ("price_null", F.col("price").isNull()),
        ("event_type_invalid", t.isNotNull() & ~t.isin(*VALID_EVENT_TYPES)),
        ("price_negative", F.coalesce(F.col("price") < 0, F.lit(False))),
    ]


def row_constraint_report(facts: DataFrame) -> DataFrame:
    """One row per fact rule: violations and the earliest violating row by file and line.

    A hash aggregate per file counts each rule's violations and finds its first violating
    line; a second aggregate over those per-file rows (one per file) picks the earliest file.
    The nine results are then unpacked from that single row.
    """
    rules = fact_row_rules()
    per_file = facts.groupBy("source_file").agg(
        *[F.count_if(cond).alias(f"n{i}") for i, (_, cond) in enumerate(rules)],
        *[F.min(F.when(cond, F.col("line_no"))).alias(f"l{i}") for i, (_, cond) in enumerate(rules)],
    )
    aggs = []
    for i in range(len(rules)):
        first = F.when(F.col(f"l{i}").isNotNull(), F.struct(F.col("source_file"), F.col(f"l{i}").alias("line_no")))
        aggs.append(F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("long").alias(f"n{i}"))
        aggs.append(F.min(first).alias(f"p{i}"))
    one = per_file.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"n{i}").alias("violations"),
                F.col(f"p{i}.source_file").alias("first_file"),
                F.col(f"p{i}.line_no").alias("first_line_no"),
            )
            for i, (name, _) in enumerate(rules)
        ]
    )
    return one.select(F.inline(rows))
