"""The load audit trail and insert-only dimension merges.

The run log is append-only: an attempt writes a 'running' record when it starts and a
'success' or 'failed' record when it ends. The current state of an attempt is its latest
record, so no record is ever updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"

# Order of an attempt's records: the end record supersedes the start record.
STAGE_START = 0
STAGE_END = 1

LOG_COLUMNS = (
    "run_id",
    "source_file",
    "run_started_at",
    "run_ended_at",
    "rows_extracted",
    "rows_dropped",
    "rows_loaded",
    "status",
    "error_message",
)


def current_runs(log_records: DataFrame) -> DataFrame:
    """One row per run id: its latest record (records carry a ``stage`` column when appended)."""
    if "stage" not in log_records.columns:
        return log_records.select(*LOG_COLUMNS)
    latest = log_records.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in LOG_COLUMNS if c != "run_id"]), F.col("stage")).alias("r")
    )
    return latest.select("run_id", *[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS if c != "run_id"])


def files_to_load(candidates: DataFrame, runs: DataFrame, force: bool = False) -> DataFrame:
    """Candidate files still to load: no successful run of exactly that name, unless forced.

    ``candidates`` has a ``source_file`` column; ``runs`` is the current run log.
    """
    files = candidates.select("source_file").distinct()
    per_file = runs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "run_id").alias("last_status"),
        F.count_if(F.col("status") == SUCCESS).alias("_successes"),
    )
    joined = files.join(per_file, "source_file", "left")
    if not force:
        joined = joined.filter(F.coalesce(F.col("_successes"), F.lit(0)) == 0)
    return joined.select(
        "source_file", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"
    )


def latest_run_per_file(runs: DataFrame) -> DataFrame:
    """Per file: its latest attempt's state, attempt and success counts, and hanging runs."""
    latest = F.max_by(F.struct("run_id", "status", "run_started_at", "run_ended_at", "rows_loaded"), "run_id")
    grouped = runs.groupBy("source_file").agg(
        latest.alias("r"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == SUCCESS).alias("successes"),
        F.count_if((F.col("status") == RUNNING) & F.col("run_ended_at").isNull()).alias("hanging"),
    )
    return grouped.select(
        "source_file",
        F.col("r.run_id").alias("latest_run_id"),
        F.col("r.status").alias("status"),
        F.col("r.run_started_at").alias("run_started_at"),
        F.col("r.run_ended_at").alias("run_ended_at"),
        F.col("r.rows_loaded").alias("rows_loaded"),
        "attempts",
        "successes",
        "hanging",
    )


def unseen_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key the stored table lacks; stored rows are never replaced."""
    return incoming.join(stored.select(key).distinct(), on=key, how="left_anti")


def insert_only_merge(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """The stored table plus the unseen incoming rows, stored columns first."""
    cols = stored.columns
    return stored.unionByName(unseen_rows(incoming, stored, key).select(*cols))


class MissingParentError(ValueError):
    """New rows reference parent keys that exist neither stored nor among the new parents."""


def require_parents(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str, what: str) -> None:
    """Raise when any non-NULL ``child_key`` of ``children`` has no parent row.

    Only a handful of offending keys (at most five) are fetched for the message.
    """
    missing = children.filter(F.col(child_key).isNotNull()).join(
        parents.select(F.col(parent_key).alias(child_key)).distinct(), on=child_key, how="left_anti"
    )
    sample = [r[0] for r in missing.select(child_key).distinct().limit(5).collect()]
    if sample:
        raise MissingParentError(f"{what}: no parent for {child_key} in {sample}")


def load_throughput(runs: DataFrame) -> DataFrame:
    """Per file: successful loads, their total duration and rows loaded per second.

    Runs without an end time or with a zero duration add rows but no seconds.
    """
    ok = runs.filter((F.col("status") == SUCCESS) & F.col("run_ended_at").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("run_started_at"), F.col("run_ended_at"))
    per_file = ok.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum(seconds).cast("long").alias("load_seconds"),
        F.sum("rows_loaded").cast("long").alias("rows_loaded"),
    )
    return per_file.withColumn(
        "rows_per_second",
        F.round(F.try_divide(F.col("rows_loaded").cast("double"), F.col("load_seconds").cast("double")), 2),
    )
