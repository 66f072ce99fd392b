"""Strict quality judgement of the raw feed.

Each of the five rules is judged on all rows independently, so one row can raise several
flags. The repeat rule looks at source order (``source_file`` then ``line_no``): a row is a
repeat when an earlier row has the same event key, whatever that earlier row's own flags.

Repeats are found without a window over the key: the first position of every key is a
grouped ``min`` (partially aggregated before the shuffle, so a key that holds a third of all
rows costs one partial row per task). Rows are matched to it on key and position together, which
spreads the rows of one key over all tasks. Jobs that store facts let both meet in blocks of the
source order instead, where rows that pass are numbered as well. Where the first position itself is wanted, the keys that repeat are
copied to a few salts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import quality as Q
from cartlens.operators import positions
from cartlens.schemas import EVENT_COLUMNS, EVENT_KEY, POSITION_COLUMNS

# Parts that the rows of one repeating key are split into when they meet its first position.
SALTS = 32
# Lines of a file that form one block, as a power of two.
BLOCK_BITS = 16
# Where a row that passes stands: its block, and its number among those of the block.
PLACE_COLUMNS = ("_block", "_no")

FLAG_COLUMNS = ("null_critical", "invalid_event_type", "bad_price", "out_of_range_timestamp", "duplicate")


def _position() -> Column:
    return F.struct(F.col("source_file"), F.col("line_no"))


def _event_key(scope: Sequence[str] = ()) -> Column:
    """The event key as one struct value; struct equality treats NULL fields as equal."""
    return F.struct(*[F.col(k) for k in list(scope) + list(EVENT_KEY)])


def _with_first(rows: DataFrame, position: str, first: str) -> DataFrame:
    """Rows whose key repeats, with the least ``position`` of the key as ``first``."""
    firsts = rows.groupBy("_key").agg(F.min(position).alias(first), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    salted = firsts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", F.pmod(F.xxhash64("source_file", "line_no"), F.lit(SALTS)).cast("int")).join(
        salted, ["_key", "_salt"]
    )


def flag_rows(
    events: DataFrame, rules: Q.QualityRules = Q.QualityRules(), scope: Sequence[str] = (), places: bool = False
) -> DataFrame:
    """Every row with its five boolean flags; ``scope`` limits repeat search (e.g. per file).

    With ``places``, rows also have the ``PLACE_COLUMNS`` from which ``strict_star`` numbers facts.
    """
    located, _ = positions.with_position(events)
    keyed = located.withColumn("_key", _event_key(scope))
    firsts = keyed.groupBy("_key").agg(F.min("_pos").alias("_pos"))
    if places:
        marks = firsts.select("_pos", F.hash("_key").alias("_hash"), F.lit(True).alias("_first"))
        met = located.unionByName(marks, allowMissingColumns=True).withColumn("_block", F.shiftright("_pos", BLOCK_BITS)).repartition("_block")
        met = met.withColumn("_hash", F.coalesce("_hash", F.hash(_event_key(scope))))
        is_first = F.max("_first").over(Window.partitionBy("_block", "_pos", "_hash"))
        judged = met.withColumn("_is_first", is_first).filter(F.col("_first").isNull())
    else:
        # About one first position per row is never worth broadcasting; a sort-merge join spills.
        judged = keyed.join(firsts.withColumn("_is_first", F.lit(True)).hint("merge"), ["_key", "_pos"], "left")
    flagged = judged.withColumns(
        {
            "null_critical": Q.null_critical(),
            "invalid_event_type": Q.invalid_event_type(rules),
            "bad_price": Q.bad_price(rules),
            "out_of_range_timestamp": Q.out_of_range_timestamp(rules),
            "duplicate": F.col("_is_first").isNull(),
        }
    )
    if places:
        so_far = Window.partitionBy("_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        flagged = flagged.withColumn("_no", F.count_if(~any_flag()).over(so_far))
    return flagged.drop("_key", "_hash", "_pos", "_first", "_is_first")


def any_flag() -> Column:
    out = F.col(FLAG_COLUMNS[0])
    for c in FLAG_COLUMNS[1:]:
        out = out | F.col(c)
    return out


def flag_table(flagged: DataFrame) -> DataFrame:
    """Position and flags only."""
    return flagged.select(*POSITION_COLUMNS, *FLAG_COLUMNS)


def clean_strict(flagged: DataFrame) -> DataFrame:
    """Rows raising no flag, with position and event columns unchanged, and their places if known."""
    places = [c for c in PLACE_COLUMNS if c in flagged.columns]
    return flagged.filter(~any_flag()).select(*POSITION_COLUMNS, *EVENT_COLUMNS, *places)


def quarantine(flagged: DataFrame) -> DataFrame:
    """Rows raising any flag, with the names of the rules they broke, in report order."""
    reasons = F.filter(
        F.array(*[F.when(F.col(c), F.lit(n)) for c, n in zip(FLAG_COLUMNS, Q.FLAG_NAMES)]),
        lambda x: x.isNotNull(),
    )
    return flagged.filter(any_flag()).select(*POSITION_COLUMNS, *EVENT_COLUMNS, reasons.alias("reasons"))


def _report_aggregates() -> list[Column]:
    total = F.count(F.lit(1))
    dropped = F.count_if(any_flag())
    return [
        total.alias("total_rows_processed"),
        dropped.alias("rows_dropped"),
        (total - dropped).alias("rows_passed"),
        *[F.count_if(F.col(c)).alias(n) for c, n in zip(FLAG_COLUMNS, Q.FLAG_NAMES)],
    ]


def _with_pass_rate(df: DataFrame) -> DataFrame:
    rate = F.try_divide(F.col("rows_passed").cast("double") * 100.0, F.col("total_rows_processed").cast("double"))
    df = df.withColumn("pass_rate_pct", F.coalesce(F.bround(rate, 2), F.lit(0.0)))
    lead = [c for c in df.columns if c not in _MEASURES]
    return df.select(*lead, *_MEASURES)


_MEASURES = (
    "total_rows_processed",
    "rows_dropped",
    "rows_passed",
    "pass_rate_pct",
    *Q.FLAG_NAMES,
)


def quality_report(flagged: DataFrame) -> DataFrame:
    """One row: processed, dropped, passed, pass rate (half-even, 0 for no rows), flag counts."""
    return _with_pass_rate(flagged.agg(*_report_aggregates()))


def quality_report_by(flagged: DataFrame, *group: str) -> DataFrame:
    """The quality report per group (e.g. per source file)."""
    return _with_pass_rate(flagged.groupBy(*group).agg(*_report_aggregates()))


def quality_report_from_keys(
    events: DataFrame, rules: Q.QualityRules = Q.QualityRules(), group: Sequence[str] = ()
) -> DataFrame:
    """The quality report (per ``group``, e.g. per file, with repeats judged within it)
    without flagging rows one by one.

    Per event key, one hash aggregate counts the rows, the rows raising any other flag, and
    notes whether the key's first row is otherwise clean: only that row can pass, so every
    measure follows from these counts. Only partial aggregates are shuffled, never rows.
    """
    located, _ = positions.with_position(events)
    other = Q.null_critical() | Q.invalid_event_type(rules) | Q.bad_price(rules) | Q.out_of_range_timestamp(rules)
    per_key = located.groupBy(*group, _event_key(group).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(other).alias("_n_other"),
        F.min_by(other, F.col("_pos")).alias("_first_other"),
        F.count_if(Q.null_critical()).alias("_c0"),
        F.count_if(Q.invalid_event_type(rules)).alias("_c1"),
        F.count_if(Q.bad_price(rules)).alias("_c2"),
        F.count_if(Q.out_of_range_timestamp(rules)).alias("_c3"),
    )
    passed = F.when(~F.col("_first_other"), F.lit(1)).otherwise(F.lit(0))
    total = F.sum("_n").cast("long")
    summed = per_key.groupBy(*group).agg(
        total.alias("total_rows_processed"),
        (total - F.sum(passed)).cast("long").alias("rows_dropped"),
        F.sum(passed).cast("long").alias("rows_passed"),
        *[F.sum(f"_c{i}").cast("long").alias(n) for i, n in enumerate(Q.FLAG_NAMES[:4])],
        F.sum(F.col("_n") - 1).cast("long").alias("duplicate_events"),
    )
    if not group:
        # A global aggregate over no rows still yields one row, with NULL sums.
        summed = summed.select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in summed.columns])
    return _with_pass_rate(summed)


def duplicate_rows(events: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row's key, each with the position of the key's first row."""
    located, files = positions.with_position(events.select(*POSITION_COLUMNS, *EVENT_KEY))
    repeats = _with_first(located.withColumn("_key", _event_key()), "_pos", "_first").filter(F.col("_pos") != F.col("_first"))
    decoded = positions.decode("_first", files, "first_file", "first_line_no", repeats)
    return decoded.select("source_file", "line_no", "first_file", "first_line_no")


def cross_file_duplicates(events: DataFrame) -> DataFrame:
    """Rows whose key already occurs in an earlier file (by name), with that first file.

    The earliest file per key is a ``min`` over file ordinals (a hash aggregate of longs),
    decoded back to a name through the one-row-per-file table.
    """
    located, files = positions.with_position(events.select(*POSITION_COLUMNS, *EVENT_KEY))
    keyed = located.select(
        "source_file", "line_no", _event_key().alias("_key"),
        F.shiftright(F.col("_pos"), positions.LINE_BITS).alias("_ord"),
    )
    later = _with_first(keyed, "_ord", "_first_ord").filter(F.col("_ord") > F.col("_first_ord"))
    names = files.select(F.col("_file_ord").alias("_first_ord"), F.col("source_file").alias("first_file"))
    return later.join(names, "_first_ord").select("source_file", "line_no", "first_file")
