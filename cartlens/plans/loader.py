"""Incremental, all-or-nothing loading of event files into the strict star warehouse.

Files are taken in ascending name order. A file with a successful run is skipped unless
forced. All other files are loaded in one batch of Spark jobs, each cleaned on its own by the
strict rules (repeats judged within the file) and modelled as the strict star:

* every attempt gets the next run id (in file-name order) and appends a 'running' record;
* a file is refused when one of its facts names a product that is neither stored, nor its
  own, nor inserted by an earlier successful file (a small fixpoint over the missing
  products settles chains of such dependencies);
* new dimension rows (unseen keys only, from the earliest successful file holding them;
  stored rows never change), the facts and the quality reports are written under
  ``run_id=<n>`` folders, which readers ignore until the run commits;
* just before the commit, the new dimension keys are looked up once more: if another load has
  stored one of them meanwhile, the attempts fail instead of repeating it;
* the 'success' records are the commit: from then on readers see the runs' dimension rows,
  and each file's facts from its latest successful run only, so a forced reload replaces the
  file's earlier facts;
* on any error every attempt logs 'failed' with zero counts and the error; nothing written
  becomes visible, and a retry starts cleanly.

Facts are stored with their number within their file. Readers add how many facts the files loaded
before it hold, so event ids run from 1 without gaps, also after a file was loaded again. The
driver handles only the run ids, counts and log records.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens import schemas
from cartlens.functions.quality import QualityRules
from cartlens.operators import quality, runlog, strict_star
from cartlens.operators.dense_ids import Scratch, materialise
from cartlens.sources import csv_records
from cartlens.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

LOG_RECORD = T.StructType(schemas.PIPELINE_LOG.fields + [T.StructField("stage", T.IntegerType(), False)])

SEED_RUN = 0  # run id of rows adopted from an earlier warehouse


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _wall_clock(t: datetime):
    """A UTC wall-clock literal that no session time zone can shift."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass
class StarWarehouse:
    """The strict star's storage layout inside a ``Warehouse``."""

    wh: Warehouse
    max_records_per_file: int | None = None  # caps rows per written file (file size, not data)

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def initialise(self) -> None:
        """Create missing tables, empty, with their fixed schemas."""
        for name, schema in _STORED.items():
            self.wh.create_if_missing(name, schema)

    def adopt(self, categories: DataFrame, products: DataFrame, runs: DataFrame) -> None:
        """Take over dimensions and a run log left by an earlier loader (as committed state)."""
        seed = F.lit(SEED_RUN).cast("int").alias("run_id")
        self.wh.write(categories.select(*schemas.DIM_CATEGORY.fieldNames(), seed), "dim_category", "append", ["run_id"])
        self.wh.write(products.select(*schemas.DIM_PRODUCT.fieldNames(), seed), "dim_product", "append", ["run_id"])
        log = runs.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PIPELINE_LOG.fields], F.lit(runlog.STAGE_END).alias("stage"))
        self.wh.write(log, "pipeline_log", "append")

    # -- reading committed state -------------------------------------------------------------

    def log_records(self) -> DataFrame:
        return self.wh.read("pipeline_log", LOG_RECORD)

    def runs(self) -> DataFrame:
        return runlog.current_runs(self.log_records())

    def committed_runs(self) -> DataFrame:
        ok = self.runs().filter(F.col("status") == runlog.SUCCESS).select(F.col("run_id").cast("int").alias("run_id"))
        seed = self.spark.range(1).select(F.lit(SEED_RUN).cast("int").alias("run_id"))
        return ok.unionByName(seed)

    def visible(self, table: str) -> DataFrame:
        """The committed rows of a table; of a file loaded several times, the last load's facts."""
        rows = self.wh.read(table, _STORED[table])
        if table == "fact_events":
            offsets = self.first_event_ids()
            ids = (F.col("event_no") + F.col("_first") - 1).alias("event_id")
            return rows.join(offsets, "run_id").select(ids, *[c for c in rows.columns if c != "event_no"])
        return rows.join(self.committed_runs(), "run_id", "left_semi")

    def first_event_ids(self) -> DataFrame:
        """Per file, the run whose facts count and the id of its first fact: (run_id, _first).

        Files keep the order in which they were first loaded, so loading one again moves no other
        file unless its own number of facts has changed. The window runs over one row per file.
        """
        reports = self.visible("quality_report").groupBy("source_file").agg(
            F.min("run_id").alias("_order"), F.max("run_id").alias("run_id"), F.max_by("rows_passed", "run_id").alias("_facts")
        )
        earlier = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
        return reports.select("run_id", (F.coalesce(F.sum("_facts").over(earlier), F.lit(0)) + 1).alias("_first"))

    # -- writing ------------------------------------------------------------------------------

    def append_log_rows(self, rows: DataFrame) -> None:
        """Append log records; missing columns are NULL."""
        cols = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LOG_RECORD.fields
        ]
        self.wh.write(rows.select(*cols), "pipeline_log", "append")

    def write_runs(self, df: DataFrame, table: str) -> None:
        """Write rows under their ``run_id=<n>`` folders, replacing only those runs' folders, so a
        retried run id never leaves rows of its earlier attempt behind."""
        cols = [F.col(c).cast(_STORED[table][c].dataType) for c in _STORED[table].fieldNames()]
        writer = df.select(*cols).write
        if self.max_records_per_file:
            writer = writer.option("maxRecordsPerFile", self.max_records_per_file)
        (
            writer.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.wh.path(table))
        )


_RUN_ID = T.StructField("run_id", T.IntegerType(), False)
_STORED = {
    "dim_category": T.StructType(schemas.DIM_CATEGORY.fields + [_RUN_ID]),
    "dim_product": T.StructType(schemas.DIM_PRODUCT.fields + [_RUN_ID]),
    "dim_date": T.StructType(schemas.DIM_DATE.fields + [_RUN_ID]),
    "fact_events": T.StructType(schemas.STORED_FACT_EVENTS.fields + [_RUN_ID]),
    "quality_report": T.StructType(
        [T.StructField("source_file", T.StringType(), False)]
        + [T.StructField(c, T.DoubleType() if c == "pass_rate_pct" else T.LongType()) for c in schemas.QUALITY_MEASURES]
        + [_RUN_ID]
    ),
    "pipeline_log": LOG_RECORD,
}


def _first_per_key(rows: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the row of the earliest file (by name) among ``rows`` (which carry run_id)."""
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*[c for c in cols if c != key], "run_id"), F.col("source_file")).alias("_r")
    )
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key], F.col("_r.run_id").alias("run_id"))


class RepeatedKey(ValueError):
    """A dimension key that a load is about to add has been stored meanwhile."""


def _successful_files(missing: DataFrame, providers: DataFrame, files: DataFrame, scratch: Scratch) -> DataFrame:
    """Files whose every missing product is supplied by an earlier successful file.

    ``missing`` holds (source_file, product_id) pairs a file needs from elsewhere;
    ``providers`` holds (provider, product_id) pairs a file would insert. Files with nothing missing
    succeed outright. In each round, a product's earliest successful provider decides for all files
    that miss it, so the work grows with these pairs and never with pairs of files. A file can only
    depend on earlier ones, so rounds only ever add files. Each round's result is written to scratch
    space, so the plan does not grow with the rounds.
    """
    ok = materialise(files.join(missing, "source_file", "left_anti").select("source_file"), "load-ok", scratch)
    size = ok.count()
    while True:
        earliest = providers.join(ok.withColumnRenamed("source_file", "provider"), "provider", "left_semi")
        earliest = earliest.groupBy("product_id").agg(F.min("provider").alias("provider"))
        supplied = F.coalesce(F.col("provider") < F.col("source_file"), F.lit(False))
        refused = missing.join(earliest, "product_id", "left").filter(~supplied).select("source_file").distinct()
        grown = materialise(files.join(refused, "source_file", "left_anti").select("source_file"), "load-ok", scratch)
        new_size = grown.count()
        if new_size == size:
            return grown
        ok, size = grown, new_size


def load_files(
    star: StarWarehouse,
    events: DataFrame,
    force: bool = False,
    rules: QualityRules = QualityRules(),
    files: DataFrame | None = None,
    errors: DataFrame | None = None,
) -> DataFrame:
    """Load every pending file of ``events`` in one batch; one row per file with its quality report.

    Files are cleaned each on its own (repeats judged within the file), in one pass over all
    of them. A file is refused when one of its facts names a product that is neither stored,
    nor its own, nor inserted by an earlier successful file. New dimension rows go to the
    earliest successful file holding them. Nothing becomes visible until the success records are
    appended. ``files`` lists the files (source_file), by default those of ``events``; one that
    ``errors`` names (source_file, error) fails with that error.

    Returns ``source_file``, ``outcome`` (skipped, success or failed), ``error``, ``rows_loaded`` and the
    measures of the quality report, which are NULL for skipped files and 0 for failed ones.
    """
    star.initialise()
    spark = star.spark
    runs = star.runs()
    files = events.select("source_file").distinct() if files is None else files.select("source_file")
    last_run = runs.agg(F.max("run_id")).first()[0]
    first_run = 1 if last_run is None else int(last_run) + 1
    with Scratch(spark) as scratch:
        # Run ids in file-name order; the window runs over the pending-file list only.
        pending = runlog.files_to_load(files, runs, force).select("source_file")
        numbered = pending.select(
            "source_file",
            (F.lit(first_run - 1) + F.row_number().over(Window.orderBy("source_file"))).cast("long").alias("run_id"),
        )
        none = F.lit(None).cast("string").alias("error")
        numbered = numbered.select("*", none) if errors is None else numbered.join(errors, "source_file", "left")
        todo = materialise(numbered, "load-files", scratch)
        attempts = todo.count()
        if attempts:
            _attempt(star, events, todo, rules, scratch)
    this_load = F.col("run_id").between(first_run, first_run + attempts - 1)
    ended = star.log_records().filter((F.col("stage") == runlog.STAGE_END) & this_load)
    # A report counts only if its run succeeded; a failed one may have left its folder behind.
    succeeded = ended.filter(F.col("status") == runlog.SUCCESS).select(F.col("run_id").cast("int"))
    reports = star.wh.read("quality_report", _STORED["quality_report"]).join(succeeded, "run_id", "left_semi").drop("run_id")
    joined = files.join(
        ended.select("source_file", "status", F.col("error_message").alias("error"), "rows_loaded"), "source_file", "left"
    ).join(reports, "source_file", "left")
    failed = F.col("status") == runlog.FAILED
    return joined.select(
        "source_file",
        F.coalesce(F.col("status"), F.lit("skipped")).alias("outcome"),
        "error",
        "rows_loaded",
        *[F.when(failed, F.lit(0).cast(_STORED["quality_report"][c].dataType)).otherwise(F.col(c)).alias(c) for c in schemas.QUALITY_MEASURES],
    )


def _attempt(star: StarWarehouse, events: DataFrame, todo: DataFrame, rules: QualityRules, scratch: Scratch) -> None:
    """Log the attempts as running, load them, and log how each ended."""
    started = _wall_clock(_now()).alias("run_started_at")
    star.append_log_rows(
        todo.select("run_id", "source_file", started, F.lit(runlog.RUNNING).alias("status"), F.lit(runlog.STAGE_START).alias("stage"))
    )
    try:
        report = materialise(_load_batch(star, events, todo, rules, scratch), "load-report", scratch)
    except Exception as err:  # any failure ends every attempt as failed and leaves nothing visible
        star.append_log_rows(
            todo.select(
                "run_id",
                "source_file",
                started,
                _wall_clock(_now()).alias("run_ended_at"),
                *[F.lit(0).cast("long").alias(c) for c in ("rows_extracted", "rows_dropped", "rows_loaded")],
                F.lit(runlog.FAILED).alias("status"),
                F.lit(f"{type(err).__name__}: {err}").alias("error_message"),
                F.lit(runlog.STAGE_END).alias("stage"),
            )
        )
        return
    # The commit: successful runs become visible with these records.
    star.append_log_rows(
        report.select(
            "run_id",
            "source_file",
            started,
            _wall_clock(_now()).alias("run_ended_at"),
            "rows_extracted",
            "rows_dropped",
            "rows_loaded",
            "status",
            "error_message",
            F.lit(runlog.STAGE_END).alias("stage"),
        )
    )


def _load_batch(star: StarWarehouse, events: DataFrame, todo: DataFrame, rules: QualityRules, scratch: Scratch) -> DataFrame:
    """Clean, check and write the pending files; returns per-file end states (not yet logged)."""
    usable = todo.filter(F.col("error").isNull()).select("source_file", "run_id")
    rows = events.join(usable, "source_file", "left_semi")
    flagged = materialise(quality.flag_rows(rows, rules, ["source_file"], places=True), "load-flagged", scratch)
    clean = quality.clean_strict(flagged)
    reports = materialise(quality.quality_report_by(flagged, "source_file"), "load-reports", scratch)

    # Each file's own strict dimensions.
    categories = strict_star.dim_category(clean, ["source_file"])
    chosen = strict_star.chosen_product_rows(clean, ["source_file"])
    own_products = chosen.join(categories.select("source_file", "category_id"), ["source_file", "category_id"], "left_semi")
    dates = strict_star.dim_date(clean, ["source_file"])
    stored_products = star.visible("dim_product").select("product_id")

    # Products a file's facts need from elsewhere: not stored and not among its own.
    needed = clean.filter(F.col("product_id").isNotNull()).select("source_file", "product_id").distinct()
    missing = needed.join(own_products.select("source_file", "product_id"), ["source_file", "product_id"], "left_anti").join(
        stored_products, "product_id", "left_anti"
    )
    missing = materialise(missing, "load-missing", scratch)
    providers = own_products.select(F.col("source_file").alias("provider"), "product_id").join(
        missing.select("product_id").distinct(), "product_id", "left_semi"
    )
    ok = _successful_files(missing, providers, usable, scratch)

    run_of = usable.join(ok, "source_file", "left_semi")
    good = clean.join(run_of.select("source_file"), "source_file", "left_semi")
    new_categories = runlog.unseen_rows(
        _first_per_key(categories.join(run_of, "source_file"), "category_id", list(schemas.DIM_CATEGORY.fieldNames()) + ["source_file"]),
        star.visible("dim_category"), "category_id",
    )
    new_products = runlog.unseen_rows(
        _first_per_key(own_products.join(run_of, "source_file"), "product_id", list(schemas.DIM_PRODUCT.fieldNames()) + ["source_file"]),
        star.visible("dim_product"), "product_id",
    )
    new_dates = runlog.unseen_rows(
        _first_per_key(dates.join(run_of, "source_file"), "date_key", list(schemas.DIM_DATE.fieldNames()) + ["source_file"]),
        star.visible("dim_date"), "date_key",
    )
    facts = strict_star.facts_by_place(good, ["source_file"], "event_no").join(run_of, "source_file")

    new_rows = {"dim_category": ("category_id", new_categories), "dim_product": ("product_id", new_products), "dim_date": ("date_key", new_dates)}
    for table, (_, rows) in new_rows.items():
        star.write_runs(rows, table)
    star.write_runs(reports.join(run_of, "source_file"), "quality_report")
    star.write_runs(facts.sortWithinPartitions("run_id", "event_type", "date_key"), "fact_events")
    for table, (key, _) in new_rows.items():
        written = star.wh.read(table, _STORED[table]).join(run_of.select(F.col("run_id").cast("int")), "run_id", "left_semi")
        repeated = written.join(star.visible(table).select(key), key, "left_semi").select(key).first()
        if repeated:
            raise RepeatedKey(f"{table} already holds {key} {repeated[0]}")

    refusals = missing.join(ok, "source_file", "left_anti").groupBy("source_file").agg(
        F.min("product_id").alias("_first_missing"), F.count(F.lit(1)).alias("_missing")
    )
    report = todo.join(reports, "source_file", "left").join(ok.withColumn("_ok", F.lit(True)), "source_file", "left").join(
        refusals, "source_file", "left"
    )
    success = F.coalesce(F.col("_ok"), F.lit(False))

    def counted(column: str, name: str) -> Column:
        return F.when(success, F.coalesce(F.col(column), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(name)

    refusal = F.concat(
        F.lit("LoadRefused: facts name "), F.col("_missing").cast("string"),
        F.lit(" product(s) with no stored row, e.g. "), F.col("_first_missing").cast("string"),
    )
    return report.select(
        "run_id",
        "source_file",
        counted("total_rows_processed", "rows_extracted"),
        counted("rows_dropped", "rows_dropped"),
        counted("rows_passed", "rows_loaded"),
        F.when(success, F.lit(runlog.SUCCESS)).otherwise(F.lit(runlog.FAILED)).alias("status"),
        F.when(~success, F.coalesce("error", refusal)).alias("error_message"),
    )


def load_csv_files(star: StarWarehouse, lines: DataFrame, force: bool = False, rules: QualityRules = QualityRules()) -> DataFrame:
    """Extract, clean and load CSV event files held as lines; one row per file, as ``load_files`` returns.

    ``lines`` has ``file_name``, ``line_no`` and ``line``, as ``csv_files.read_lines`` makes them from files in
    storage. A file that cannot be read (see ``csv_records.read_events``) fails; files that were
    loaded before are skipped without being parsed. Records with too many fields are skipped, and
    a warning names how many there were.
    """
    star.initialise()
    with Scratch(star.spark) as scratch:
        names = lines.select(F.col("file_name").alias("source_file")).distinct()
        pending = materialise(runlog.files_to_load(names, star.runs(), force).select(F.col("source_file").alias("file_name")), "csv-pending", scratch)
        events, read = csv_records.read_events(lines.join(pending, "file_name", "left_semi"), scratch)
        skipped, of_files = read.where("rows_skipped > 0").agg(F.sum("rows_skipped"), F.count("*")).first()
        if of_files:
            LOG.warning("skipped %d records with more fields than their header, in %d files", skipped, of_files)
        errors = read.where("error_message is not null").select(F.col("file_name").alias("source_file"), F.col("error_message").alias("error"))
        return load_files(star, events.withColumnRenamed("file_name", "source_file"), force, rules, names, errors)
