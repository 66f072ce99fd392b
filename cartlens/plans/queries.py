"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the shop's Parquet tables (``shop_events.parquet`` and friends). These
functions wire readers, cleaning paths and reports together; the logic lives in the
operators and report modules they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import fresh_location
from cartlens.operators import baskets, cleaning, integrity, light_star, quality, runlog, sketches, strict_star, topk
from cartlens.operators.dense_ids import Scratch
from cartlens.plans import loader, propensity, recommend, reports, sessions
from cartlens.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from cartlens.sources import csv_lines, tables
from cartlens.sources.tables import read_shop_events
from cartlens.sources.warehouse import Warehouse


# ---------------------------------------------------------------------------------------------
# Building blocks shared by several jobs.


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported event rows with their position; a NaN price reads as NULL."""
    return read_shop_events(spark, data_dir)


def light_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the light cleaning path: those that carry a price."""
    return cleaning.clean_light(raw_events(spark, data_dir))


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled event table: whole-row repeats removed, labels filled, time features added."""
    return cleaning.filled_events(raw_events(spark, data_dir))


def flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its five strict quality flags."""
    return quality.flag_rows(raw_events(spark, data_dir))


def strict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that raise no strict flag."""
    return quality.clean_strict(flagged(spark, data_dir))


def _splittable(products: DataFrame) -> DataFrame:
    """A product table that a join can meet without gathering a hot product's facts in one task.

    Spark splits the rows of a hot key only if both sides of a join are shuffled for it. A table that
    has just been aggregated by the key is not, unless it is dealt out anew before the join.
    """
    return products.hint("rebalance")


class StrictStar:
    """The strict star's tables as lazy DataFrames over one clean-row plan."""

    def __init__(self, clean: DataFrame):
        self.clean = clean
        self.categories = strict_star.dim_category(clean)
        self.products = _splittable(strict_star.dim_product(clean, self.categories))
        self.dates = strict_star.dim_date(clean)
        self.facts = strict_star.fact_rows(clean)


class LightStar:
    """The light star's tables as lazy DataFrames over the light-cleaned rows."""

    def __init__(self, clean: DataFrame):
        self.clean = clean
        self.categories = light_star.dim_category(clean)
        self.products = _splittable(light_star.dim_product(clean, self.categories))
        self.dates = light_star.dim_date(clean)
        self.facts = light_star.fact_rows(clean, self.products)


def strict(spark: SparkSession, data_dir: str) -> StrictStar:
    """The strict star, built from the strict clean rows."""
    return StrictStar(strict_events(spark, data_dir))


def light(spark: SparkSession, data_dir: str) -> LightStar:
    """The light star, built from the light-cleaned rows."""
    return LightStar(light_events(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reports over raw and light-cleaned rows.


def row_count(spark, data_dir):
    """Rows in the raw feed."""
    return reports.row_count(raw_events(spark, data_dir))


def preview_events(spark, data_dir, n: int = 5):
    """The first raw events in source order, nothing changed, for a look after staging."""
    events = tables.read_table(spark, data_dir, "shop_events").select(*POSITION_COLUMNS, *EVENT_COLUMNS)
    return topk.preview(events, n, POSITION_COLUMNS)


def avg_price(spark, data_dir):
    """Mean price over every raw row and event type."""
    return reports.avg_price(raw_events(spark, data_dir))


def top_brands_by_events(spark, data_dir):
    """The ten brands with the most raw rows of any type."""
    return reports.top_brands_by_events(raw_events(spark, data_dir))


def category_value_raw(spark, data_dir):
    """Summed price per category code over the raw feed, every type, no limit."""
    return reports.category_value_raw(raw_events(spark, data_dir))


def clean_light_events(spark, data_dir):
    """Write the rows as exported and the light-cleaned ones; returns the latter."""
    wh = _fresh_warehouse(spark, "clean-light")
    wh.write(raw_events(spark, data_dir), "staging_events")
    wh.write(cleaning.clean_light(wh.read("staging_events")), "clean_events")
    return wh.read("clean_events")


def event_type_counts(spark, data_dir):
    """The event funnel: light-cleaned rows per event type."""
    return reports.event_type_counts(light_events(spark, data_dir))


def event_type_totals(spark, data_dir):
    """Light-cleaned rows and summed price per event type."""
    return reports.event_type_totals(light_events(spark, data_dir))


def daily_event_totals(spark, data_dir):
    """Write and export the analytics mart: rows and summed price per day and event type."""
    wh = _fresh_warehouse(spark, "analytics")
    wh.write(reports.daily_event_totals(light_events(spark, data_dir)), "analytics")
    wh.write(wh.read("analytics"), "exports/analytics.parquet")
    return wh.read("analytics")


def earliest_daily_totals(spark, data_dir):
    """The first ten rows of the analytics mart by date and type."""
    return reports.earliest_daily_totals(daily_event_totals(spark, data_dir))


def top_users(spark, data_dir):
    """The ten users with the most light-cleaned rows."""
    return reports.top_users(light_events(spark, data_dir))


def top_viewed_products(spark, data_dir):
    """The ten products with the most 'view' rows."""
    return reports.top_viewed_products(light_events(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    """The ten products with the highest purchase revenue."""
    return reports.top_products_by_revenue(light_events(spark, data_dir))


def top_categories_by_revenue(spark, data_dir):
    """The ten category codes with the highest purchase revenue."""
    return reports.top_categories_by_revenue(light_events(spark, data_dir))


def category_revenue_series(spark, data_dir):
    """The top categories by revenue without the missing-code row."""
    return reports.category_revenue_series(top_categories_by_revenue(spark, data_dir))


def daily_revenue(spark, data_dir):
    """Purchase revenue per calendar day."""
    return reports.daily_revenue(light_events(spark, data_dir))


def top_brands_by_revenue(spark, data_dir):
    """The ten brands with the highest purchase revenue."""
    return reports.top_brands_by_revenue(light_events(spark, data_dir))


def conversion_rate(spark, data_dir):
    """Overall view-to-purchase conversion on row counts."""
    return reports.conversion_rate(light_events(spark, data_dir))


def daily_funnel(spark, data_dir):
    """Per day: view, cart and purchase rows and the conversion percentage."""
    return reports.daily_funnel(light_events(spark, data_dir))


def approx_daily_active_users(spark, data_dir, rsd: float = 0.005):
    """Distinct users per day as HyperLogLog++ estimates (fixed-size sketch per day)."""
    clean = light_events(spark, data_dir).filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return clean.groupBy(F.to_date("event_time").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    )


# ---------------------------------------------------------------------------------------------
# The filled path.


def dedup_exact_events(spark, data_dir):
    """Distinct nine-column event tuples with their number of copies."""
    return cleaning.dedup_exact(raw_events(spark, data_dir))


def top_brands_filled(spark, data_dir):
    """The ten brands with the most de-duplicated rows, 'unknown' included."""
    return reports.top_brands_filled(filled(spark, data_dir))


def daily_sales(spark, data_dir):
    """Write daily purchase rows and revenue from the filled event table; returns them."""
    wh = _fresh_warehouse(spark, "daily-sales")
    wh.write(reports.daily_sales(filled(spark, data_dir)), "daily_sales")
    return wh.read("daily_sales")


# ---------------------------------------------------------------------------------------------
# Strict quality.


def flag_quality_rows(spark, data_dir):
    """Each raw row's position and its five strict quality flags."""
    return quality.flag_table(flagged(spark, data_dir))


def duplicate_event_rows(spark, data_dir):
    """Rows repeating an earlier row's event key, with that first row's position."""
    return quality.duplicate_rows(raw_events(spark, data_dir))


def quality_report(spark, data_dir):
    """The strict quality report over the whole feed."""
    return quality.quality_report_from_keys(raw_events(spark, data_dir))


def quality_report_by_file(spark, data_dir):
    """The strict quality report per file, repeats judged within each file."""
    return quality.quality_report_from_keys(raw_events(spark, data_dir), group=["source_file"])


def clean_strict_events(spark, data_dir):
    """Rows that pass the five strict rules."""
    return strict_events(spark, data_dir)


def cross_file_duplicates(spark, data_dir):
    """Rows whose event key already occurs in an earlier file."""
    return quality.cross_file_duplicates(raw_events(spark, data_dir))


def load_summary(spark, data_dir):
    """Rows a per-file strict load would add per file, plus a 'COMBINED' total row."""
    reports_by_file = quality.quality_report_from_keys(raw_events(spark, data_dir), group=["source_file"])
    per_file_counts = reports_by_file.select("source_file", F.col("rows_passed").alias("rows_loaded"))
    rolled = per_file_counts.rollup("source_file").agg(
        F.sum("rows_loaded").cast("long").alias("rows_loaded"), F.grouping("source_file").alias("_total")
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("COMBINED")).otherwise(F.col("source_file")).alias("source_file"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
    )


def source_file_stats(spark, data_dir):
    """Per source file: rows read (repeats included) and its first and last event times."""
    return raw_events(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


# ---------------------------------------------------------------------------------------------
# Strict star tables and reports.


def dim_category_strict(spark, data_dir):
    """The strict category dimension."""
    return strict(spark, data_dir).categories


def dim_product_strict(spark, data_dir):
    """The strict product dimension (orphans left out)."""
    return strict(spark, data_dir).products


def orphan_products(spark, data_dir):
    """Products the strict product dimension leaves out, with their clean row counts."""
    s = strict(spark, data_dir)
    return strict_star.orphan_products(s.clean, s.categories)


def dim_date_strict(spark, data_dir):
    """The strict hour dimension, Monday as day 0."""
    return strict(spark, data_dir).dates


def session_summary(spark, data_dir):
    """One row per (user, session) on the strict star."""
    return sessions.session_summary(strict(spark, data_dir).facts)


def bought_together(spark, data_dir):
    """Products bought in the same session, with how many sessions bought both and each of them."""
    purchases = strict(spark, data_dir).facts.filter(F.col("event_type") == "purchase")
    pairs = baskets.pair_counts(purchases, ["user_id", "user_session"], "product_id")
    return pairs.withColumnsRenamed({"a": "product_a", "b": "product_b"})


def hourly_session_starts(spark, data_dir):
    """Strict-star sessions per starting hour of day, with their average length."""
    return sessions.hourly_session_starts(session_summary(spark, data_dir))


def session_funnel(spark, data_dir):
    """How many sessions view, cart, purchase, and do all three."""
    return sessions.session_funnel(session_summary(spark, data_dir))


def cohort_retention(spark, data_dir, period: str = "month"):
    """Active users per first-activity cohort and later period."""
    return sessions.cohort_retention(strict(spark, data_dir).facts, period)


# ---------------------------------------------------------------------------------------------
# Light star tables and reports.


def dim_category_light(spark, data_dir):
    """The light category dimension: distinct (id, code) pairs."""
    return light(spark, data_dir).categories


def dim_product_any(spark, data_dir):
    """The first light product dimension, without a category check."""
    return light_star.dim_product_any(light_events(spark, data_dir))


def dim_product_light(spark, data_dir):
    """The light product dimension over rows with a known category."""
    return light(spark, data_dir).products


def dim_date_distinct(spark, data_dir):
    """Distinct truncated hours with calendar parts, Sunday as day 0."""
    return light_star.dim_date_distinct(light_events(spark, data_dir))


def dim_date_light(spark, data_dir):
    """The light hour dimension: earliest time per hour key, Sunday as day 0."""
    return light(spark, data_dir).dates


def fact_events_unfiltered(spark, data_dir):
    """Every light-cleaned row with its hour key, before dimension checks."""
    return light_star.facts_unfiltered(light_events(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Table-writing jobs: each run writes into a fresh folder under the warehouse root.


def _fresh_warehouse(spark, job: str):
    """A warehouse in a new folder under the configured root."""
    return Warehouse(spark, fresh_location(spark, job))


# ---------------------------------------------------------------------------------------------
# Integrity checks over the light star and the stored dimensions.


def check_row_constraints(spark, data_dir):
    """Fact rows breaking each fact-table rule, with the earliest one."""
    return integrity.row_constraint_report(fact_events_unfiltered(spark, data_dir))


def check_unique_keys(spark, data_dir):
    """Repeated or NULL key values in the light star and stored tables."""
    s = light(spark, data_dir)
    return integrity.unique_key_report(
        [
            (s.categories, "dim_category_light", "category_id"),
            (s.products, "dim_product_light", "product_id"),
            (s.dates, "dim_date_light", "date_key"),
            (s.dates, "dim_date_light", "event_hour"),
            (tables.read_known_categories(spark, data_dir), "known_categories", "category_id"),
            (tables.read_known_products(spark, data_dir), "known_products", "product_id"),
            (tables.read_load_runs(spark, data_dir), "load_runs", "run_id"),
        ]
    )


def check_foreign_keys(spark, data_dir):
    """Child values with no parent row in the light star and stored dimensions."""
    s = light(spark, data_dir)
    facts = light_star.facts_unfiltered(s.clean)
    return integrity.foreign_key_report(
        [
            (s.products, "category_id", s.categories, "category_id", "product_category"),
            (
                tables.read_known_products(spark, data_dir),
                "category_id",
                tables.read_known_categories(spark, data_dir),
                "category_id",
                "stored_product_category",
            ),
            (facts, "date_key", s.dates, "date_key", "fact_date"),
            (facts, "product_id", s.products, "product_id", "fact_product"),
        ]
    )


def stage_row_counts(spark, data_dir):
    """Rows kept at each stage of both cleaning paths and both stars.

    The strict counts come from the per-key quality counts (no per-row join); the strict fact
    table holds exactly the strict clean rows, as facts are not filtered by product.
    """
    raw = raw_events(spark, data_dir)
    passed = quality.quality_report_from_keys(raw).select(F.col("rows_passed").alias("row_count"))
    counted = [
        ("raw", raw.agg(F.count(F.lit(1)).alias("row_count"))),
        ("clean_light", cleaning.clean_light(raw).agg(F.count(F.lit(1)).alias("row_count"))),
        ("clean_strict", passed),
        ("filled", cleaning.filled_events(raw).agg(F.count(F.lit(1)).alias("row_count"))),
        ("light_facts", light(spark, data_dir).facts.agg(F.count(F.lit(1)).alias("row_count"))),
        ("strict_facts", passed),
    ]
    parts = [df.select(F.lit(n).alias("stage"), F.col("row_count").cast("long").alias("row_count")) for n, df in counted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Run log, insert-only merges and the incremental loader.


def files_to_load(spark, data_dir, force: bool = False):
    """Files without a successful run in the run log (all files when forced)."""
    return runlog.files_to_load(raw_events(spark, data_dir), tables.read_load_runs(spark, data_dir), force)


def load_throughput(spark, data_dir):
    """Per file: successful loads, their duration and rows loaded per second."""
    return runlog.load_throughput(tables.read_load_runs(spark, data_dir))


def latest_run_per_file(spark, data_dir):
    """Each file's latest load attempt, attempt and success counts, hanging runs."""
    return runlog.latest_run_per_file(tables.read_load_runs(spark, data_dir))


def merge_new_categories(spark, data_dir):
    """Stored categories plus unseen strict categories, written as the merged table."""
    merged = runlog.insert_only_merge(
        tables.read_known_categories(spark, data_dir), strict(spark, data_dir).categories, "category_id"
    )
    wh = _fresh_warehouse(spark, "merge_categories")
    wh.write(merged, "dim_category")
    return wh.read("dim_category")


def merge_new_products(spark, data_dir):
    """Stored products plus unseen strict products; refused when a new product's category is
    neither stored nor among the newly built categories."""
    with Scratch(spark) as scratch:
        # Each product's rows are cleaned once; the check and the merge read the small dimensions.
        columns = [*POSITION_COLUMNS, "product_id", "category_id", "category_code", "brand", "price"]
        clean = quality.clean_strict(quality.flag_rows(raw_events(spark, data_dir), places=True))
        clean = scratch.materialise(clean.select(*columns), "clean")
        categories = scratch.materialise(strict_star.dim_category(clean), "categories")
        products = scratch.materialise(strict_star.dim_product(clean, categories), "products")
        stored = tables.read_known_products(spark, data_dir)
        new_rows = runlog.unseen_rows(products, stored, "product_id")
        parents = tables.read_known_categories(spark, data_dir).select("category_id").unionByName(categories.select("category_id"))
        runlog.require_parents(new_rows, "category_id", parents, "category_id", "new products")
        wh = _fresh_warehouse(spark, "merge_products")
        wh.write(runlog.insert_only_merge(stored, products, "product_id"), "dim_product")
    return wh.read("dim_product")


def _adopted_warehouse(spark, data_dir, job: str) -> loader.StarWarehouse:
    """A warehouse that continues from the stored dimensions and run log."""
    star = loader.StarWarehouse(_fresh_warehouse(spark, job))
    star.initialise()
    star.adopt(
        tables.read_known_categories(spark, data_dir),
        tables.read_known_products(spark, data_dir),
        tables.read_load_runs(spark, data_dir),
    )
    return star


def load_event_files(spark, data_dir, force: bool = False):
    """Adopt the stored dimensions and run log, then load every event file incrementally."""
    loaded = loader.load_files(_adopted_warehouse(spark, data_dir, "load"), raw_events(spark, data_dir), force)
    return loaded.select("source_file", "outcome", F.col("total_rows_processed").alias("rows_extracted"), "rows_dropped", "rows_loaded")


def load_csv_files(spark, data_dir, force: bool = False):
    """Load the raw CSV event files into the strict star, with each file's quality report."""
    loaded = loader.load_csv_files(_adopted_warehouse(spark, data_dir, "load-csv"), _lines(spark, data_dir), force)
    return loaded.withColumnRenamed("source_file", "file_name")


# ---------------------------------------------------------------------------------------------
# Raw CSV files held as lines.


def _lines(spark, data_dir):
    """The raw CSV files as lines."""
    return tables.read_event_file_lines(spark, data_dir)


def ingest_csv_files(spark, data_dir):
    """Typed event rows from the raw CSV files; the per-file read report is written alongside."""
    lines = _lines(spark, data_dir)
    csv_lines.require_files(lines)
    wh = _fresh_warehouse(spark, "ingest")
    wh.write(csv_lines.ingest_report(lines), "source_file_report")
    return csv_lines.parse_events(lines)


def csv_header_check(spark, data_dir):
    """Per CSV file: missing and extra columns, data lines, and whether it is usable."""
    return csv_lines.header_check(_lines(spark, data_dir))


def malformed_csv_lines(spark, data_dir):
    """CSV data lines whose field count differs from their header's."""
    return csv_lines.malformed_lines(_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Approximate and learned answers.


def approx_top_viewed_products(spark, data_dir, min_share: float = 0.0075, capacity: int = 2000):
    """Heavily viewed products (about 1% of views or more) with estimated view counts."""
    views = light_events(spark, data_dir).filter(F.col("event_type") == "view")
    hits = sketches.frequent_items(views, "product_id", min_share, capacity)
    return hits.select("product_id", F.col("count").alias("views"))


def session_purchase_propensity(spark, data_dir, horizon_days: int = 7):
    """Open visits scored by their chance to end in a purchase, learnt from past visits."""
    return propensity.session_purchase_propensity(tables.read_visit_events(spark, data_dir), horizon_days=horizon_days)


def recommend_products(spark, data_dir, k: int = 10):
    """Further products for each shopper, learnt from what all shoppers viewed, carted and bought."""
    return recommend.recommend_products(strict(spark, data_dir).facts, k)
