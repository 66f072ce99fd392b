"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm import decontamination, fill_in_middle, html_text, licenses, line_dedup, manifest, mixing
from cartlens.llm import near_duplicates, neighbours, packing, quality, secrets, toxicity
from cartlens.llm.tables import label_sample, table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording per document: number and places of the base phrases, labels, and a score.

    ``score`` is the largest share of a phrase or template that the text covers.
    """
    found = licenses.scan_licences(table(spark, data_dir, "documents"))
    starts = F.transform("phrases", lambda x: x["start_word"])

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.concat("phrases", "spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("phrases", "spans"), lambda x: x["share"])), F.lit(0.0)).alias("score"),
        "spans",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: numbers of base matches, a digest of them, and all spans."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(kind) for kind in secrets.BASE_KINDS),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(*secrets.BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones outside the held-out third."""
    documents = table(spark, data_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = label_sample(table(spark, data_dir, "labels").where(third != 1), "toxic")
    labelled = documents.join(F.broadcast(labels), "doc_id").select("doc_id", "text", "toxic", (third / 2).cast("int").alias("half"))
    scores = toxicity.score_toxicity(documents, toxicity.fit(labelled))
    return scores.select(
        "doc_id",
        F.coalesce(third == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "passages",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept by importance resampling towards texts labelled as good, with their weight."""
    documents = table(spark, data_dir, "documents")
    return quality.resample(documents, table(spark, data_dir, "labels")).select("doc_id", "log_weight")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096 ids: one row per piece of a document."""
    pieces = packing.pack(table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    texts = html_text.extract_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-equal documents each document belongs to, by two-word shingles."""
    found = near_duplicates.near_duplicates(table(spark, data_dir, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat another document's or their own."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage's place and edit distance."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes from every document, its sources weighing 3, 1 and 2 in turn."""
    documents = table(spark, data_dir, "documents")
    # One row per source.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    weight = F.when(turn == 0, 3).when(turn == 1, 1).otherwise(2)
    found = mixing.mix(documents, documents.select("source").distinct().select("source", weight.alias("weight")))
    return found.select(
        "doc_id",
        F.col("words").alias("size"),
        F.col("source_words").alias("source_size"),
        "target",
        (F.col("words") * F.col("copies")).alias("taken"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds for a tampered copy.

    In the copy, texts of documents whose id has an even checksum have lost their line breaks.
    """
    documents = table(spark, data_dir, "documents")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    found = manifest.manifest(documents, tampered)
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("changed_root").alias("folded_root"),
        (F.col("changed_root") == F.col("root")).alias("verified"),
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of the result and its inverse."""
    found = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
