"""Jobs over the tables of one folder: each applies an operator to a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.archives import read_archives, with_page_ids, write_archives
from ordermill.llm.common import shared_folder
from ordermill.llm.decontamination import contamination
from ordermill.llm.extraction import extract_text
from ordermill.llm.licenses import license_scan
from ordermill.llm.near_duplicates import near_duplicates
from ordermill.llm.neighbours import nearest_neighbours
from ordermill.llm.packing import pack
from ordermill.llm.phrases import collocations
from ordermill.llm.quality import fit_quality, quality
from ordermill.llm.repetitions import periodic_runs
from ordermill.llm.simhash import fingerprint_groups
from ordermill.llm.toxicity import fit_toxicity, score_toxicity
from ordermill.llm.training_order import materialise, verified
from ordermill.sources.store import path_exists

#: Documents from this toxicity on are hostile.
TOXIC = 0.3
#: Documents with at least this chance of being sound are selected.
SOUND = 0.5
#: Texts can be very long, so Python code gets at most so many rows at a time.
BATCH_ROWS = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Also limits the session's Arrow batches to ``BATCH_ROWS``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by word pairs: the group's smallest id, and whether a row holds it."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle_words=2)
    return groups.select("row_key.doc_id", "n_shingles", "component_id",
                         F.col("row_key.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def is_contaminated():
    """At least one word in twenty repeats benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of ``benchmark``; contaminated from one word in twenty."""
    overlap = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return overlap.select(
        "row_key.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases of each document with their places, and the labels of all phrases and notices found."""
    scan = license_scan(table(spark, folder, "documents"))
    return scan.select(
        "row_key.doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for judging models: one id in four, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc.doc_id", F.coalesce(held_out("doc.doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def graded(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: poor text, sound but hostile text, good text."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade")).where(
        "quality is not null")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and its chance of being sound, learned from three quarters of the ids."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    model = fit_quality(docs, graded(labels.where(~held_out())), levels=3)
    return docs.select("doc_id", quality(model).alias("q")).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("q.expected").alias("expected_grade"),
        F.col("q.at_least")[0].alias("p_sound"), F.col("q.at_least")[1].alias("p_good"), (F.col("q.at_least")[0] >= SOUND).alias("selected"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack(table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of ``documents`` written in a keyed random order, with the index checked against the files."""
    out = shared_folder(spark)
    return verified(materialise(table(spark, folder, "documents"), out), out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` written to compressed web archives and read back, a row for each record."""
    out = shared_folder(spark)
    write_archives(table(spark, folder, "pages"), out)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst")
    if not path_exists(spark, out):  # no pages, no archives
        return with_page_ids(read_archives(spark.createDataFrame([], "path string, content binary"))).drop("payload")
    return with_page_ids(read_archives(files.load(out))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "error")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of ``embeddings`` for every fiftieth id."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of ``documents`` that stand together most often, up to 2000 for each language."""
    return collocations(table(spark, folder, "documents"))


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints differ in at most two bits, directly or through others."""
    return fingerprint_groups(table(spark, folder, "documents"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the longest one, and checksums of all runs and of the text without repetitions."""
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("least"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    found = periodic_runs(docs).select("*", longest.alias("longest"), F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").alias("lines"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.least")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.least") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
