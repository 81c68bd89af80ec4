"""The corpus pipeline as a whole, over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm import jobs


def test_stages_keep_whole_documents_and_decisions_hold(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.table(spark, folder, "documents")
    # Made up for the test: copies of a document, one with a word added, and an empty one.
    extra = docs.where(F.length("text") > 500).limit(1).select(
        F.explode(F.array([F.lit(9_000_000 + i).cast("long") for i in range(3)])).alias("doc_id"), "text",
        *[c for c in docs.columns if c not in ("doc_id", "text")])
    empty = docs.limit(1).withColumn("doc_id", F.lit(9_000_009).cast("long")).withColumn("text", F.lit(None).cast("string"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(extra).unionByName(empty), folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and 9_000_009 in ids and not ids & {9_000_000, 9_000_001, 9_000_002}

    clean = corpus_pipeline.drop_contaminated(spark, kept, folder)
    again = jobs.contamination(clean, jobs.table(spark, folder, "benchmark")).where(jobs.is_contaminated())
    assert clean.columns == docs.columns and again.isEmpty() and clean.count() > 0.9 * kept.count()
    packed = corpus_pipeline.pack_sequences(spark, clean, folder)
    assert packed.select("doc_id").distinct().count() == clean.count()


def test_run_on_all_and_on_no_documents(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for share in (1, 0):
        folder = str(tmp_path / str(share))
        for name in ("documents", "labels", "benchmark"):
            table = jobs.table(spark, source, name)
            (table if share else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
        packed = corpus_pipeline.run(spark, folder)
        documents = packed.select("doc_id").distinct().count()
        assert documents > 100 if share else documents == 0
