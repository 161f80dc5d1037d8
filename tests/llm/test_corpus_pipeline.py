"""Stages of corpus preparation on documents with null and repeated ids."""

import os

import corpus_pipeline


def test_null_and_repeated_ids(spark, scratch_dir):
    texts = {k: " ".join(f"{k}{i * i}" for i in range(60)) for k in "abcd"}
    rows = [(None, texts["a"]), (7, texts["b"]), (7, texts["b"]), (7, texts["c"]), (None, texts["c"]), (None, texts["d"]), (None, texts["d"])]
    path = os.path.join(scratch_dir, "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    spark.createDataFrame([(1, texts["a"])], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs = spark.read.parquet(path)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted((r.text, r.doc_id) for r in once) == [(texts["a"], None), (texts["b"], 7), (texts["c"], 7), (texts["d"], None)]
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()
    assert sorted(r.text for r in clean) == sorted(t for _, t in rows[1:])
