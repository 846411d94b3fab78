"""The whole pipeline on a small table with an extra column that clashes with its own."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm import queries
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_all_columns(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    docs = queries.table(spark, root, "documents").withColumn("toxicity", F.lit("a column of its own"))
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        path = str(tmp_path / name)
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.5 * len(ids), name
        ids = left
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
