"""The corpus pipeline from documents to packed sequences."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_most_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    documents = docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.schema == documents.schema
    kept = {r.doc_id for r in docs.collect()}
    assert 0.7 * documents.count() < len(kept) < documents.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).select("doc_id").distinct().collect()} == kept


def test_stages_take_odd_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    if os.path.isdir(base):
        assert corpus_pipeline.run(spark, base).count() > 0


def test_stages_leave_other_columns_alone(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    extra = ["score", "predicted", "n_words", "kept", "host_rate", "id_key", "text_key", "fingerprint", "_own0"]
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({name: F.lit(-7) for name in extra})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, base)
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.select(extra).distinct().collect()} == {(-7,) * len(extra)}


def test_no_documents(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
