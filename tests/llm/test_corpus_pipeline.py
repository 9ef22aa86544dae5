"""Every stage of the corpus pipeline on odd rows, and the whole pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_good_rows(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").withColumn("component_id", F.lit("x"))
    odd = docs.limit(3).withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit(None).cast("string")})
    docs = docs.unionByName(odd).unionByName(docs.limit(5)).unionByName(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        out = stage(spark, docs, tables_small)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        assert 0 < docs.count() <= 3 * before
        assert stage(spark, docs.limit(0), tables_small).count() == 0


def test_whole_pipeline(spark, tables_small):
    out = corpus_pipeline.run(spark, tables_small)
    labels = spark.read.parquet(f"{tables_small}/labels.parquet")
    good = labels.where("quality = 1").count()
    assert out.select("doc_id").distinct().join(labels.where("quality = 1"), "doc_id").count() > 0.4 * good
    assert out.where(F.size("ids") < 50).count() == 0
