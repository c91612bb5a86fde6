"""The corpus stages on the sample tables, with odd rows added."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fleetlake.llm.jobs import table


def test_stages_keep_columns_and_drop_what_they_find(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = table(spark, folder, "documents").withColumn("copies", F.lit("mine")).withColumn("key", F.lit(1))
    odd = docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit(None).cast("string")})
    docs = docs.unionByName(odd).unionByName(docs.filter("doc_id = 1"))
    before = docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialise(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies", "key"], name
        if name != "source mix":
            assert 0 < docs.count() < before, name
            before = docs.count()
        assert docs.filter("doc_id is null").count() == 1, name
    tokens = pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()
    assert tokens.agg(F.max(F.col("start") + F.col("n_tokens")) - F.sum("n_tokens")).first()[0] == 0


def test_empty_documents_run_through(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = table(spark, folder, "documents").filter("false")
    for name, stage in pipeline.STAGES:
        docs = pipeline.materialise(stage(spark, docs, folder), "stage")
        assert docs.count() == 0, name
