"""The corpus pipeline on a small folder of tables."""

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_adds_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    n = out.count()
    assert 0 < n and out.join(docs, docs.columns, "left_anti").count() == 0
    leaks = corpus_pipeline.decontamination.benchmark_leaks(out, spark.read.parquet(f"{sf001}/benchmark.parquet"))
    assert leaks.filter("size(leaks) > 0").count() == 0
