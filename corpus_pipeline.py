"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, folder), does its whole job on what the stages
before it kept, and returns the documents that go on.  Stages are written to
the shared folder, so that a lost executor costs no more than the running one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import classifier, decontamination, mixing, sharding, simhash
from cohortlens.llm.queries import N_SHARDS, held_out
from cohortlens.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return classifier.keep_good(docs, labels)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs, weights=(1, 2, 3), most_repeats=3)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return sharding.shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each shard is written to a folder of its own."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    *stages, (_, last) = STAGES
    for number, (_, stage) in enumerate(stages):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    shards = last(spark, docs, folder)
    sharding.write_shards(shards, f"{out}/shards")
    return spark.read.parquet(f"{out}/shards").select(*shards.columns)
