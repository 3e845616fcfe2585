"""Shuffle a corpus into equal shards with a two-pass external shuffle.

The first pass scatters rows over buckets by a seeded hash of their key, so
each bucket is a uniform sample small enough for one task's memory.  The second
pass Fisher-Yates shuffles each bucket.  The buckets one after the other are
a random order of the whole corpus, and the shards are equal cuts of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, named
from cohortlens.session import broadcast_row_limit

#: Bytes of text that one task shuffles in memory.
BUCKET_BYTES = 32 * 2**20
#: Most partitions of a shuffle; beyond it, each holds several buckets, which its task shuffles one by one.
MAX_PARTITIONS = 20_000


def _row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row: its strings, and eight bytes for each column."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(named(name)), F.lit(0))
    return size


def shuffle_into_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
    max_partitions: int = MAX_PARTITIONS,
) -> DataFrame:
    """Give every row a ``shard`` (0 to n_shards - 1) and a ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most.  The same rows and seed give the
    same shards, whatever the partitioning of the input.  ``key`` should tell
    rows apart: rows with equal or null keys meet in one bucket, in an order
    that their other columns decide; full repeats are kept.  With fewer rows
    than shards some shards stay empty.  Input columns called shard or slot are
    replaced; columns need an order, so maps are not allowed.
    """
    rows = df.select(*[named(c) for c in carried(df, "shard", "slot")])
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum(_row_bytes(rows)), F.lit(0))).first()
    n_buckets = max(1, math.ceil(n_bytes / bucket_bytes))
    scatter = F.pmod(F.xxhash64(F.lit(seed), named(key)), F.lit(n_buckets)).cast("int")

    sizes = rows.groupBy(scatter.alias("bucket")).count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    if n_buckets <= broadcast_row_limit(df.sparkSession):
        starts = F.broadcast(starts)

    # A partition holds one bucket or several that follow each other.
    n_parts = min(n_buckets, max_partitions)
    part = F.expr(f"CAST(CAST(bucket AS BIGINT) * {n_parts} DIV {n_buckets} AS INT)")
    # Random numbers run on from bucket to bucket of a partition, so buckets and their rows are
    # sorted before they are shuffled: the result doesn't depend on the order of arrival.
    place = F.xxhash64(F.lit(seed + 1), named(key))
    buckets = (
        rows.select(scatter.alias("bucket"), F.struct(place.alias("place"), F.struct("*").alias("row")).alias("entry"))
        .withColumn("part", part)
        .repartitionById(n_parts, "part")
        .groupBy("part", "bucket")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.shuffle("entries", seed).alias("entries"))
    )
    position = (
        buckets.join(starts, "bucket")
        .select("start", F.posexplode("entries").alias("offset", "entry"))
        .select("entry.row", (F.col("start") + F.col("offset")).alias("position"))
    )
    whole = max(n_rows, 1)
    shard = F.expr(f"position * {n_shards} div {whole}")
    first = F.expr(f"(position * {n_shards} div {whole} * {whole} + {n_shards - 1}) div {n_shards}")
    return position.select("row.*", shard.cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard as Parquet; its files, read in order of their names, have the rows in slot order.

    Large shards are written by several tasks.
    """
    (
        sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
