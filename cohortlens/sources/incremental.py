"""Merging daily extract batches into a keyed target table.

A batch is the set of source rows loaded on one calendar day.  Merging writes
the pending batches as change files, in load order, and then a commit record that
names them.  So a merge costs as much as its batches, however large
the target is.  Readers see the latest row of every key over the target's base
and its changes; which row is the latest does not depend on the order in which
they are combined, so the result is that of applying the batches one by one.

Once the changes have grown to a share of the base, they are folded into a new
base.  Each row is then rewritten a few times in all, not once for every day.

A stopped merge leaves files that no commit record names; nobody reads them, and
the next run starts after the last committed load time.  Rows that arrive later
on a committed day are still taken, as only load times count.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.ingest import latest_version

#: Changes are folded into the base when they have this many times its rows.
FOLD_SHARE = 0.25


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


@dataclass
class TargetState:
    """What a target holds: its folders under the target's, with their rows, and the latest load time merged."""

    version: int = 0
    last_load: str | None = None
    base: list[str] = field(default_factory=list)
    base_rows: int = 0
    changes: list[str] = field(default_factory=list)
    change_rows: int = 0


_STATE = "version int, last_load string, base array<string>, base_rows bigint, changes array<string>, change_rows bigint"


def committed_state(spark: SparkSession, target_dir: str) -> TargetState:
    """The state after the last commit; empty for a new target."""
    log = f"{target_dir.rstrip('/')}/_commits"
    if not _exists(spark, log):
        return TargetState()
    records = spark.read.schema(_STATE).option("recursiveFileLookup", True).json(log)
    last = records.orderBy(F.desc("version")).first()
    return TargetState(**last.asDict()) if last else TargetState()


def _commit(spark: SparkSession, root: str, state: TargetState) -> None:
    record = spark.createDataFrame([tuple(asdict(state).values())], _STATE)
    record.coalesce(1).write.json(f"{root}/_commits/{state.version:08d}")


def read_target(spark: SparkSession, target_dir: str, like: DataFrame, key: str, order_col: str) -> DataFrame:
    """The target's current rows, with the columns of ``like``: one row for each key."""
    root, state = target_dir.rstrip("/"), committed_state(spark, target_dir)

    def read(folders: list[str]) -> DataFrame:
        paths = [f"{root}/{f}" for f in folders]
        return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)

    base = read(state.base)
    return latest_version(base.unionByName(read(state.changes)), key, order_col) if state.changes else base


def merge_batches(
    source: DataFrame, target_dir: str, key: str = "event_id", order_col: str = "load_ts", max_days: int | None = None
) -> DataFrame:
    """Merge every pending daily batch of ``source`` into the target; return the target's current rows.

    Of the rows of a key the one with the latest ``order_col`` counts.  With
    ``max_days`` only the first so many days are merged; the next run goes on
    from there.  Rows without a load time are left out.
    """
    spark, root = source.sparkSession, target_dir.rstrip("/")
    state, loaded = committed_state(spark, root), F.col(order_col)
    time = lambda text: F.lit(text).cast(source.schema[order_col].dataType)
    new = source.filter(loaded.isNotNull() if state.last_load is None else loaded > time(state.last_load))
    days = new.groupBy(F.to_date(loaded).alias("day")).agg(
        F.max(loaded).cast("string").alias("last"), F.count(F.lit(1)).alias("n")).orderBy("day").collect()[:max_days]
    if days:
        folder = f"changes/{state.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        # The key splits a day that holds many rows.
        order = [F.to_date(loaded), F.xxhash64(key)]
        batches = new.filter(loaded <= time(days[-1].last)).repartitionByRange(*order).sortWithinPartitions(*order)
        batches.write.parquet(f"{root}/{folder}")
        state.changes.append(folder)
        state.change_rows += sum(r.n for r in days)
        state.version, state.last_load = state.version + 1, days[-1].last
        _commit(spark, root, state)
    if state.change_rows > FOLD_SHARE * state.base_rows:
        folder = f"base/{state.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        read_target(spark, root, source, key, order_col).write.parquet(f"{root}/{folder}")
        n = spark.read.parquet(f"{root}/{folder}").count()
        _commit(spark, root, TargetState(state.version + 1, state.last_load, [folder], n))
    return read_target(spark, root, source, key, order_col)
