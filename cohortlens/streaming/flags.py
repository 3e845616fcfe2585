"""Structured Streaming jobs that keep per-person code summaries current.

Record extracts are read as file streams (oldest files first).  Each stream
is matched to the code list with a stream-static broadcast join, and a
stateful streaming aggregation keeps, per person, the running presence flags
or earliest dates.  Every row counts however late it arrives (no watermark):
flags only rise and earliest dates only fall, so the state per person is a
few values and the final result does not depend on arrival order.

A micro-batch takes many files at once, up to a number of bytes, as each costs
a round of planning, state commits and output however little it reads.  It
emits only the persons whose values changed (update mode);
``foreachBatch`` writes them under ``updates/batch=<id>`` with overwrite, so
a replayed batch rewrites the same folder (exactly-once output).  Progress
lives in the checkpoint folder: after a stop the query resumes from it.

The current table is the fold of all updates (max of flags, min of dates).  Each
run ends by writing that fold, so that the next reads one table and the updates
since, however many batches there have been.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.codes import CodeLookup, match_codes
from cohortlens.sources.tables import SCHEMAS, load, table_path

# where each record table keeps its code and date
STREAM_SOURCES = {
    "hosp_diag": ("hospital", "diag_cd_1234", "start_date"),
    "ed_attend": ("emergency", "diag_cd_1", "arr_ts"),
    "gp_event": ("gp", "event_cd", "event_dt"),
}
# most bytes of new files that a micro-batch takes from each extract (one file at least)
BATCH_BYTES = 1 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    """File stream of one extract: its folder of files, or a single file picked from ``data_dir``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(SCHEMAS[table]).option(*limit).option("latestFirst", "false")
    path = table_path(data_dir, table)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _matched_stream(spark, data_dir, tables, lookup, concepts, max_files):
    parts = []
    for t in tables:
        source, code_col, dt_col = STREAM_SOURCES[t]
        s = _stream(spark, data_dir, t, max_files).select(
            "alf_pe", F.to_date(F.col(dt_col)).alias("dt"), F.col(code_col).alias("code")
        )
        parts.append(match_codes(s, "code", source, lookup, concepts).select("alf_pe", "dt", "concept"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("alf_pe").isNotNull())


def _run(agg: DataFrame, out_dir: str, checkpoint: str) -> None:
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_factor_flags_stream(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, flags: list[str], max_files: int | None = None
) -> DataFrame:
    """Process all available record files; return the current per-person flags."""
    lookup = CodeLookup(load(spark, data_dir, "code_list"))
    m = _matched_stream(spark, data_dir, ["hosp_diag", "ed_attend", "gp_event"], lookup, flags, max_files)
    agg = m.groupBy("alf_pe").agg(*[F.max((F.col("concept") == f).cast("int")).alias(f) for f in flags])
    _run(agg, out_dir, checkpoint)
    return current_flags(spark, out_dir, flags)


def _folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folders ``name=<number>`` or ``name=<number>-<run>`` under a path that hold whole output."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*/_SUCCESS")) or []
    paths = [status.getPath().getParent() for status in found]
    return {int(f.getName().split("=")[1].split("-")[0]): f.toString() for f in paths}


def _fold(spark: SparkSession, out_dir: str, keys: list[str], values: list[Column]) -> DataFrame:
    """Write and return the current table: the last fold with the updates of the batches after it."""
    root = out_dir.rstrip("/")
    updates, folds = _folders(spark, f"{root}/updates"), _folders(spark, f"{root}/current")
    done, latest = max(folds, default=-1), max(updates)
    if done < latest:
        parts = [path for batch, path in updates.items() if batch > done] + ([folds[done]] if folds else [])
        folds[latest] = f"{root}/current/upto={latest}-{uuid.uuid4().hex[:8]}"
        spark.read.parquet(*parts).groupBy(*keys).agg(*values).write.parquet(folds[latest])
    return spark.read.parquet(folds[latest])


def current_flags(spark: SparkSession, out_dir: str, flags: list[str]) -> DataFrame:
    return _fold(spark, out_dir, ["alf_pe"], [F.max(f).cast("int").alias(f) for f in flags])


def run_first_onset_stream(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, concepts: list[str], max_files: int | None = None
) -> DataFrame:
    """Process all available record files; return each person's earliest date per concept."""
    lookup = CodeLookup(load(spark, data_dir, "code_list"))
    m = _matched_stream(spark, data_dir, ["gp_event", "hosp_diag"], lookup, concepts, max_files)
    agg = m.filter(F.col("dt").isNotNull()).groupBy("alf_pe", "concept").agg(F.min("dt").alias("first_dt"))
    _run(agg, out_dir, checkpoint)
    return current_onsets(spark, out_dir)


def current_onsets(spark: SparkSession, out_dir: str) -> DataFrame:
    return _fold(spark, out_dir, ["alf_pe", "concept"], [F.min("first_dt").alias("first_dt")])
