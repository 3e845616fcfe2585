"""Loading extracts into clean tables: schema check, deduplication, write.

Each loader reads one extract with its declared schema (failing on a
mismatch), removes repeated deliveries of the same record, writes the table
and returns it read back from what was written.  Values are kept exactly as
delivered: no trimming, recasing or date repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import SCHEMAS, load


def latest_version(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Uses ``max`` over a struct led by the ordering column, a single
    aggregation on the key; rows equal in (key, order) are copies, so any of
    them may be kept.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    picked = df.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_gp_events(spark: SparkSession, in_dir: str, out_path: str) -> DataFrame:
    """Current version of every primary-care event (latest load_ts per event_id)."""
    return _write(latest_version(load(spark, in_dir, "gp_event"), "event_id", "load_ts"), out_path)


def ingest_hospital_diagnoses(spark: SparkSession, in_dir: str, out_path: str) -> DataFrame:
    """Each diagnosis of each hospital episode once."""
    df = load(spark, in_dir, "hosp_diag").dropDuplicates(["spell_num", "epi_num", "diag_num"])
    return _write(df, out_path)


def ingest_emergency_attendances(spark: SparkSession, in_dir: str, out_path: str) -> DataFrame:
    """Each emergency attendance once; free text kept whole."""
    return _write(load(spark, in_dir, "ed_attend").dropDuplicates(["attend_id"]), out_path)


def ingest_death_registrations(spark: SparkSession, in_dir: str, out_path: str) -> DataFrame:
    """Death registrations without exact repeats; amended registrations are kept."""
    return _write(load(spark, in_dir, "death_reg").distinct(), out_path)


def ingest_demographics(spark: SparkSession, in_dir: str, out_path: str) -> DataFrame:
    """Registrations with demographics without exact repeats."""
    return _write(load(spark, in_dir, "person_demog").distinct(), out_path)


__all__ = ["SCHEMAS", "latest_version"] + [n for n in dir() if n.startswith("ingest_")]
