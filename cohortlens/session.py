"""Session-level helpers: scratch locations, lineage cuts and size checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "cohortlens.output.dir"
BROADCAST_ROW_LIMIT_CONF = "cohortlens.broadcast.maxRows"
DEFAULT_BROADCAST_ROW_LIMIT = 200_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only in local mode."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is required on a cluster"
        )
    path = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs started without an explicit path write their files.

    Taken from ``cohortlens.output.dir`` when set, else a sub-folder of the
    shared checkpoint folder, else (local mode only) a fresh temporary folder.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/cohortlens-output"
    if not _is_local(spark):
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return tempfile.mkdtemp(prefix="cohortlens-out-")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a named job."""
    root = output_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that later steps read many times.

    Uses a reliable checkpoint in the shared checkpoint folder, so the frame
    survives the loss of executors; iterative model fits read the result
    repeatedly without recomputing the upstream joins.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROW_LIMIT_CONF, str(DEFAULT_BROADCAST_ROW_LIMIT)))


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows (checked with a bounded scan)."""
    limit = broadcast_row_limit(df.sparkSession) if limit is None else limit
    return df.limit(limit + 1).count() <= limit


def _plain(v):
    """numpy scalars to Python values; NaN to None."""
    if v is None:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    return v


def sql_literal(v) -> str:
    """A Spark SQL literal for a plain Python value (the column type is cast separately)."""
    import datetime as _dt
    import math

    v = _plain(v)
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(v):
            return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
        return repr(v) + "D"
    if isinstance(v, (_dt.date, _dt.datetime)):
        v = v.isoformat()
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def small_frame(spark: SparkSession, rows: list[tuple], schema: str):
    """A DataFrame of a few literal rows (code lists, model tables, test results).

    Built as one inline ``VALUES`` table: a single call to the JVM whatever the
    number of rows, planned as a local relation whose size Catalyst knows.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType, _parse_datatype_string

    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    types = [f.dataType.simpleString() for f in st.fields]
    values = ", ".join(
        "(" + ", ".join(f"CAST({sql_literal(v)} AS {t})" for v, t in zip(r, types)) + ")" for r in rows
    )
    names = ", ".join(f"c{i}" for i in range(len(types)))
    cols = ", ".join(f"c{i} AS `{f.name}`" for i, f in enumerate(st.fields))
    return spark.sql(f"SELECT {cols} FROM VALUES {values} AS t({names})")
