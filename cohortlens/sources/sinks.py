"""Writing results: CSV tables for outside use and partitioned population files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.operators.ordering import number_rows


def write_csv(df: DataFrame, path: str, first_column: str | None = None) -> tuple[str, int]:
    """Write ``df`` as CSV with a header; ``first_column`` is moved to the front.

    Small result tables are coalesced to one file so they can be opened
    directly; returns (path, rows written).
    """
    if first_column is not None:
        df = df.select(first_column, *[c for c in df.columns if c != first_column])
    df = df.cache()
    n = df.count()
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    df.unpersist()
    return path, n


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    fmt: str = "parquet",
    max_records_per_file: int = 5_000_000,
    **options,
) -> str:
    """Write ``df`` partitioned by ``partition_col`` (one folder per value).

    Rows are not gathered by value before writing: every task writes its own
    share of each folder, so a value holding most of the rows is still written
    by all tasks in parallel, and ``max_records_per_file`` bounds file size.
    """
    writer = df.write.mode("overwrite").partitionBy(partition_col).format(fmt)
    writer = writer.option("maxRecordsPerFile", max_records_per_file)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def write_ordered(df: DataFrame, path: str, *order: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` as files that are in ascending order when read by name, and read it back.

    ``position`` is each row's place over all files, from 1.  Every file is
    written by its own task from its own range of ``order``.
    """
    placed = number_rows(df, *order).select("position", *df.columns)
    placed.write.format(fmt).options(**options).save(path)
    return df.sparkSession.read.schema(placed.schema).format(fmt).options(**options).load(path)
