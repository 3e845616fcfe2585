"""Row numbers and files in a global order, without one task that sees all rows.

Rows are dealt into ranges of the sort key, every range is sorted by its own
task, and the ranges' row counts say where each range begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

#: ``monotonically_increasing_id`` counts the rows of a partition in its low 33 bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``df`` in the given order, with each row's place, from 1 without gaps, as column ``name``.

    Rows that are equal in ``order`` fall into one range, so add columns that
    tell them apart where a value may hold many rows.  The partitions of the
    result follow each other in order, and so do the files written from it.
    """
    part, before = f"{name}_part", f"{name}_before"
    ordered = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias(part),
        (F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1) + 1).alias(name),
    )
    # One row for each partition.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select(part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    return (
        placed.join(F.broadcast(starts), part)
        .withColumn(name, F.col(name) + F.col(before))
        .drop(part, before)
    )
