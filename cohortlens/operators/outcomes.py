"""Outcome sets from death registrations and their attachment to a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import date_lit
from cohortlens.operators.codes import CodeLookup, rows_matching_any_column


def cause_specific_deaths(
    deaths: DataFrame,
    lookup: CodeLookup,
    concept: str,
    column_sources: dict[str, str],
) -> DataFrame:
    """Distinct (alf_pe, saa_event) of registrations with a listed cause; outcome_var = 1.

    A registration qualifies when any listed cause column matches the code list
    entries for that column's source.  NULL person or date are kept and count
    as one value each, as in SQL ``DISTINCT``.
    """
    hits = rows_matching_any_column(
        deaths.select("alf_pe", "death_dt", *column_sources.keys()),
        column_sources,
        lookup,
        concept,
    )
    return (
        hits.select("alf_pe", F.col("death_dt").alias("saa_event"))
        .distinct()
        .withColumn("outcome_var", F.lit(1))
    )


def all_deaths(deaths: DataFrame) -> DataFrame:
    """Distinct (alf_pe, death_date) with both known; dead = 1."""
    return (
        deaths.select("alf_pe", F.col("death_dt").alias("death_date"))
        .na.drop("any")
        .distinct()
        .withColumn("dead", F.lit(1))
    )


def attach_outcomes(
    cohort: DataFrame,
    outcome: DataFrame,
    deaths: DataFrame,
    after: str = "2018-12-31",
    min_age: int = 5,
    dedupe: str | None = None,
) -> DataFrame:
    """Attach every outcome and every death row of the person, then restrict.

    A person with k outcome rows and m death rows gets k*m rows (``dedupe=
    "earliest"`` keeps only each person's earliest outcome and death).  Rows
    are kept when the death date and the outcome date are NULL or strictly
    after ``after`` and age at diagnosis is at least ``min_age``.  The date
    tests run after the joins on purpose: a person whose only death precedes
    the period is dropped, not turned into a survivor.
    """
    if dedupe == "earliest":
        outcome = outcome.groupBy("alf_pe").agg(
            F.min("saa_event").alias("saa_event"), F.max("outcome_var").alias("outcome_var")
        )
        deaths = deaths.groupBy("alf_pe").agg(
            F.min("death_date").alias("death_date"), F.max("dead").alias("dead")
        )
    elif dedupe is not None:
        raise ValueError(f"unknown dedupe rule {dedupe!r}")
    cut = date_lit(after)
    out = (
        cohort.join(outcome.filter(F.col("alf_pe").isNotNull()), "alf_pe", "left")
        .join(deaths, "alf_pe", "left")
        .na.fill(0, subset=["outcome_var", "dead"])
    )
    return out.filter(
        (F.col("death_date").isNull() | (F.col("death_date") > cut))
        & (F.col("saa_event").isNull() | (F.col("saa_event") > cut))
        & (F.col("age_at_diag") >= min_age)
    )
