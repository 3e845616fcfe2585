"""Cohort construction: first onset dates, demographics, study and control cohorts.

All per-person results are hash aggregations on the person key with partial
(map-side) aggregation, so a person with very many records -- or a code that
holds a large share of all rows -- is combined before the shuffle.  The frames
produced here are all partitioned by the person key, so the joins between them
reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import gender_binary, year_difference


def person_code_profile(
    matches: DataFrame,
    onset_concepts: dict[str, str],
    flag_concepts: list[str],
    onset_sources: list[str],
    id_col: str = "alf_pe",
) -> DataFrame:
    """One row per person with any matching record: onset dates and presence flags.

    ``matches`` has columns (source, <id>, dt, concept).  For each
    ``onset_concepts`` entry ``concept -> column`` the column holds the earliest
    non-null date of that concept over ``onset_sources``; each flag concept
    gives a 0/1 column (any source, any date, dates may be null).  Records
    without a person are left out.  One shuffle for every concept at once.
    """
    m = matches.filter(F.col(id_col).isNotNull())
    in_onset_src = F.col("source").isin(onset_sources)
    aggs = [
        F.min(F.when((F.col("concept") == c) & in_onset_src, F.col("dt"))).alias(out)
        for c, out in onset_concepts.items()
    ]
    aggs += [
        F.max((F.col("concept") == c).cast("int")).alias(c) for c in flag_concepts
    ]
    return m.groupBy(id_col).agg(*aggs)


def first_dates(
    matches: DataFrame, concept: str, out_col: str, sources: list[str], id_col: str = "alf_pe"
) -> DataFrame:
    """Earliest non-null date of ``concept`` per person over ``sources``."""
    return (
        matches.filter(
            (F.col("concept") == concept)
            & F.col("source").isin(sources)
            & F.col(id_col).isNotNull()
            & F.col("dt").isNotNull()
        )
        .groupBy(id_col)
        .agg(F.min("dt").alias(out_col))
    )


_DAY_OFFSET = 1 << 22  # shifts day numbers of any date in years -9000..9000 above zero
_NO_DAY = 1 << 23
_CODE_OFFSET = 1 << 31
_NO_CODE = 1 << 32
_CODE_BITS = 33


def one_row_per_person(demog: DataFrame, id_col: str = "alf_pe") -> DataFrame:
    """One demographics row per person, gender recoded to 0/1.

    Chooses the earliest week of birth (NULL last), then the smallest gender
    code (NULL last).  Both choices are packed into one ordered 64-bit key --
    day number in the high bits, gender code in the low 33 bits, each with a
    slot above every real value for NULL -- so the pick is a plain ``min``
    over a long: a hash aggregate with map-side combining, no sort and no
    window, whatever the number of rows per person.
    """
    key = (
        f"shiftleft(CASE WHEN wob IS NULL THEN {_NO_DAY} ELSE CAST(unix_date(wob) AS BIGINT) + {_DAY_OFFSET} END, "
        f"{_CODE_BITS}) + CASE WHEN gndr_cd IS NULL THEN {_NO_CODE} ELSE CAST(gndr_cd AS BIGINT) + {_CODE_OFFSET} END"
    )
    first = demog.groupBy(id_col).agg(F.min(F.expr(key)).alias("_k"))
    wob = F.expr(
        f"CASE WHEN shiftright(_k, {_CODE_BITS}) = {_NO_DAY} THEN CAST(NULL AS DATE) "
        f"ELSE date_from_unix_date(CAST(shiftright(_k, {_CODE_BITS}) - {_DAY_OFFSET} AS INT)) END"
    )
    gndr = F.expr(
        f"CASE WHEN (_k & {(1 << _CODE_BITS) - 1}) = {_NO_CODE} THEN CAST(NULL AS INT) "
        f"ELSE CAST((_k & {(1 << _CODE_BITS) - 1}) - {_CODE_OFFSET} AS INT) END"
    )
    return first.select(id_col, wob.alias("wob"), gender_binary(gndr).alias("gender"))


def with_demographics(people: DataFrame, demog_one: DataFrame, onset_col: str) -> DataFrame:
    """Join one demographics row per person, add age at onset, apply the eligibility rules.

    Drops persons without demographics, with unknown week of birth or gender,
    and with a negative calendar-year age at onset.
    """
    return (
        people.join(demog_one, "alf_pe", "inner")
        .filter(F.col("wob").isNotNull() & F.col("gender").isNotNull())
        .withColumn("age_at_diag", year_difference(onset_col, "wob"))
        .filter(F.col("age_at_diag") >= 0)
    )
