"""Cohort-building queries: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import date_lit
from cohortlens.operators.matching import match_controls
from cohortlens.operators.sampling import sample_exact
from cohortlens.plans.study import HYPOTHESIS_COLUMNS, CohortStudy


def code_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hospital, emergency and primary-care record matching a concept."""
    return CohortStudy.from_dir(spark, data_dir).matches()


def asthma_index_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest asthma record date per person (hospital and primary care)."""
    return CohortStudy.from_dir(spark, data_dir).index_dates()


def covid_exposure_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest covid record date per person (hospital and primary care)."""
    return CohortStudy.from_dir(spark, data_dir).exposure_dates()


def demographics_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demographics row per person with gender as 0/1."""
    return CohortStudy.from_dir(spark, data_dir).demographics


def study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed asthma patients with demographics and age."""
    return CohortStudy.from_dir(spark, data_dir).study


def control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-exposed asthma patients with demographics and age."""
    return CohortStudy.from_dir(spark, data_dir).control


def factor_flags_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten risk-factor presence flags per person."""
    return CohortStudy.from_dir(spark, data_dir).factor_flags()


def resp_death_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person and death date of respiratory deaths."""
    return CohortStudy.from_dir(spark, data_dir).resp_deaths


def all_cause_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person and death date of all deaths."""
    return CohortStudy.from_dir(spark, data_dir).deaths


def study_hypothesis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study cohort with five flags, outcome and death in the study period."""
    return CohortStudy.from_dir(spark, data_dir).study_hypothesis


def control_hypothesis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control cohort with five flags, outcome and death in the study period."""
    return CohortStudy.from_dir(spark, data_dir).control_hypothesis


def study_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study analysis frame with all flags and follow-up times."""
    return CohortStudy.from_dir(spark, data_dir).study_follow_up()


def control_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control analysis frame with all flags and follow-up times."""
    return CohortStudy.from_dir(spark, data_dir).control_follow_up()


def survival_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both analysis frames stacked."""
    return CohortStudy.from_dir(spark, data_dir).survival_frame()


def follow_up_other_death_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cohorts' follow-up where a death from another cause ends follow-up."""
    return CohortStudy.from_dir(spark, data_dir).survival_frame(censor_at_other_death=True)


def control_sample(spark: SparkSession, data_dir: str, seed: int = 40321) -> DataFrame:
    """Control rows drawn without replacement, as many as the study frame has rows."""
    cs = CohortStudy.from_dir(spark, data_dir)
    n = cs.study_hypothesis.count()
    return sample_exact(cs.control_hypothesis, n, seed).select(*HYPOTHESIS_COLUMNS)


def matched_control_pairs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each exposed patient with an unexposed one of the same gender and age at diagnosis.

    The control had asthma, and was alive, at the exposed patient's infection date.
    """
    cs = CohortStudy.from_dir(spark, data_dir)
    strata = ["gender", "age_at_diag"]
    people = cs.eligible.filter(F.col("age_at_diag") >= cs.design.min_age)
    first_death = cs.deaths.groupBy("alf_pe").agg(F.min("death_date").alias("last_day"))
    pairs = match_controls(
        people.filter("cohort = 1").select("alf_pe", *strata, F.col("covid_onset").alias("day")),
        people.filter("cohort = 2").select("alf_pe", *strata, F.col("asthma_onset").alias("first_day"))
        .join(first_death, "alf_pe", "left"),
        "alf_pe", strata, seed,
    )
    return pairs.select(
        F.col("case_alf_pe").alias("exposed_alf_pe"), "control_alf_pe", *strata, F.col("day").alias("index_date")
    )


#: Days of the extracts' snapshots that the study was first made from.
SNAPSHOT_DAYS = {"gp": "2022-02-01", "hospital": "2022-02-28", "deaths": "2022-03-01"}


def study_refresh_changes(spark: SparkSession, data_dir: str, snapshots: dict[str, str] = SNAPSHOT_DAYS) -> DataFrame:
    """People whose cohort or outcome differs between the study on dated snapshots and on all rows.

    ``snapshots`` names the last load day that the earlier run sees of each
    extract.  NULL stands for people who are in neither cohort of a run.
    """
    now = CohortStudy.from_dir(spark, data_dir)
    then = replace(now.extracts, **{
        name: getattr(now.extracts, name).filter(F.to_date("load_ts") <= date_lit(day)) for name, day in snapshots.items()
    })

    def people(study: CohortStudy, run: str) -> DataFrame:
        return study.hypothesis.groupBy("alf_pe").agg(
            F.max("cohort").cast("int").alias(f"cohort_{run}"), F.max("outcome_var").cast("int").alias(f"outcome_{run}")
        )

    both = people(CohortStudy(then, now.design), "before").join(people(now, "after"), "alf_pe", "full")
    same = F.col("cohort_before").eqNullSafe(F.col("cohort_after")) & F.col("outcome_before").eqNullSafe(F.col("outcome_after"))
    return both.filter(~same).select("alf_pe", "cohort_before", "cohort_after", "outcome_before", "outcome_after")


def _two_steps(df: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Rows and distinct people of cohort 1 and cohort 2 of ``df``, as two step rows.

    People are counted in two stages -- rows per (cohort, person), then sums --
    so no distinct aggregate is needed; the first stage keeps the person-key
    partitioning of its input.
    """
    per = df.groupBy("cohort", "alf_pe").agg(F.count(F.lit(1)).alias("r"))
    tot = per.agg(*[
        expr for c in (1, 2) for expr in (
            F.coalesce(F.sum(F.when(F.col("cohort") == c, F.col("r"))), F.lit(0)).cast("long").alias(f"n{c}"),
            F.count(F.when(F.col("cohort") == c, F.lit(1))).alias(f"p{c}"),
        )
    ])
    return tot.select(F.expr(f"stack(2, '{names[0]}', n1, p1, '{names[1]}', n2, p2) AS (step, n, n_persons)"))


def cohort_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct people at each cohort-building step.

    Index and exposure counts come from the per-person onset profile (one row
    per person, so rows equal people); the cohort and hypothesis counts come
    from frames built on that profile.  All three parts share the profile's
    scans and shuffle, which Spark reuses across the union.
    """
    cs = CohortStudy.from_dir(spark, data_dir)
    onsets = cs.profile.agg(
        F.count("asthma_onset").alias("i"), F.count("covid_onset").alias("e")
    ).select(F.expr("stack(2, 'index', i, i, 'exposure', e, e) AS (step, n, n_persons)"))
    return (
        onsets.unionByName(_two_steps(cs.eligible, ("study", "control")))
        .unionByName(_two_steps(cs.hypothesis, ("study_hypothesis", "control_hypothesis")))
    )


def concept_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people and records per concept and source, and over all sources."""
    m = CohortStudy.from_dir(spark, data_dir).matches()
    per = m.groupBy("concept", "source").agg(
        F.countDistinct("alf_pe").alias("n_persons"), F.count(F.lit(1)).alias("n_records")
    )
    anyp = m.groupBy("concept").agg(
        F.lit("any").alias("source"),
        F.countDistinct("alf_pe").alias("n_persons"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return per.unionByName(anyp)


def time_to_event_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per (cohort, follow-up length in days)."""
    sf = CohortStudy.from_dir(spark, data_dir).survival_frame()
    return sf.groupBy("cohort", "time_to_event").agg(F.count(F.lit(1)).alias("n"))

