"""What an infection changes: follow-up split at the infection date, and Cox models that compare both states."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.functions.columns import date_lit
from cohortlens.operators import cox
from cohortlens.plans.cox_queries import FULL_TERMS, Z975
from cohortlens.plans.study import ALL_FLAGS, CohortStudy
from cohortlens.plans.study_sql import (
    ALL_CAUSE_DEATH_SQL, CONTROL_COHORT_SQL, FACTOR_FLAGS_WIDE_SQL, RESP_DEATH_OUTCOME_SQL, STUDY_COHORT_SQL,
)
from cohortlens.session import materialize, small_frame


def infection_split_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up of each asthma patient, with the time before and after infection in rows of their own.

    Follow-up runs from the study start, or asthma onset if later, to the study
    end or the first known death.  ``event`` marks the row that a respiratory
    death ends.  One row per person and ``exposed``, however many deaths are
    registered.
    """
    study = CohortStudy.from_dir(spark, data_dir)
    d = study.design
    died = study.deaths.groupBy("alf_pe").agg(F.min("death_date").alias("died"))
    respiratory = study.resp_deaths.select("alf_pe").distinct().withColumn("respiratory", F.lit(True))
    people = (
        study.eligible.filter(F.col("age_at_diag") >= d.min_age)
        .join(died, "alf_pe", "left").join(respiratory, "alf_pe", "left")
        .withColumn("start", F.greatest(date_lit(d.follow_up_start), "asthma_onset"))
        .withColumn("stop", F.least(date_lit(d.follow_up_end), "died"))
        .filter("stop > start")
    )
    died_of_it = F.expr("CAST(respiratory AND stop = died AS INT)")

    def period(exposed, begin, end, event):
        return F.struct(exposed.cast("int").alias("exposed"), F.col(begin).alias("begin"), F.col(end).alias("end"),
                        F.coalesce(event, F.lit(0)).alias("event"))

    before = period(F.lit(0), "start", "covid_onset", F.lit(0))
    after = period(F.lit(1), "covid_onset", "stop", died_of_it)
    whole = period(F.coalesce(F.expr("covid_onset <= start"), F.lit(False)), "start", "stop", died_of_it)
    periods = F.when(F.expr("covid_onset > start AND covid_onset < stop"), F.array(before, after)).otherwise(F.array(whole))
    return people.withColumn("period", F.explode(periods)).select(
        "alf_pe", "period.*", "gender", "age_at_diag", *ALL_FLAGS
    )


def infection_effect_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratio of infection for respiratory death, adjusted for twelve covariates.

    Patients are compared by calendar date, and count as infected only from
    their infection on.
    """
    terms = ["exposed", *FULL_TERMS]
    rows = infection_split_follow_up(spark, data_dir).select(
        F.unix_date("begin").alias("begin"), F.unix_date("end").alias("end"), "event", *terms
    )
    fit = cox.fit_many(cox.prepare(rows, "end", "event", terms, entry_col="begin"), [terms])[0]
    out = [(t, hr, cox._safe_exp(b - Z975 * se), cox._safe_exp(b + Z975 * se), p) for t, b, hr, se, _, p in cox.coef_rows(fit)]
    return small_frame(spark, out, "term string, hr double, lower double, upper double, p_value double")


def factor_change_by_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each factor's hazard ratio among exposed and control patients, and the ratio of the two."""
    frame = materialize(
        CohortStudy.from_dir(spark, data_dir).survival_frame()
        .select("cohort", "time_to_event", "outcome_var", *FULL_TERMS)
    )
    fits = []
    for cohort, name in ((1, "exposed"), (2, "control")):
        try:
            data = cox.prepare(frame.filter(F.col("cohort") == cohort), "time_to_event", "outcome_var", FULL_TERMS)
        except (cox.ConstantTermError, cox.NoEventsError) as error:
            raise type(error)(f"{name} patients: {error}") from error
        fits.append(cox.fit_many(data, [FULL_TERMS])[0])
    return small_frame(
        spark, compare_fits(*fits),
        "term string, hr_exposed double, hr_control double, ratio double, lower double, upper double, p_value double",
    )


def compare_fits(first: cox.CoxFit, second: cox.CoxFit) -> list[tuple]:
    """(term, hazard ratios of both fits, their ratio, its 95% limits and p-value) of each term."""
    rows = []
    for t, a, b, se_a, se_b in zip(first.terms, first.estimates(), second.estimates(), first.se(), second.se()):
        hrs = (t, cox._safe_exp(a), cox._safe_exp(b))
        if math.isinf(a) or math.isinf(b):
            rows.append((*hrs, None, None, None, None))
            continue
        d, s = a - b, math.hypot(se_a, se_b)
        rows.append((*hrs, cox._safe_exp(d), cox._safe_exp(d - Z975 * s), cox._safe_exp(d + Z975 * s),
                     dist.normal_two_sided(d / s)))
    return rows


# what infection_split_follow_up returns
INFECTION_SPLIT_FOLLOW_UP_SQL = f"""
WITH people AS (
    SELECT alf_pe, asthma_onset, covid_onset, gender, age_at_diag FROM ({STUDY_COHORT_SQL})
    UNION ALL
    SELECT alf_pe, asthma_onset, NULL, gender, age_at_diag FROM ({CONTROL_COHORT_SQL})
), died AS (
    SELECT alf_pe, min(death_date) AS died FROM ({ALL_CAUSE_DEATH_SQL}) GROUP BY alf_pe
), followed AS (
    SELECT p.*, died, greatest(DATE '2019-01-01', asthma_onset) AS start,
           least(DATE '2022-12-31', coalesce(died, DATE '2022-12-31')) AS stop,
           p.alf_pe IN (SELECT alf_pe FROM ({RESP_DEATH_OUTCOME_SQL}) WHERE alf_pe IS NOT NULL) AS respiratory
    FROM people p LEFT JOIN died USING (alf_pe) WHERE age_at_diag >= 5
), periods AS (
    SELECT *, 0 AS exposed, start AS "begin", covid_onset AS "end" FROM followed
    WHERE stop > start AND covid_onset > start AND covid_onset < stop
    UNION ALL
    SELECT *, 1, covid_onset, stop FROM followed WHERE stop > start AND covid_onset > start AND covid_onset < stop
    UNION ALL
    SELECT *, CASE WHEN covid_onset <= start THEN 1 ELSE 0 END, start, stop FROM followed
    WHERE stop > start AND (covid_onset IS NULL OR covid_onset <= start OR covid_onset >= stop)
)
SELECT p.alf_pe, exposed, "begin", "end",
       CASE WHEN respiratory AND "end" = died THEN 1 ELSE 0 END AS event, gender, age_at_diag,
       {", ".join(f"coalesce(f.{c}, 0) AS {c}" for c in ALL_FLAGS)}
FROM periods p LEFT JOIN ({FACTOR_FLAGS_WIDE_SQL}) f USING (alf_pe)
"""
