"""Survival queries over the stacked analysis frame of both cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import survival as sv
from cohortlens.plans.study import CohortStudy, StudyDesign

COHORT_CURVES = {1: "curve_exposed", 2: "curve_control"}


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return CohortStudy.from_dir(spark, data_dir).survival_frame()


def life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """At risk, events and censored per cohort at each distinct day of follow-up."""
    return sv.life_table(_frame(spark, data_dir))


def km_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival per cohort with days as the time unit."""
    return sv.kaplan_meier(sv.life_table(_frame(spark, data_dir)))


def km_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival per cohort on follow-up in whole years, ceil(days / 365)."""
    years = F.ceil(F.col("time_to_event") / F.lit(365))
    return sv.kaplan_meier(sv.life_table(_frame(spark, data_dir), time_expr=years))


def na_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nelson-Aalen cumulative hazard per cohort, shown as 1 - H, at non-negative days."""
    return sv.nelson_aalen(sv.life_table(_frame(spark, data_dir)))


def na_curve_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two cohorts' 1 - H curves side by side on a common day axis."""
    return sv.curves_side_by_side(na_curve(spark, data_dir), COHORT_CURVES)


def curve_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-linear smooth of each cohort's 1 - H curve for display."""
    return sv.loess_curve(na_curve(spark, data_dir))


def survival_curve_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's cumulative-hazard curve, smoothed, with a 95% confidence band."""
    return sv.smooth_with_band(na_curve(spark, data_dir))


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank comparison of the two cohorts at day resolution."""
    return sv.logrank(_frame(spark, data_dir))


LANDMARK_DAYS = [365, 730, 1095, 1460]


def km_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival with 95% limits per cohort at one to four years of follow-up."""
    return sv.survival_at(km_by_day(spark, data_dir), LANDMARK_DAYS)


def _one_row_each(spark: SparkSession, data_dir: str) -> CohortStudy:
    """The study with each person's earliest outcome and death only."""
    return CohortStudy.from_dir(spark, data_dir, StudyDesign(dedupe="earliest"))


def incidence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respiratory deaths per 1,000 person-years of follow-up per cohort, exact limits and rate ratio to controls.

    Counts people: of several death registrations the earliest counts.
    """
    return sv.incidence_rates(_one_row_each(spark, data_dir).survival_frame(), reference=2)


def cumulative_incidence_competing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative incidence of respiratory death per cohort with other deaths as a competing event.

    Uses the follow-up in which a death from another cause ends follow-up;
    such a death is the competing event.  Every person counts once.
    """
    frame = _one_row_each(spark, data_dir).survival_frame(censor_at_other_death=True)
    competing = (F.col("dead") == 1) & (F.col("outcome_var") != 1) & (F.col("end") == F.col("death_date"))
    status = F.when(F.col("outcome_var") == 1, 1).when(competing, 2).otherwise(0)
    return sv.cumulative_incidence(frame.withColumn("status", status))
