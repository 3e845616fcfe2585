"""Queries for planning care: new risk factors, use of care after infection, and patients at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import date_lit
from cohortlens.operators import cox
from cohortlens.operators.screening import screen_features
from cohortlens.operators.self_controlled import rate_ratios
from cohortlens.plans.cox_queries import FULL_TERMS
from cohortlens.plans.infection_queries import infection_split_follow_up
from cohortlens.plans.study import CohortStudy, StudyDesign
from cohortlens.session import materialize, small_frame
from cohortlens.sources.tables import load_extracts


def factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link of every recorded code with respiratory death among asthma patients.

    Codes are compared as stored.  Deaths and codes count whatever their date.
    """
    study = CohortStudy.from_dir(spark, data_dir)
    died = study.resp_deaths.select("alf_pe").distinct().withColumn("died", F.lit(True))
    people = materialize(
        study.index_dates().select("alf_pe").join(died, "alf_pe", "left").na.fill(False, ["died"])
    )
    coding = {"hospital": "diagnosis", "emergency": "diagnosis", "gp": "gp"}
    sources = [study.source_records(s).select("alf_pe", F.lit(c).alias("coding"), "code") for s, c in coding.items()]
    return screen_features(sources[0].unionByName(sources[1]).unionByName(sources[2]), people, ["coding", "code"])


def care_use_after_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of emergency, hospital and primary care after infection against that before, in the same patients.

    A contact is a day on which a patient used a source of care.  The day of
    infection belongs to neither period.
    """
    periods = infection_split_follow_up(spark, data_dir).groupBy("alf_pe").agg(
        F.count(F.lit(1)).alias("periods"), F.min("begin").alias("start"), F.max("begin").alias("infected"),
        F.max("end").alias("stop"),
    )
    people = materialize(
        periods.filter("periods = 2")
        .withColumn("days_before", F.datediff("infected", "start") - 1)
        .withColumn("days_after", F.datediff("stop", "infected") - 1)
        .filter("days_before > 0 AND days_after > 0").drop("periods")
    )
    extracts, design = load_extracts(spark, data_dir), StudyDesign()

    def days_of(source: str, table: DataFrame, at: str) -> DataFrame:
        followed = (F.col(at) > date_lit(design.follow_up_start)) & (F.col(at) < date_lit(design.follow_up_end))
        return table.filter(followed).select("alf_pe", F.lit(source).alias("source"), F.to_date(at).alias("day"))

    contacts = (
        days_of("emergency", extracts.emergency, "arr_ts")
        .unionByName(days_of("hospital", extracts.hospital, "admis_dt"))
        .unionByName(days_of("gp", extracts.gp, "event_dt"))
        .distinct()
    )
    counts = (
        contacts.join(people, "alf_pe").filter("day > start AND day < stop")
        .groupBy("source", "days_before", "days_after")
        .agg(F.count_if(F.expr("day < infected")).alias("before"), F.count_if(F.expr("day > infected")).alias("after"))
    )
    n_people, found = people.count(), rate_ratios(counts, "source")
    rows = [(s, n_people, *found.get(s, (0, 0, None, None, None))) for s in ("emergency", "hospital", "gp")]
    return small_frame(
        spark, rows, "source string, n_persons bigint, contacts_before bigint, contacts_after bigint, "
        "rate_ratio double, lower double, upper double",
    )


def patient_risk_scores(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Predicted risk of respiratory death within ``days`` of every living patient, by the twelve-term Cox model."""
    frame = materialize(
        CohortStudy.from_dir(spark, data_dir).survival_frame()
        .select("alf_pe", "cohort", "time_to_event", "outcome_var", "dead", *FULL_TERMS)
    )
    data = cox.prepare(frame, "time_to_event", "outcome_var", FULL_TERMS)
    fit = cox.fit_many(data, [FULL_TERMS])[0]
    living = frame.filter("outcome_var = 0 AND dead = 0")
    return living.select("alf_pe", "cohort", cox.risk_within(data, fit, days).alias("risk"))
