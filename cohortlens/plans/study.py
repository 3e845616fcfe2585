"""The cohort study as one lazily built set of DataFrames.

``CohortStudy`` wires the operators into the study design: asthma as the index
disease, covid as the exposure, respiratory death as the outcome and ten risk
factors.  Every frame is a lazy DataFrame; nothing runs until an action, and
Catalyst sees each query from the Parquet scans to its result, so filters and
column pruning reach the scans.

Shuffles are all on the person key: one aggregation turns every coded record
into per-person onset dates and flags, one picks a demographics row per
person, and the death registrations are aggregated to distinct (person, date).
The joins that follow are between frames already partitioned by that key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import codes as codeops
from cohortlens.operators import cohort as cohortops
from cohortlens.operators import outcomes as outops
from cohortlens.functions.columns import date_lit
from cohortlens.operators.followup import follow_up
from cohortlens.sources.tables import Extracts, load_extracts

INDEX_CONCEPT = "asthma"
EXPOSURE_CONCEPT = "covid"
OUTCOME_CONCEPT = "resp_death"
# risk factors in the order the analysis frames carry them
PRIMARY_FLAGS = ["obesity", "sleep_apnea", "smoking", "alcohol", "fam_hist_asthma"]
SECONDARY_FLAGS = ["depression", "anxiety", "allergies", "gerd", "sinusitis"]
ALL_FLAGS = PRIMARY_FLAGS + SECONDARY_FLAGS
# where each source keeps its code and its date
SOURCE_CODE_COLUMNS = {"hospital": "diag_cd_1234", "emergency": "diag_cd_1", "gp": "event_cd"}
ONSET_SOURCES = ["hospital", "gp"]
# death-cause columns and the code-list source whose entries apply to each
DEATH_CAUSE_SOURCES = {"deathcause_diag_1_cd": "death_cause_1"} | {
    f"deathcause_diag_{i}_cd": "death_cause_2_6" for i in range(2, 7)
}

STUDY_COLUMNS = ["alf_pe", "asthma_onset", "covid_onset", "wob", "gender", "age_at_diag"]
CONTROL_COLUMNS = ["alf_pe", "asthma_onset", "wob", "gender", "age_at_diag"]
HYPOTHESIS_COLUMNS = [
    "alf_pe", "asthma_onset", "covid_onset", "wob", "gender", "age_at_diag",
    *PRIMARY_FLAGS, "saa_event", "outcome_var", "death_date", "dead",
]
ANALYSIS_COLUMNS = HYPOTHESIS_COLUMNS + [*SECONDARY_FLAGS, "cohort", "begin", "end", "time_to_event"]


@dataclass(frozen=True)
class StudyDesign:
    """Dates and thresholds of the study; all are parameters."""

    exposed_after: str = "2018-12-31"
    outcome_after: str = "2018-12-31"
    follow_up_start: str = "2019-01-01"
    follow_up_end: str = "2022-12-31"
    min_age: int = 5
    #: "earliest" keeps one outcome and one death per person; None keeps a row for each pair of them
    dedupe: str | None = None


@dataclass
class CohortStudy:
    """Lazily built frames of one cohort study over one delivery of extracts."""

    extracts: Extracts
    design: StudyDesign = field(default_factory=StudyDesign)

    @cached_property
    def lookup(self) -> codeops.CodeLookup:
        return codeops.CodeLookup(self.extracts.codes)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, design: StudyDesign | None = None):
        return cls(load_extracts(spark, base_dir), design or StudyDesign())

    # ---- coded records -------------------------------------------------
    def source_records(self, source: str) -> DataFrame:
        """(source, alf_pe, dt, code) of one source, with its own date column."""
        ex = self.extracts
        if source == "hospital":
            df = ex.hospital.select("alf_pe", F.col("start_date").alias("dt"), F.col("diag_cd_1234").alias("code"))
        elif source == "emergency":
            df = ex.emergency.select("alf_pe", F.to_date("arr_ts").alias("dt"), F.col("diag_cd_1").alias("code"))
        elif source == "gp":
            df = ex.gp.select("alf_pe", F.col("event_dt").alias("dt"), F.col("event_cd").alias("code"))
        else:
            raise ValueError(f"unknown source {source!r}")
        return df.select(F.lit(source).alias("source"), "alf_pe", "dt", "code")

    def matches(self, sources=("hospital", "emergency", "gp"), concepts=None) -> DataFrame:
        """Every record that matches a concept: (source, alf_pe, dt, code, concept)."""
        parts = [
            codeops.match_codes(self.source_records(s), "code", s, self.lookup, concepts)
            for s in sources
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("source", "alf_pe", "dt", "code", "concept")

    @cached_property
    def profile(self) -> DataFrame:
        """Per person: asthma and covid onset dates and the ten risk-factor flags."""
        m = self.matches(concepts=[INDEX_CONCEPT, EXPOSURE_CONCEPT, *ALL_FLAGS])
        return cohortops.person_code_profile(
            m,
            {INDEX_CONCEPT: "asthma_onset", EXPOSURE_CONCEPT: "covid_onset"},
            ALL_FLAGS,
            ONSET_SOURCES,
        )

    # ---- single-concept results ---------------------------------------
    def index_dates(self) -> DataFrame:
        m = self.matches(ONSET_SOURCES, [INDEX_CONCEPT])
        return cohortops.first_dates(m, INDEX_CONCEPT, "asthma_onset", ONSET_SOURCES)

    def exposure_dates(self) -> DataFrame:
        m = self.matches(ONSET_SOURCES, [EXPOSURE_CONCEPT])
        return cohortops.first_dates(m, EXPOSURE_CONCEPT, "covid_onset", ONSET_SOURCES)

    def factor_flags(self) -> DataFrame:
        m = self.matches(concepts=ALL_FLAGS)
        return cohortops.person_code_profile(m, {}, ALL_FLAGS, [])

    @cached_property
    def demographics(self) -> DataFrame:
        return cohortops.one_row_per_person(self.extracts.demographics)

    # ---- cohorts -------------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        """Both cohorts in one frame, tagged ``cohort`` 1 (exposed) or 2 (control).

        Index persons with an exposure strictly after the cut-off form the
        study cohort; index persons with no exposure record at any date form
        the control cohort (persons exposed before the cut-off are in
        neither).  Demographics, age and the ten flags are attached once for
        both.
        """
        p = self.profile.filter(F.col("asthma_onset").isNotNull())
        cohort = (
            F.when(F.col("covid_onset").isNull(), F.lit(2))
            .when(F.col("covid_onset") > date_lit(self.design.exposed_after), F.lit(1))
        )
        p = p.withColumn("cohort", cohort).filter(F.col("cohort").isNotNull())
        return cohortops.with_demographics(p, self.demographics, "asthma_onset")

    @cached_property
    def study(self) -> DataFrame:
        return self.eligible.filter(F.col("cohort") == 1).select(*STUDY_COLUMNS)

    @cached_property
    def control(self) -> DataFrame:
        return self.eligible.filter(F.col("cohort") == 2).select(*CONTROL_COLUMNS)

    # ---- outcomes --------------------------------------------------------
    @cached_property
    def resp_deaths(self) -> DataFrame:
        return outops.cause_specific_deaths(
            self.extracts.deaths, self.lookup, OUTCOME_CONCEPT, DEATH_CAUSE_SOURCES
        )

    @cached_property
    def deaths(self) -> DataFrame:
        return outops.all_deaths(self.extracts.deaths)

    @cached_property
    def hypothesis(self) -> DataFrame:
        """Both cohorts with outcome and death rows attached and the period restriction applied."""
        d = self.design
        return outops.attach_outcomes(
            self.eligible, self.resp_deaths, self.deaths, d.outcome_after, d.min_age, d.dedupe
        )

    @cached_property
    def study_hypothesis(self) -> DataFrame:
        return self.hypothesis.filter(F.col("cohort") == 1).select(*HYPOTHESIS_COLUMNS)

    @cached_property
    def control_hypothesis(self) -> DataFrame:
        return self.hypothesis.filter(F.col("cohort") == 2).select(*HYPOTHESIS_COLUMNS)

    # ---- analysis frames -------------------------------------------------
    def survival_frame(self, censor_at_other_death: bool = False) -> DataFrame:
        """Both analysis frames: all flags, cohort, follow-up begin, end and days.

        Follow-up begins at exposure for the study cohort and at the index
        date for controls.
        """
        d = self.design
        begin = F.when(F.col("cohort") == 1, F.col("covid_onset")).otherwise(F.col("asthma_onset"))
        df = follow_up(
            self.hypothesis, begin, d.follow_up_start, d.follow_up_end,
            censor_at_other_death=censor_at_other_death,
        )
        return df.select(*ANALYSIS_COLUMNS)

    def study_follow_up(self, censor_at_other_death: bool = False) -> DataFrame:
        return self.survival_frame(censor_at_other_death).filter(F.col("cohort") == 1)

    def control_follow_up(self, censor_at_other_death: bool = False) -> DataFrame:
        return self.survival_frame(censor_at_other_death).filter(F.col("cohort") == 2)
