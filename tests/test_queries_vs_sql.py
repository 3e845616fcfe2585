"""Each query against the SQL that states its result, run by DuckDB over the same Parquet files."""

import pytest

from cohortlens.plans import cohort_queries as cq
from cohortlens.plans import extract_checks as ec
from cohortlens.plans import infection_queries as iq
from cohortlens.plans import study_sql as ssql
from cohortlens.plans import survival_queries as sq
from cohortlens.plans import survival_sql as vsql
from cohortlens.plans import table_queries as tq
from cohortlens.plans import table_sql as tsql

from .helpers import duck, same

CASES = [
    (cq.code_match_records, ssql.CODE_MATCH_RECORDS_SQL),
    (cq.asthma_index_date, ssql.ASTHMA_INDEX_DATE_SQL),
    (cq.covid_exposure_date, ssql.COVID_EXPOSURE_DATE_SQL),
    (cq.demographics_one_row, ssql.DEMOGRAPHICS_ONE_ROW_SQL),
    (cq.study_cohort, ssql.STUDY_COHORT_SQL),
    (cq.control_cohort, ssql.CONTROL_COHORT_SQL),
    (cq.factor_flags_wide, ssql.FACTOR_FLAGS_WIDE_SQL),
    (cq.resp_death_outcome, ssql.RESP_DEATH_OUTCOME_SQL),
    (cq.all_cause_death, ssql.ALL_CAUSE_DEATH_SQL),
    (cq.survival_frame, ssql.SURVIVAL_FRAME_SQL),
    (cq.follow_up_other_death_censored, ssql.FOLLOW_UP_OTHER_DEATH_CENSORED_SQL),
    (cq.cohort_flow_counts, ssql.COHORT_FLOW_COUNTS_SQL),
    (cq.concept_person_counts, ssql.CONCEPT_PERSON_COUNTS_SQL),
    (iq.infection_split_follow_up, iq.INFECTION_SPLIT_FOLLOW_UP_SQL),
    (ec.extract_quality_report, ec.EXTRACT_QUALITY_REPORT_SQL),
    (sq.km_by_day, vsql.KM_BY_DAY_SQL),
    (sq.km_by_year, vsql.KM_BY_YEAR_SQL),
    (sq.na_curve_wide, vsql.NA_CURVE_WIDE_SQL),
    (tq.t1_categorical, tsql.T1_CATEGORICAL_SQL),
    (tq.t1_stratified, tsql.T1_STRATIFIED_SQL),
    (tq.t1_median_iqr, tsql.T1_MEDIAN_IQR_SQL),
    (tq.t1_stratified_median_iqr, tsql.T1_STRATIFIED_MEDIAN_IQR_SQL),
    (tq.column_summary, tsql.COLUMN_SUMMARY_SQL),
    (tq.pairs_binned_counts, tsql.PAIRS_BINNED_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, fn, sql, which):
    d = f"{data_root}/{which}"
    ok, n_spark, n_duck = same(fn(spark, d), duck(d, sql))
    assert ok, (n_spark, n_duck)
