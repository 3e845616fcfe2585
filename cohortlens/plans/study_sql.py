"""Reference SQL (DuckDB dialect) for the cohort-building queries.

Each constant states what one query returns, written directly from its
definition with correlated ``EXISTS`` / ``LIKE``-style tests instead of the
key-join the library uses, so that comparing the two checks the library.
Tables are expected as views named after the extracts.
"""

# records of the three coded sources with their own date column
_RECORDS = """
    SELECT 'hospital' AS source, alf_pe, start_date AS dt, diag_cd_1234 AS code FROM hosp_diag
    UNION ALL SELECT 'emergency', alf_pe, CAST(arr_ts AS DATE), diag_cd_1 FROM ed_attend
    UNION ALL SELECT 'gp', alf_pe, event_dt, event_cd FROM gp_event
"""

# one row per (record, concept) it matches
_MATCHES = f"""
    SELECT r.source, r.alf_pe, r.dt, r.code, c.concept
    FROM ({_RECORDS}) r
    JOIN (SELECT DISTINCT concept, source FROM code_list) c ON c.source = r.source
    WHERE EXISTS (
        SELECT 1 FROM code_list l
        WHERE l.concept = c.concept AND l.source = r.source
          AND ((l.match = 'exact' AND r.code = l.code)
               OR (l.match = 'prefix' AND starts_with(r.code, l.code))))
"""

CODE_MATCH_RECORDS_SQL = f"SELECT source, alf_pe, dt, code, concept FROM ({_MATCHES}) m"


def _first_date_sql(concept: str, out: str) -> str:
    return f"""
    SELECT alf_pe, min(dt) AS {out} FROM ({_MATCHES}) m
    WHERE concept = '{concept}' AND source IN ('hospital', 'gp')
      AND alf_pe IS NOT NULL AND dt IS NOT NULL
    GROUP BY alf_pe"""


ASTHMA_INDEX_DATE_SQL = _first_date_sql("asthma", "asthma_onset")
COVID_EXPOSURE_DATE_SQL = _first_date_sql("covid", "covid_onset")

DEMOGRAPHICS_ONE_ROW_SQL = """
    SELECT alf_pe, wob,
           CAST(CASE WHEN gndr_cd IS NULL THEN NULL WHEN gndr_cd = 1 THEN 0 ELSE 1 END AS INTEGER) AS gender
    FROM (SELECT *, row_number() OVER (PARTITION BY alf_pe
                 ORDER BY wob ASC NULLS LAST, gndr_cd ASC NULLS LAST) AS rn
          FROM person_demog) d
    WHERE rn = 1"""

STUDY_COHORT_SQL = f"""
    SELECT i.alf_pe, i.asthma_onset, e.covid_onset, d.wob, d.gender,
           CAST(year(i.asthma_onset) - year(d.wob) AS INTEGER) AS age_at_diag
    FROM ({ASTHMA_INDEX_DATE_SQL}) i
    JOIN ({COVID_EXPOSURE_DATE_SQL}) e ON e.alf_pe = i.alf_pe
    JOIN ({DEMOGRAPHICS_ONE_ROW_SQL}) d ON d.alf_pe = i.alf_pe
    WHERE d.wob IS NOT NULL AND d.gender IS NOT NULL
      AND year(i.asthma_onset) - year(d.wob) >= 0
      AND e.covid_onset > DATE '2018-12-31'"""

CONTROL_COHORT_SQL = f"""
    SELECT i.alf_pe, i.asthma_onset, d.wob, d.gender,
           CAST(year(i.asthma_onset) - year(d.wob) AS INTEGER) AS age_at_diag
    FROM ({ASTHMA_INDEX_DATE_SQL}) i
    JOIN ({DEMOGRAPHICS_ONE_ROW_SQL}) d ON d.alf_pe = i.alf_pe
    WHERE NOT EXISTS (SELECT 1 FROM ({COVID_EXPOSURE_DATE_SQL}) e WHERE e.alf_pe = i.alf_pe)
      AND d.wob IS NOT NULL AND d.gender IS NOT NULL
      AND year(i.asthma_onset) - year(d.wob) >= 0"""

_FLAGS = ["obesity", "sleep_apnea", "smoking", "alcohol", "fam_hist_asthma",
          "depression", "anxiety", "allergies", "gerd", "sinusitis"]

FACTOR_FLAGS_WIDE_SQL = (
    "SELECT alf_pe, "
    + ", ".join(f"CAST(max(CASE WHEN concept = '{f}' THEN 1 ELSE 0 END) AS INTEGER) AS {f}" for f in _FLAGS)
    + f" FROM ({_MATCHES}) m WHERE alf_pe IS NOT NULL AND concept IN ("
    + ", ".join(f"'{f}'" for f in _FLAGS)
    + ") GROUP BY alf_pe"
)

RESP_DEATH_OUTCOME_SQL = """
    SELECT DISTINCT alf_pe, death_dt AS saa_event, 1 AS outcome_var
    FROM death_reg d
    WHERE EXISTS (SELECT 1 FROM code_list l WHERE l.concept = 'resp_death' AND l.source = 'death_cause_1'
                  AND ((l.match = 'prefix' AND starts_with(d.deathcause_diag_1_cd, l.code))
                       OR (l.match = 'exact' AND d.deathcause_diag_1_cd = l.code)))
       OR EXISTS (SELECT 1 FROM code_list l WHERE l.concept = 'resp_death' AND l.source = 'death_cause_2_6'
                  AND ((l.match = 'prefix' AND (starts_with(d.deathcause_diag_2_cd, l.code)
                        OR starts_with(d.deathcause_diag_3_cd, l.code) OR starts_with(d.deathcause_diag_4_cd, l.code)
                        OR starts_with(d.deathcause_diag_5_cd, l.code) OR starts_with(d.deathcause_diag_6_cd, l.code)))
                    OR (l.match = 'exact' AND l.code IN (d.deathcause_diag_2_cd, d.deathcause_diag_3_cd,
                        d.deathcause_diag_4_cd, d.deathcause_diag_5_cd, d.deathcause_diag_6_cd))))"""

ALL_CAUSE_DEATH_SQL = """
    SELECT DISTINCT alf_pe, death_dt AS death_date, 1 AS dead
    FROM death_reg WHERE alf_pe IS NOT NULL AND death_dt IS NOT NULL"""


def _hypothesis_sql(cohort_sql: str, covid: str) -> str:
    return f"""
    SELECT c.alf_pe, c.asthma_onset, {covid} AS covid_onset, c.wob, c.gender, c.age_at_diag,
           coalesce(f.obesity, 0) AS obesity, coalesce(f.sleep_apnea, 0) AS sleep_apnea,
           coalesce(f.smoking, 0) AS smoking, coalesce(f.alcohol, 0) AS alcohol,
           coalesce(f.fam_hist_asthma, 0) AS fam_hist_asthma,
           o.saa_event, coalesce(o.outcome_var, 0) AS outcome_var,
           a.death_date, coalesce(a.dead, 0) AS dead
    FROM ({cohort_sql}) c
    LEFT JOIN ({FACTOR_FLAGS_WIDE_SQL}) f ON f.alf_pe = c.alf_pe
    LEFT JOIN ({RESP_DEATH_OUTCOME_SQL}) o ON o.alf_pe = c.alf_pe
    LEFT JOIN ({ALL_CAUSE_DEATH_SQL}) a ON a.alf_pe = c.alf_pe
    WHERE (a.death_date IS NULL OR a.death_date > DATE '2018-12-31')
      AND (o.saa_event IS NULL OR o.saa_event > DATE '2018-12-31')
      AND c.age_at_diag >= 5"""


STUDY_HYPOTHESIS_FRAME_SQL = _hypothesis_sql(STUDY_COHORT_SQL, "c.covid_onset")
CONTROL_HYPOTHESIS_FRAME_SQL = _hypothesis_sql(CONTROL_COHORT_SQL, "CAST(NULL AS DATE)")


def _follow_up_sql(hyp_sql: str, cohort: int, begin_col: str, censor: bool) -> str:
    other_death = (
        "WHEN h.dead = 1 AND h.outcome_var = 0 AND h.death_date < DATE '2022-12-31' THEN h.death_date"
        if censor else ""
    )
    return f"""
    SELECT *, CAST(date_diff('day', "begin", "end") AS INTEGER) AS time_to_event FROM (
      SELECT h.*, coalesce(f.depression, 0) AS depression, coalesce(f.anxiety, 0) AS anxiety,
             coalesce(f.allergies, 0) AS allergies, coalesce(f.gerd, 0) AS gerd,
             coalesce(f.sinusitis, 0) AS sinusitis, {cohort} AS cohort,
             CASE WHEN h.outcome_var = 1 AND h.{begin_col} > DATE '2019-01-01' THEN h.{begin_col}
                  ELSE DATE '2019-01-01' END AS "begin",
             CASE WHEN h.outcome_var = 1 AND h.saa_event IS NULL THEN NULL
                  WHEN h.outcome_var = 1 AND h.saa_event < DATE '2022-12-31' THEN h.saa_event
                  {other_death}
                  ELSE DATE '2022-12-31' END AS "end"
      FROM ({hyp_sql}) h LEFT JOIN ({FACTOR_FLAGS_WIDE_SQL}) f ON f.alf_pe = h.alf_pe) x"""


STUDY_FOLLOW_UP_SQL = _follow_up_sql(STUDY_HYPOTHESIS_FRAME_SQL, 1, "covid_onset", False)
CONTROL_FOLLOW_UP_SQL = _follow_up_sql(CONTROL_HYPOTHESIS_FRAME_SQL, 2, "asthma_onset", False)
SURVIVAL_FRAME_SQL = f"({STUDY_FOLLOW_UP_SQL}) UNION ALL BY NAME ({CONTROL_FOLLOW_UP_SQL})"
FOLLOW_UP_OTHER_DEATH_CENSORED_SQL = (
    f"({_follow_up_sql(STUDY_HYPOTHESIS_FRAME_SQL, 1, 'covid_onset', True)}) UNION ALL BY NAME "
    f"({_follow_up_sql(CONTROL_HYPOTHESIS_FRAME_SQL, 2, 'asthma_onset', True)})"
)

COHORT_FLOW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{step}' AS step, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT alf_pe) AS BIGINT) AS n_persons FROM ({sql}) s"
    for step, sql in [
        ("index", ASTHMA_INDEX_DATE_SQL), ("exposure", COVID_EXPOSURE_DATE_SQL),
        ("study", STUDY_COHORT_SQL), ("control", CONTROL_COHORT_SQL),
        ("study_hypothesis", STUDY_HYPOTHESIS_FRAME_SQL),
        ("control_hypothesis", CONTROL_HYPOTHESIS_FRAME_SQL),
    ]
)

CONCEPT_PERSON_COUNTS_SQL = f"""
    SELECT concept, source, CAST(count(DISTINCT alf_pe) AS BIGINT) AS n_persons,
           CAST(count(*) AS BIGINT) AS n_records
    FROM ({_MATCHES}) m GROUP BY concept, source
    UNION ALL
    SELECT concept, 'any', CAST(count(DISTINCT alf_pe) AS BIGINT), CAST(count(*) AS BIGINT)
    FROM ({_MATCHES}) m GROUP BY concept"""

TIME_TO_EVENT_FREQ_SQL = f"""
    SELECT cohort, time_to_event, CAST(count(*) AS BIGINT) AS n
    FROM ({SURVIVAL_FRAME_SQL}) s GROUP BY cohort, time_to_event"""
