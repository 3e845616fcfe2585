"""Reference SQL (DuckDB dialect) for Table 1 and the descriptive queries."""

from cohortlens.plans.study_sql import STUDY_HYPOTHESIS_FRAME_SQL, SURVIVAL_FRAME_SQL

_FLAGS = ["obesity", "sleep_apnea", "smoking", "alcohol", "fam_hist_asthma",
          "depression", "anxiety", "allergies", "gerd", "sinusitis"]
# display labels of each categorical variable as SQL CASE expressions
_LABELS = {"gender": "CASE gender WHEN 1 THEN 'Female' WHEN 0 THEN 'Male' ELSE 'Unknown' END"} | {
    f: f"CASE {f} WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'Unknown' END" for f in _FLAGS
} | {v: f"CASE {v} WHEN 1 THEN 'Died' WHEN 0 THEN 'Alive' ELSE 'Unknown' END" for v in ("outcome_var", "dead")}
_COHORT = "CASE cohort WHEN 1 THEN 'Exposed' WHEN 2 THEN 'Control' END"
_OUTCOME = "CASE outcome_var WHEN 1 THEN 'Died' WHEN 0 THEN 'Alive' END"

_LONG = " UNION ALL ".join(
    f"SELECT '{v}' AS variable, {expr} AS level, {_COHORT} AS cohort, {_OUTCOME} AS outcome FROM ({SURVIVAL_FRAME_SQL}) s"
    for v, expr in _LABELS.items()
)

T1_CATEGORICAL_SQL = f"""
    SELECT variable, level, cohort, count(*)::BIGINT AS n,
           100.0 * count(*) / (SELECT count(*) FROM ({SURVIVAL_FRAME_SQL}) s2 WHERE {_COHORT} = l.cohort) AS pct
    FROM ({_LONG}) l GROUP BY variable, level, cohort"""

T1_OVERALL_SQL = f"""
    SELECT variable, level, count(*)::BIGINT AS n,
           100.0 * count(*) / (SELECT count(*) FROM ({SURVIVAL_FRAME_SQL}) s2) AS pct
    FROM ({_LONG}) l GROUP BY variable, level"""

T1_STRATIFIED_SQL = f"""
    SELECT variable, level, cohort, outcome, count(*)::BIGINT AS n,
           100.0 * count(*) / (SELECT count(*) FROM ({SURVIVAL_FRAME_SQL}) s2
                               WHERE {_COHORT} = l.cohort AND {_OUTCOME} = l.outcome) AS pct
    FROM ({_LONG}) l GROUP BY variable, level, cohort, outcome"""

_CONT_LONG = " UNION ALL ".join(
    f"SELECT '{v}' AS variable, {_COHORT} AS cohort, CAST({v} AS DOUBLE) AS value FROM ({SURVIVAL_FRAME_SQL}) s"
    for v in ("age_at_diag", "time_to_event")
)

T1_CONTINUOUS_SQL = f"""
    SELECT variable, cohort, count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS sd
    FROM ({_CONT_LONG}) l WHERE value IS NOT NULL GROUP BY variable, cohort"""

T1_MEDIAN_IQR_SQL = f"""
    SELECT variable, cohort, count(value)::BIGINT AS n, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM ({_CONT_LONG}) l WHERE value IS NOT NULL GROUP BY variable, cohort"""

T1_STRATIFIED_MEDIAN_IQR_SQL = f"""
    SELECT 'age_at_diag' AS variable, CASE cohort WHEN 1 THEN 'Exposed' ELSE 'Control' END AS cohort,
           CASE outcome_var WHEN 1 THEN 'Died' ELSE 'Alive' END AS outcome, count(age_at_diag)::BIGINT AS n,
           quantile_cont(age_at_diag::DOUBLE, 0.5) AS median, quantile_cont(age_at_diag::DOUBLE, 0.25) AS q1,
           quantile_cont(age_at_diag::DOUBLE, 0.75) AS q3
    FROM ({SURVIVAL_FRAME_SQL}) f GROUP BY ALL"""

_SUMMARY_COLUMNS = ["gender", "age_at_diag", "obesity", "sleep_apnea", "smoking", "alcohol",
                    "fam_hist_asthma", "outcome_var", "dead"]

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q1,
           quantile_cont({c}::DOUBLE, 0.5) AS median, avg({c})::DOUBLE AS mean,
           quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max,
           (count(*) - count({c}))::BIGINT AS n_null
        FROM ({STUDY_HYPOTHESIS_FRAME_SQL}) h"""
    for c in _SUMMARY_COLUMNS
)

AGE_HISTOGRAM_SQL = f"""
    SELECT cohort, CAST(15 * ceil((age_at_diag - 7.5) / 15.0) AS INTEGER) AS bin_centre, count(*)::BIGINT AS n
    FROM ({SURVIVAL_FRAME_SQL}) s WHERE age_at_diag IS NOT NULL GROUP BY 1, 2"""

_PAIRS = ["outcome_var", "gender", "age_at_diag", "obesity", "sleep_apnea", "smoking", "alcohol", "fam_hist_asthma"]

PAIRS_CORR_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS var1, '{b}' AS var2,
           CASE WHEN stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0
                  OR stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL
                ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS corr
        FROM ({STUDY_HYPOTHESIS_FRAME_SQL}) h"""
    for a in _PAIRS for b in _PAIRS
)

PAIRS_BINNED_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS var1, '{b}' AS var2, {a}::INTEGER AS value1, {b}::INTEGER AS value2, count(*)::BIGINT AS n
        FROM ({STUDY_HYPOTHESIS_FRAME_SQL}) h GROUP BY 3, 4"""
    for i, a in enumerate(_PAIRS) for b in _PAIRS[i + 1:]
)
