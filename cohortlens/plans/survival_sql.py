"""Reference SQL (DuckDB dialect) for the survival queries.

Risk sets are written as correlated counts over the analysis frame rather
than the running windows the library uses.
"""

from cohortlens.plans.study_sql import SURVIVAL_FRAME_SQL

_ROWS = f"SELECT cohort, time_to_event AS t, outcome_var AS e FROM ({SURVIVAL_FRAME_SQL}) s WHERE time_to_event IS NOT NULL"
_ROWS_YEARS = f"SELECT cohort, CAST(ceil(time_to_event / 365.0) AS INTEGER) AS t, outcome_var AS e FROM ({SURVIVAL_FRAME_SQL}) s WHERE time_to_event IS NOT NULL"


def _life(rows: str) -> str:
    return f"""
    WITH r AS ({rows}), times AS (SELECT DISTINCT cohort, t FROM r)
    SELECT x.cohort, x.t AS time,
           (SELECT count(*) FROM r WHERE r.cohort = x.cohort AND r.t >= x.t)::BIGINT AS n_risk,
           (SELECT count(*) FROM r WHERE r.cohort = x.cohort AND r.t = x.t AND r.e = 1)::BIGINT AS n_event,
           (SELECT count(*) FROM r WHERE r.cohort = x.cohort AND r.t = x.t AND r.e = 0)::BIGINT AS n_censor
    FROM times x"""


LIFE_TABLE_SQL = _life(_ROWS)


def _km(rows: str) -> str:
    return f"""
    WITH lt AS ({_life(rows)}),
    acc AS (
      SELECT a.cohort, a.time, a.n_risk, a.n_event, a.n_censor,
             (SELECT exp(sum(ln(1.0 - b.n_event / b.n_risk))) FROM lt b
               WHERE b.cohort = a.cohort AND b.time <= a.time AND b.n_event < b.n_risk) AS surv_pos,
             (SELECT count(*) FROM lt b WHERE b.cohort = a.cohort AND b.time <= a.time
               AND b.n_event = b.n_risk AND b.n_event > 0) AS n_zero,
             (SELECT sum(b.n_event / (b.n_risk * (b.n_risk - b.n_event))) FROM lt b
               WHERE b.cohort = a.cohort AND b.time <= a.time AND b.n_event < b.n_risk) AS g
      FROM lt a)
    SELECT cohort, time, n_risk, n_event, n_censor,
           CASE WHEN n_zero > 0 THEN 0.0 ELSE surv_pos END AS surv,
           CASE WHEN n_zero > 0 THEN NULL ELSE surv_pos * sqrt(g) END AS std_err,
           CASE WHEN n_zero > 0 THEN NULL ELSE surv_pos * exp(-1.959964 * sqrt(g)) END AS lower,
           CASE WHEN n_zero > 0 THEN NULL ELSE least(1.0, surv_pos * exp(1.959964 * sqrt(g))) END AS upper
    FROM acc"""


KM_BY_DAY_SQL = _km(_ROWS)
KM_BY_YEAR_SQL = _km(_ROWS_YEARS)

NA_CURVE_SQL = f"""
    WITH lt AS ({LIFE_TABLE_SQL}),
    h AS (SELECT a.cohort, a.time, a.n_risk, a.n_event,
                 (SELECT sum(b.n_event / b.n_risk) FROM lt b WHERE b.cohort = a.cohort AND b.time <= a.time) AS cumhaz
          FROM lt a)
    SELECT cohort, time, n_risk, n_event, cumhaz, 1 - cumhaz AS curve FROM h WHERE time >= 0"""

NA_CURVE_WIDE_SQL = f"""
    WITH c AS ({NA_CURVE_SQL})
    SELECT t.time,
           (SELECT curve FROM c WHERE c.cohort = 1 AND c.time = t.time) AS curve_exposed,
           (SELECT curve FROM c WHERE c.cohort = 2 AND c.time = t.time) AS curve_control
    FROM (SELECT DISTINCT time FROM c) t"""

LOGRANK_TEST_SQL = f"""
    WITH r AS ({_ROWS}),
    times AS (SELECT DISTINCT t FROM r),
    per AS (SELECT x.t,
              (SELECT count(*) FROM r WHERE r.t >= x.t)::DOUBLE AS n,
              (SELECT count(*) FROM r WHERE r.t >= x.t AND r.cohort = 1)::DOUBLE AS n1,
              (SELECT count(*) FROM r WHERE r.t = x.t AND r.e = 1)::DOUBLE AS d
            FROM times x),
    tot AS (SELECT sum(d * n1 / n) AS exp1,
                   sum(CASE WHEN n > 1 THEN d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) ELSE 0 END) AS v,
                   sum(d) AS dall FROM per),
    g AS (SELECT cohort, count(*)::BIGINT AS n, sum(CASE WHEN e = 1 THEN 1 ELSE 0 END)::BIGINT AS observed
          FROM r GROUP BY cohort)
    SELECT g.cohort, g.n, g.observed,
           CASE WHEN g.cohort = 1 THEN tot.exp1 ELSE tot.dall - tot.exp1 END AS expected,
           (o1.observed - tot.exp1) ^ 2 / tot.v AS chisq,
           NULL::DOUBLE AS p_value
    FROM g, tot, (SELECT observed FROM g WHERE cohort = 1) o1"""
